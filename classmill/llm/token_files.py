"""Read and write a tokenised corpus as flat binary files that can be memory-mapped for training.

A corpus directory contains parts in ascending ``doc_id`` order. Each part consists of three headerless files of
little-endian integers:

* ``<name>.tokens``: the documents' concatenated token ids, unsigned, ``id_bytes`` bytes each.
* ``<name>.offsets``: each document's starting token offset, followed by the final end offset, as uint64.
* ``<name>.docs``: the document ids, as int64. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists each ``part`` with its ``name``, ``id_bytes``, ``n_docs`` and ``n_tokens``, plus
``doc_base`` and ``token_base``, the cumulative document and token counts of all preceding parts.
"""

from __future__ import annotations

import uuid
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from classmill.llm.documents import to_keyed_texts
from classmill.llm.tasks import (
    Batches,
    ColumnBatches,
    map_columns,
    iter_rows,
    rebatch_by_text_size,
)
from classmill.llm.tokenizer import ENCODE_BATCH_BYTES, SharedTokenizer
from classmill.sources.files import get_arrow_filesystem, resolve_arrow_uri

_SUFFIXES = (".tokens", ".offsets", ".docs")
_OFFSET_TYPE = np.dtype("<u8")
_DOC_ID_TYPE = np.dtype("<i8")
_TOKEN_BATCH_SIZE = 2**20


def write_token_files(
    docs: DataFrame, uri: str, tokenizer_path: str, end_id: int
) -> DataFrame:
    """Write every row's token ids, followed by ``end_id``, as a new corpus, and return its manifest.

    A null or empty text produces only ``end_id``. Duplicate rows are all written, and rows sharing an id are ordered
    as described in ``documents``. An empty table produces an empty manifest. An existing corpus is not overwritten.

    Each task writes one range of document ids under a name unique to the task attempt. The manifest is written last
    and lists only successful attempts, so a lost executor at worst leaves orphan files that readers ignore.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    write_partition = partial(
        _write_part,
        resolve_arrow_uri(spark, uri),
        tokenizer,
        end_id,
        tokenizer.id_type(end_id),
    )
    sorted_docs = (
        to_keyed_texts(docs).repartitionByRange("doc").sortWithinPartitions("doc")
    )
    parts = map_columns(
        sorted_docs,
        write_partition,
        "part int, name string, id_bytes int, n_docs bigint, n_tokens bigint",
    )

    # An unpartitioned window is safe here: there is only one row per partition.
    cumulative_window = Window.orderBy("part")
    base_offsets = {
        f"{unit}_base": F.sum(f"n_{unit}s").over(cumulative_window) - col(f"n_{unit}s")
        for unit in ("doc", "token")
    }
    parts.withColumns(base_offsets).write.parquet(f"{uri}/manifest")
    return spark.read.parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Files on a mounted file system are memory-mapped;
    files in an object store are fetched with range reads.
    """
    parts = spark.read.parquet(f"{uri}/manifest").select(
        "name", "id_bytes", "token_base"
    )
    read_partition = partial(_read_parts, resolve_arrow_uri(spark, uri))
    schema = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    return map_columns(parts.repartition(max(parts.count(), 1)), read_partition, schema)


def _write_part(
    uri: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    stored_as: np.dtype,
    batches: Batches,
) -> ColumnBatches:
    text_batches = rebatch_by_text_size(batches, ENCODE_BATCH_BYTES)
    if (first_batch := next(text_batches, None)) is None:
        return
    filesystem, root = get_arrow_filesystem(uri)
    filesystem.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
    encoder = tokenizer.encoder()
    n_docs = 0
    n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, docs_file = (
            stack.enter_context(filesystem.open_output_stream(root + name + suffix))
            for suffix in _SUFFIXES
        )
        offsets_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in chain([first_batch], text_batches):
            token_ids, offsets = encoder.encode(batch["text"].to_pylist(), end_id)
            tokens_file.write(token_ids.astype(stored_as))
            offsets_file.write((n_tokens + offsets[1:]).astype(_OFFSET_TYPE))
            docs_file.write(
                batch["doc"].field("doc_id").drop_null().to_numpy().astype(_DOC_ID_TYPE)
            )
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids)
    yield [partition_id], [name], [stored_as.itemsize], [n_docs], [n_tokens]


def _read_parts(uri: str, batches: Batches) -> ColumnBatches:
    filesystem, root = get_arrow_filesystem(uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    for name, id_bytes, token_base in iter_rows(batches):
        with ExitStack() as stack:
            tokens_file, offsets_file, docs_file = (
                stack.enter_context(open_file(root + name + suffix))
                for suffix in _SUFFIXES
            )
            offsets = np.frombuffer(offsets_file.read_buffer(), _OFFSET_TYPE).astype(
                np.int64
            )
            non_null_ids = pa.array(np.frombuffer(docs_file.read(), _DOC_ID_TYPE))
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64()),
                ]
            )

            split_points = 1 + np.flatnonzero(np.diff(offsets[1:] // _TOKEN_BATCH_SIZE))
            for low, high in pairwise([0, *split_points, len(doc_ids)]):
                batch_offsets = offsets[low : high + 1]
                tokens_file.seek(batch_offsets[0] * id_bytes)
                token_ids = np.frombuffer(
                    tokens_file.read_buffer(
                        (batch_offsets[-1] - batch_offsets[0]) * id_bytes
                    ),
                    f"<u{id_bytes}",
                ).astype("<u4")
                doc_tokens = [
                    token_ids[start:end].tobytes()
                    for start, end in pairwise(batch_offsets - batch_offsets[0])
                ]
                yield doc_ids[low:high], token_base + batch_offsets[:-1], np.diff(
                    batch_offsets
                ), doc_tokens
