import pytest
from pyspark.sql.functions import inline, lit

import corpus_pipeline
from classmill.llm.storage import stored
from classmill.sources.datasets import read_table
from tests.builders import create_df, collect_sorted_rows
from tests.llm.corpus import documents, replace_word, generate_text

LEAKED_TEXT = generate_text(30, 500)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus where documents 0 to 39 are clean and each filter stage removes some of the rest."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (0, generate_text(5000)),
        *((doc_id, generate_text(100, doc_id)) for doc_id in range(1, 40)),
    ]
    rows += [
        (doc_id, generate_text(100, doc_id).replace(" ", "$$$ "))
        for doc_id in range(100, 120)
    ]
    rows += [
        (200, generate_text(100, 1).replace(" ", "\n ")),
        (300, replace_word(generate_text(5000), 4999)),
    ]
    rows += [(400, f"{generate_text(70, 41)} {LEAKED_TEXT}")]
    documents(spark, rows).withColumn("source", lit("web")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id in (*range(25), *range(100, 112))
    ]
    create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(spark, "item_id bigint, text string", [(1, LEAKED_TEXT)]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_only_its_target_documents(spark, folder):
    docs, removed_ids = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = stored(stage(spark, docs, folder))
        assert (
            filtered_docs.schema == docs.schema
            and filtered_docs.exceptAll(docs).isEmpty()
        )
        removed_ids.append(
            sorted(row.doc_id for row in docs.exceptAll(filtered_docs).collect())
        )
        docs = filtered_docs
    assert removed_ids == [list(range(100, 120)), [200], [300], [400]]


def test_pipeline_packs_all_tokens_of_clean_documents(spark, folder, plain_ids):
    pieces = corpus_pipeline.run(spark, folder).select(inline("pieces"))
    clean_rows = sorted(
        read_table(spark, folder, "documents").filter("doc_id < 40").collect()
    )
    expected = [(row.doc_id, len(plain_ids(row.text)) + 1) for row in clean_rows]
    assert collect_sorted_rows(pieces.groupBy("doc_id").sum("length")) == expected


@pytest.mark.parametrize(
    ("stage", "doc_ids"),
    [
        (
            corpus_pipeline.drop_low_quality,
            [None, None, 1, 2, 3, 4, 4, 4, 6, 2**63 - 1],
        ),
        (corpus_pipeline.drop_exact_copies, [None, 1, 3, 4, 4, 6]),
        (corpus_pipeline.drop_near_copies, [None, 1, 4, 4, 6]),
        (
            corpus_pipeline.drop_benchmark_leaks,
            [None, None, 1, 2, 3, 4, 4, 6, 2**63 - 1],
        ),
    ],
)
def test_each_filter_handles_edge_case_rows(spark, folder, odd_docs, stage, doc_ids):
    filtered_docs = stage(spark, odd_docs.filter("doc_id IS DISTINCT FROM -5"), folder)
    assert filtered_docs.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(filtered_docs.select("doc_id")) == [
        (doc_id,) for doc_id in doc_ids
    ]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_produces_empty_output(spark, folder, no_docs, stage):
    assert stage(spark, no_docs, folder).isEmpty()
