"""Encode text with a Hugging Face ``tokenizers`` file, caching each distinct word's token ids per worker."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from classmill.llm.tasks import lengths_to_offsets

ENCODE_BATCH_BYTES = 4 * 2**20

_PIECES_PER_TEXT = 256
_TEXTS_PER_CALL = 8
_REMEMBERED_BYTES = 64 * 2**20


class SharedTokenizer:
    """A tokenizer file (a few megabytes) broadcast to the executors so that they do not need a local copy."""

    def __init__(self, spark: SparkSession, path: str, plain_specials: bool = False):
        # Python workers reuse broadcast values across tasks, so the list acts as a per-worker encoder cache.
        self._shared = spark.sparkContext.broadcast(
            (Path(path).read_text(encoding="utf-8"), [])
        )
        self._plain_specials = plain_specials

    def encoder(self) -> Encoder:
        """Get or create this process's encoder, which retains its word cache between calls."""
        tokenizer_json, encoder_cache = self._shared.value
        if not encoder_cache:
            encoder_cache.append(Encoder(tokenizer_json, self._plain_specials))
        return encoder_cache[0]

    def id_type(self, end_id: int) -> np.dtype:
        """Return the little-endian dtype for token ids: uint16 if every id fits, otherwise uint32."""
        max_id = max(
            end_id, *Tokenizer.from_str(self._shared.value[0]).get_vocab().values()
        )
        return np.dtype("<u2" if max_id < 2**16 else "<u4")


class Encoder:
    """Caching encoder that matches the tokenizer's output with ``add_special_tokens=False``, several times faster.

    Byte-level BPE never merges across the whitespace that follows a word, so texts are split there and only uncached
    pieces are sent to the tokenizer. Any other kind of tokenizer receives whole texts.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False):
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        self._by_word = _preserves_word_boundaries(
            self.tokenizer
        ) and _is_byte_lossless(self.tokenizer)
        self._token_bytes = _token_bytes(self.tokenizer) if self._by_word else None
        self._forget()

    def encode(
        self, texts: Sequence[bytes], end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        is_boundary = (
            _word_end_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )

        dict_array = pieces.dictionary_encode()
        encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
        ids = encoded.values.to_numpy()
        offsets = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_starts)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, pieces: pa.Array) -> pa.LargeListArray:
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        # Arrow rehashes the second argument on every call, so pass the smaller array there.
        match_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = pieces.take(cache_misses)
        texts = [piece.decode(errors="replace") for piece in new_pieces.to_pylist()]
        encoded = pa.LargeListArray.from_arrays(
            *(self._tokenize_joined if self._by_word else self._tokenize)(texts)
        )
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, new_pieces]
        ), pa.concat_arrays([self._ids, encoded])
        # Arrow's memory pool would otherwise retain the memory of every earlier, smaller copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _tokenize_joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``_tokenize``, but avoid the tokenizer's per-text overhead on many short inputs.

        Pieces are joined where the tokenizer would split them again. Token byte lengths then map ids back to pieces.
        """
        starts = lengths_to_offsets(list(map(len, map(str.encode, pieces))))
        joinable = _word_end_mask(np.frombuffer("".join(pieces).encode(), np.uint8))[
            starts
        ]
        joinable[::_PIECES_PER_TEXT] = False
        _, ids = self._tokenize(
            [
                "".join(pieces[low:high])
                for low, high in pairwise(np.flatnonzero(~joinable))
            ]
        )
        return np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts), ids

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the concatenated token ids."""
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            encode(texts[start : start + _TEXTS_PER_CALL])
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        ids = [
            np.array(encoding.ids, np.uint32)
            for encoding in chain.from_iterable(batches)
        ]
        return lengths_to_offsets(list(map(len, ids))), np.concatenate(
            [np.empty(0, np.uint32), *ids]
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip
            or token.single_word
            or token.content.split() != [token.content]
            for token in added_tokens
        )
    )


def _is_byte_lossless(tokenizer: Tokenizer) -> bool:
    """Return whether tokenization preserves every input byte without adding any."""
    model = tokenizer.model
    return (
        isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and all(
            model.token_to_id(char) is not None
            for char in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token.lstrip for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    lengths = {
        token_id: len(token)
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where a space or line feed follows a character known not to be whitespace.

    In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    padded = np.pad(data, (3, 1))
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    follows_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    return follows_word & ((current == 0x20) | (current == 0x0A))
