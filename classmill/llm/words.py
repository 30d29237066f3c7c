"""Words of UTF-8 texts and hashes of their runs, inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, islice

import numpy as np
from xxhash import xxh64_intdigest

from classmill.llm.tasks import lengths_to_offsets

_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ALPHANUMERIC_TO_SPACES = bytes.maketrans(
    _NON_ALPHANUMERIC, b" " * len(_NON_ALPHANUMERIC)
).lower()

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def split_on_whitespace(text: bytes) -> list[bytes]:
    """What lies between ASCII white space, with A to Z in lower case."""
    return text.lower().split()


def split_alphanumeric(text: bytes) -> list[bytes]:
    """The runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return text.translate(_NON_ALPHANUMERIC_TO_SPACES).split()


def iter_shingles(words: Sequence[bytes], size: int) -> Iterator[bytes]:
    """All runs of ``size`` words, joined by spaces. Fewer words are one shingle, and no words are none."""
    return map(
        b" ".join,
        zip(*(islice(words, skip, None) for skip in range(min(size, len(words))))),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of the unsigned 64-bit integers in which every bit affects all others."""
    values = (values ^ (values >> 32)) * _MIX_MULTIPLIER
    return values ^ (values >> 29)


class NgramHasher:
    """The words of several texts end to end, with a hash of any run of them in constant time."""

    def __init__(self, texts: Sequence[Sequence[bytes]]):
        self.words = list(chain.from_iterable(texts))
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = lengths_to_offsets(self.lengths)
        self.word_hashes = np.fromiter(
            map(xxh64_intdigest, self.words), np.uint64, len(self.words)
        )
        self._sums = np.cumulative_sum(
            self.word_hashes * self._powers(_HASH_BASE), include_initial=True
        )
        self._unshift = self._powers(pow(_HASH_BASE, -1, 2**64))

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.words), base, np.uint64))

    def hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """The hashes of runs, which depend on their words but not on their place."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    def sliding(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from every place on, even where they reach into the next text."""
        return self.hashes(slice(max(len(self.words) - size + 1, 0)), slice(size, None))

    def text_at(self, places: np.ndarray) -> np.ndarray:
        """The number of the text that each place lies in."""
        return np.searchsorted(self.offsets, places, side="right") - 1
