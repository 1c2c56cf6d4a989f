"""Vectorized kernels for tokenizing batches of text and hashing word n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**20

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. A null text yields no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary_hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[
            self.codes
        ]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        sums = np.zeros(len(self.lengths))
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``max_bytes`` each to bound kernel memory usage. Texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each string, treating null as empty."""
    return strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: each segment's start offset, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seeded pseudo-random bijection to 64-bit values."""
    mixed = (values + np.uint64(seed + 1)) * _GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIER_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, ordered by start position."""
    ngram_count = max(len(hashes) - width + 1, 0)
    combined = hashes[:ngram_count].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + ngram_count]
    return mix64(combined)
