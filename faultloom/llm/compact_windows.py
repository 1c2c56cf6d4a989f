"""Array kernels that find and verify duplicate passages.

A *window* is a fixed number of consecutive words, and its tokens are its word shingles. In the Cartesian tree of a
text's token hashes, each node is the minimum of an interval, so all windows within the interval that contain the node
share a MinHash and form one *compact window*. Only intervals near the top of the tree are wide enough for a window,
which gives about two compact windows per window length (Feng and Deng, "Allign", 2021).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from faultloom.llm.words import Words, is_run_start, mix64, ngram_hashes

# Multiplying positions by this odd constant permutes them, which keeps the tree balanced when hashes tie.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


@dataclass(frozen=True)
class PassageSettings:
    """Settings for matching windows of ``min_words`` words whose shingle sets reach the given Jaccard ``similarity``.

    A similarity of 1 requires the same words in the same order.

    Two windows are candidates if they share all ``hashes_per_band`` MinHashes in any LSH band. By default, ``bands``
    is chosen so that two windows at the threshold become candidates with probability ``recall``.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int | None = None
    hashes_per_band: int = 2
    seed: int = 42
    recall: float = 0.999

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("A window must hold at least one shingle.")
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The similarity must be in (0, 1] and the recall in (0, 1)."
            )
        if self.bands is None:
            miss_prob = 1 - self.similarity**self.hashes_per_band
            object.__setattr__(
                self,
                "bands",
                math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1,
            )

    @property
    def span(self) -> int:
        """The number of tokens per window."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The number of tokens that two windows must share to meet the similarity threshold."""
        similarity = Fraction(str(self.similarity))
        return math.ceil(2 * self.span * similarity / (1 + similarity))


def compact_windows(
    hashes: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and MinHash of each compact window, ordered by offset.

    ``hashes`` are 32-bit, and the texts span ``text_starts`` to ``text_ends`` (exclusive). The Cartesian trees of all
    texts are built top-down, one level at a time.
    """
    sort_keys = np.zeros(len(hashes) + 1, "<u8")
    sort_keys.view("<u4")[:-2:2] = (
        np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER
    )
    sort_keys.view("<u4")[1:-2:2] = hashes
    window_starts = [np.empty(0, np.int64)]
    min_positions = [np.empty(0, np.int64)]
    intervals = np.column_stack([text_starts, text_ends])
    while len(intervals := intervals[intervals[:, 1] - intervals[:, 0] >= span]):
        min_keys = np.minimum.reduceat(
            sort_keys[: intervals[-1, 1] + 1], intervals.ravel()
        )[::2]
        argmins = (min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE).astype(
            np.int64
        )
        window_starts.append(np.maximum(intervals[:, 0], argmins - span + 1))
        min_positions.append(argmins)
        intervals = np.column_stack(
            [intervals[:, 0], argmins, argmins + 1, intervals[:, 1]]
        ).reshape(-1, 2)
    return (
        np.sort(np.concatenate(window_starts)),
        hashes[np.sort(np.concatenate(min_positions))],
    )


def signature_runs(
    texts: pa.Array, bands: Sequence[int], settings: PassageSettings
) -> np.ndarray:
    """Return rows of signatures, text indices, and start and end words for runs of windows sharing a band signature.

    For each of ``bands``, the runs are the intersections of the compact windows of the band's hash functions.
    """
    words = Words.of(pc.ascii_lower(texts))
    tokens = ngram_hashes(words.hashes(), settings.shingle_words)
    text_starts = words.offsets[:-1]
    text_ends = words.offsets[1:] - settings.shingle_words + 1
    factors = (
        mix64(
            np.arange(settings.bands * settings.hashes_per_band, dtype=np.uint64),
            settings.seed,
        )
        | 1
    )
    runs = []
    for band in bands:
        band_factors = factors.reshape(settings.bands, -1)[band]
        trees = [
            compact_windows(
                tokens * factor >> 32, text_starts, text_ends, settings.span
            )
            for factor in band_factors
        ]
        starts = np.sort(np.concatenate([window_starts for window_starts, _ in trees]))
        signatures = np.zeros(len(starts), np.uint64)
        for window_starts, min_hashes in trees:
            signatures = mix64(
                signatures
                + min_hashes[np.searchsorted(window_starts, starts, "right") - 1],
                band,
            )
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        is_boundary = is_run_start(signatures) | is_run_start(text_indices)
        signatures = signatures[is_boundary]
        text_indices = text_indices[is_boundary]
        starts = starts[is_boundary]
        next_starts = np.append(starts, words.offsets[-1])[1:]
        ends = np.minimum(
            next_starts - 1 + settings.min_words, words.offsets[text_indices + 1]
        )
        runs.append(
            np.stack(
                [
                    signatures.view(np.int64),
                    text_indices,
                    starts - text_starts[text_indices],
                    ends - text_starts[text_indices],
                ]
            )
        )
    return np.concatenate(runs, axis=1)


class Passages:
    """Token hashes and window fingerprints for a batch of passages, each at least one window long."""

    def __init__(self, texts: pa.Array, settings: PassageSettings):
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        self._settings = settings
        self._offsets = words.offsets.tolist()
        self._tokens = ngram_hashes(hashes, settings.shingle_words)
        self._fingerprints = ngram_hashes(hashes, settings.min_words).view(np.int64)

    def tokens(self, index: int) -> np.ndarray:
        """Return the hash of each shingle in the passage at ``index``."""
        return self._tokens[
            self._offsets[index] : self._offsets[index + 1]
            - self._settings.shingle_words
            + 1
        ]

    def fingerprints(self, index: int) -> np.ndarray:
        """Return the hash of each window in the passage at ``index``."""
        return self._fingerprints[
            self._offsets[index] : self._offsets[index + 1]
            - self._settings.min_words
            + 1
        ]


def first_index_of(values: np.ndarray, array: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``array``, or -1 if absent."""
    order = np.argsort(array, kind="stable")
    indices = order[np.minimum(np.searchsorted(array[order], values), len(array) - 1)]
    return np.where(array[indices] == values, indices, -1)


def find_similar_windows(
    tokens: np.ndarray,
    source_tokens: np.ndarray,
    query_starts: np.ndarray,
    settings: PassageSettings,
) -> np.ndarray:
    """Filter ``query_starts`` to windows similar to the aligned source window, with both end tokens in the source."""
    source_indices = first_index_of(tokens, source_tokens)
    query_starts = query_starts[
        (source_indices[query_starts] >= 0)
        & (source_indices[query_starts + settings.span - 1] >= 0)
    ]
    if not len(query_starts) or settings.similarity == 1:
        return query_starts[:0]
    match_indices = np.sort(
        sliding_window_view(source_indices, settings.span)[query_starts], axis=1
    )
    is_distinct = np.diff(match_indices, prepend=-1) > 0
    offsets = match_indices - source_indices[query_starts, None]
    is_similar = (is_distinct & (offsets >= 0) & (offsets < settings.span)).sum(
        axis=1
    ) >= settings.min_shared
    # If the source has repeated tokens, the first occurrence may give the wrong alignment, so try every occurrence.
    for index in np.flatnonzero(
        ~is_similar & (is_distinct.sum(axis=1) >= settings.min_shared)
    ):
        window = tokens[query_starts[index] :][: settings.span].tolist()
        candidates = (
            source_tokens[start : start + settings.span].tolist()
            for start in np.flatnonzero(source_tokens == window[0])
        )
        is_similar[index] = any(
            len(set(window).intersection(candidate)) >= settings.min_shared
            for candidate in candidates
        )
    return query_starts[is_similar]


def select_prefix_tokens(
    passage_counts: np.ndarray, query_starts: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return prefix filter token positions: a passage must contain one to match a window at ``query_starts``.

    ``passage_counts`` is each token's passage frequency, or 0 if no other document has it. A match must contain both
    end tokens and one of any ``span - min_shared + 1`` tokens; each window uses the option with the lowest frequency.
    """
    counts = sliding_window_view(passage_counts, settings.span)[query_starts]
    rarest_positions = (
        query_starts[:, None]
        + np.argsort(counts, axis=1, kind="stable")[
            :, : settings.span - settings.min_shared + 1
        ]
    )
    endpoints = np.where(
        counts[:, 0] <= counts[:, -1], query_starts, query_starts + settings.span - 1
    )
    use_endpoint = passage_counts[endpoints] <= passage_counts[rarest_positions].sum(
        axis=1
    )
    prefix_positions = np.union1d(
        endpoints[use_endpoint], rarest_positions[~use_endpoint]
    )
    return prefix_positions[passage_counts[prefix_positions] > 0]


def mask_to_ranges(mask: np.ndarray) -> np.ndarray:
    """Convert a boolean mask to one ``[start, end)`` row per run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
