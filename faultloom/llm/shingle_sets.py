"""Array kernels for building, sketching and comparing sets of word shingles."""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultloom.llm.components import local_roots
from faultloom.llm.words import (
    Words,
    is_run_start,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
)

_MATRIX_CELLS = 2**21


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. A text under ``width`` words is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles, sets = ngram_hashes(hashes, width), []
    for start, length in zip(words.offsets.tolist(), words.lengths.tolist()):
        if length >= width:
            text_shingles = np.sort(shingles[start : start + length - width + 1])
        else:
            text_shingles = ngram_hashes(hashes[start : start + length], max(length, 1))
        sets.append(text_shingles[is_run_start(text_shingles)])
    return sets


def minhash_signatures(
    sets: Sequence[np.ndarray], n_permutations: int, seed: int
) -> np.ndarray:
    """Compute a MinHash signature of ``n_permutations`` 32-bit values for each set. Empty sets get all zeros."""
    sizes = np.array([len(elements) for elements in sets])
    elements = mix64(np.concatenate(sets), seed).astype(np.uint32) | 1
    multipliers = (
        mix64(np.arange(n_permutations, dtype=np.uint64), seed).astype(np.uint32) | 1
    )
    signatures = np.zeros((n_permutations, len(sets)), np.uint32)
    permuted = np.empty_like(elements)
    non_empty_indices = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[non_empty_indices]
    for row, multiplier in zip(signatures, multipliers, strict=True):
        row[non_empty_indices] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return signatures.T.copy()


def sketches_agree(sketches: Sequence[bytes], at_least: int) -> np.ndarray:
    """Return a boolean matrix marking the sketch pairs that match in ``at_least`` or more byte positions.

    The sketch length must be a multiple of 8.
    """
    rows = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    matches = np.zeros((len(rows), len(rows)), bool)
    step = max(_MATRIX_CELLS // rows.size, 1)
    for start in range(0, len(rows), step):
        equal_bytes = (rows[start : start + step, None] == rows[start:]).view(np.uint64)
        matches[start : start + step, start:] = (
            np.bitwise_count(equal_bytes).sum(axis=2, dtype=np.uint16) >= at_least
        )
    return matches | matches.T


def sets_similar(packed: Sequence[bytes], threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix marking the set pairs whose exact Jaccard similarity is at least ``threshold``."""
    elements = np.frombuffer(b"".join(packed), np.uint64)
    sizes = np.array([len(packed_set) // elements.itemsize for packed_set in packed])
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    n_shared = is_first[is_shared].sum()
    step = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_shared, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        membership = np.zeros((len(sizes), min(step, n_shared - start)), np.float32)
        membership[set_indices[chunk], columns[chunk] - start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return threshold.denominator * intersections >= threshold.numerator * (
        sizes[:, None] + sizes - intersections
    )


def spanning_links(
    batches: Iterator[pa.RecordBatch], compare: Callable[[Sequence[bytes]], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile and yield a minimal set of edges connecting the matched items.

    Input rows (``tile``, ``item``, ``content``) must be sorted by tile and item, and each tile must be small.
    """
    tiles, items, contents = (
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, object),
    )

    def build_edges(bounds: np.ndarray) -> pa.RecordBatch:
        roots = items.copy()
        for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            roots[start:stop] = items[start:stop][
                local_roots(compare(contents[start:stop]))
            ]
        return pa.record_batch(
            {"item": items[items != roots], "root": roots[items != roots]}
        )

    for batch in batches:
        batch_columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        tiles, items, contents = map(
            np.concatenate, zip((tiles, items, contents), batch_columns, strict=True)
        )
        starts = np.flatnonzero(is_run_start(tiles))
        yield build_edges(starts)
        # Buffer the last tile, since it may continue in the next batch.
        tiles, items, contents = (
            column[starts.max(initial=0) :] for column in (tiles, items, contents)
        )
    if len(items):
        yield build_edges(np.array([0, len(items)]))
