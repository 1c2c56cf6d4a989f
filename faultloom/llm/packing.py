"""Pack tokenized documents into training sequences using non-negative least squares.

``tokenize_into_pieces`` splits documents that exceed the context window. ``assign_pieces_to_sequences`` builds a
packing plan from the histogram of piece lengths and assigns the n-th piece of each length to the n-th slot for that
length. ``pack_documents`` runs both steps and splits further if the plan needs too much padding. ``padded_sequences``
assembles the final sequences.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultloom.llm.corpus import boxed, unpack_rows, text_or_empty
from faultloom.llm.packing_plan import (
    Pattern,
    is_within_padding_limit,
    choose_split_length,
    plan_windows,
)
from faultloom.llm.ranges import count_at_most, long_array, with_prefix_sum
from faultloom.llm.tokenizer import (
    BATCH_BYTES,
    ID_TYPE,
    TokenEncoder,
    read_tokenizer_definition,
)
from faultloom.llm.words import slice_by_bytes, expand_ranges, lengths_to_offsets
from faultloom.llm.workspace import (
    cache_per_worker,
    release_memory,
    configure_arrow_batch_size,
)
from faultloom.runtime import collect_summary, materialize, task_count

WINDOW = 2048
GRANULE = 8
DEPTH = 3
_PIECE_SCHEMA = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "doc_tokens": "bigint",
    "ids": "binary",
}
_CODEC = "zstd"
_SEQUENCES_PER_BATCH = 256


def pack_documents(
    docs: DataFrame,
    end_id: int,
    window: int = WINDOW,
    max_padding: float = 0.05,
    carried: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
    tokenizer_path: str | None = None,
    compressed: bool = False,
) -> DataFrame:
    """Tokenize documents into pieces and assign the pieces to sequences.

    Edge cases are handled as in ``tokenize_into_pieces``; empty input produces no pieces. Remainders are left intact
    if the plan's padding fraction is at most ``max_padding``. Otherwise (e.g. when most are just over half a window),
    the texts are read again and remainders are split at the largest length that meets the limit.

    ``carried`` may replace columns such as ``ids`` with smaller ones, but must preserve ``length``. The pieces are
    materialized once and shuffled twice, so set ``compressed`` if they include token ids.
    """

    def build_pieces(split_length: int) -> DataFrame:
        return carried(
            tokenize_into_pieces(
                docs, end_id, window, tokenizer_path, split_length, compressed
            )
        )

    capacity = window // GRANULE
    sized_df, histogram = _bucket_by_size(build_pieces(window), window, GRANULE)
    plan = plan_windows(histogram, capacity, DEPTH)
    if is_within_padding_limit(plan, capacity, max_padding):
        return _assign_slots(sized_df, histogram, plan, capacity)
    return assign_pieces_to_sequences(
        build_pieces(
            GRANULE * choose_split_length(histogram, capacity, DEPTH, max_padding)
        ),
        window,
    )


def tokenize_into_pieces(
    docs: DataFrame,
    end_id: int,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
    split_length: int | None = None,
    compressed: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into full windows and a remainder.

    If ``split_length`` is given, the remainder is further split into pieces of at most that many tokens. Each piece has
    ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32). A null or empty text produces
    only the end id. Duplicate rows each produce their own pieces. Other columns are ignored.
    ``compressed`` ids take about a third of the space, and ``padded_sequences`` decompresses them.
    """
    configure_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession,
        TokenEncoder,
        read_tokenizer_definition(tokenizer_path),
        end_id,
    )
    split_length = min(split_length or window, window)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], BATCH_BYTES):
                ids, doc_lengths = get_encoder().encode(batch["text"][rows])
                doc_indices, starts, lengths = _piece_bounds(
                    doc_lengths, window, split_length
                )
                offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(
                    np.int32
                )
                token_ids = pa.Array.from_buffers(
                    pa.binary(),
                    len(lengths),
                    [None, *map(pa.py_buffer, (offsets, ids))],
                )
                if compressed:
                    token_ids = pa.array(
                        map(_compress, token_ids.to_pylist()), pa.binary()
                    )
                columns = [
                    batch["doc_id"][rows].take(doc_indices),
                    starts,
                    lengths,
                    doc_lengths[doc_indices],
                    token_ids,
                ]
                yield pa.record_batch(columns, names=list(_PIECE_SCHEMA))
        release_memory()

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches, ", ".join(map(" ".join, _PIECE_SCHEMA.items()))
    )


def _compress(piece: bytes) -> bytes:
    """Downcast a piece's ids to the smallest width that fits, compress them, and prepend that width as one byte."""
    ids = np.frombuffer(piece, ID_TYPE)
    width = np.min_scalar_type(ids.max()).itemsize
    return bytes([width]) + pa.compress(ids.astype(f"<u{width}"), _CODEC, asbytes=True)


def _decompress(piece: bytes, length: int) -> bytes:
    width = piece[0]
    return (
        np.frombuffer(pa.decompress(piece[1:], length * width, _CODEC), f"<u{width}")
        .astype(ID_TYPE)
        .tobytes()
    )


def _piece_bounds(
    doc_lengths: np.ndarray, window: int, split_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's document index, start offset and length, given the document lengths."""
    full_windows, remainders = np.divmod(doc_lengths, window)
    piece_counts = full_windows + (remainders + split_length - 1) // split_length
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    remainder_indices = (
        expand_ranges(np.zeros_like(piece_counts), piece_counts)
        - full_windows[doc_indices]
    )
    strides = np.where(remainder_indices < 0, window, split_length)
    starts = full_windows[doc_indices] * window + remainder_indices * strides
    return doc_indices, starts, np.minimum(doc_lengths[doc_indices] - starts, strides)


def assign_pieces_to_sequences(
    pieces: DataFrame, window: int = WINDOW, granule: int = GRANULE, depth: int = DEPTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, replacing any existing columns with those names.

    Only ``length`` is read, and it must be between 1 and ``window``. Other columns are shuffled with it, so pass only
    those that are needed. Planning rounds lengths up to a multiple of ``granule``, which adds half a granule of padding
    per piece on average, and combines up to ``depth`` pieces. Pieces are not split further, so two that each exceed
    half a window never share a sequence.
    """
    capacity = window // granule
    sized_df, histogram = _bucket_by_size(pieces, window, granule)
    return _assign_slots(
        sized_df, histogram, plan_windows(histogram, capacity, depth), capacity
    )


def _bucket_by_size(
    pieces: DataFrame, window: int, granule: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return the struct-wrapped pieces with their ``size`` in granules and a ``row`` id, plus a histogram of sizes."""
    if window % granule:
        raise ValueError("The granule must divide the window.")
    sized_df = materialize(
        boxed(
            pieces,
            size=F.ceil(F.col("length") / granule),
            row=F.monotonically_increasing_id(),
        )
    )
    histogram = {
        row["size"]: row["count"]
        for row in collect_summary(sized_df.groupBy("size").count())
    }
    if not set(histogram) <= set(range(1, window // granule + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {window}.")
    return sized_df, histogram


def _assign_slots(
    df: DataFrame, histogram: dict[int, int], plan: Counter[Pattern], capacity: int
) -> DataFrame:
    first_ranks, first_sequence_ids, pieces_per_sequence = _slot_runs(plan)

    # Salt frequent sizes across buckets to avoid skew when ranking. Ordering by hash separates adjacent input rows.
    rows_per_bucket = sum(histogram.values()) // (4 * task_count(df.sparkSession)) + 1
    n_buckets = long_array(
        histogram.get(size, 0) // rows_per_bucket + 1 for size in range(capacity + 1)
    )
    salted_df = df.withColumn("turn", F.xxhash64("row")).withColumn(
        "bucket", F.pmod("turn", n_buckets[F.col("size")])
    )
    ranked_df = with_prefix_sum(
        salted_df, "rank", F.lit(1), ["size"], "bucket", ["turn", "row"]
    )

    rank_offsets = long_array(
        lengths_to_offsets(
            np.array([histogram.get(size, 0) for size in range(capacity)])
        )
    )
    rank, run = F.col("rank"), F.col("run")
    index_in_run = F.call_function(
        "div", rank - long_array(first_ranks)[run], long_array(pieces_per_sequence)[run]
    )
    preceding_rows = (
        Window.partitionBy("sequence_id")
        .orderBy(rank.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assigned_df = (
        ranked_df.withColumn("rank", rank + rank_offsets[F.col("size")])
        .withColumn("run", count_at_most(first_ranks, rank) - 1)
        .withColumn("sequence_id", long_array(first_sequence_ids)[run] + index_in_run)
        .withColumn(
            "offset", F.coalesce(F.sum("boxed.length").over(preceding_rows), F.lit(0))
        )
    )
    return unpack_rows(assigned_df, "sequence_id", "offset")


def _slot_runs(plan: Counter[Pattern]) -> tuple[list[int], list[int], list[int]]:
    """Return the first rank, first sequence id and pieces per sequence for each (size, pattern), ordered by size."""
    runs, next_sequence_id = [], 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        runs += [
            (size, next_sequence_id, count, count * repeats)
            for size, count in Counter(pattern).items()
        ]
        next_sequence_id += repeats
    _, first_sequence_ids, pieces_per_sequence, slot_counts = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return (
        lengths_to_offsets(slot_counts)[:-1].tolist(),
        first_sequence_ids.tolist(),
        pieces_per_sequence.tolist(),
    )


def padded_sequences(
    assigned_df: DataFrame,
    pad_id: int,
    window: int = WINDOW,
    origin: Sequence[str] = (),
    compressed: bool = False,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids`` padded to the window, and the piece ``lengths`` in order.

    If ``origin`` names piece columns, ``origins`` lists their values in the same order. Set ``compressed`` if the input
    ids are compressed; the output ids are always uncompressed.
    """
    origin_fields = [F.struct(*origin).alias("origins")] if origin else []
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", *origin_fields))
    )
    grouped_df = assigned_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    origin_cols = ["pieces.origins"] if origin else []
    sequences_df = grouped_df.select(
        "sequence_id",
        "pieces.ids",
        F.col("pieces.length").alias("lengths"),
        *origin_cols,
    )
    if compressed:
        sequences_df = sequences_df.mapInArrow(_decompress_batches, sequences_df.schema)
    concatenated_ids = F.aggregate(
        "ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        window * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return sequences_df.withColumn("ids", padded_ids)


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids_index = batch.schema.get_field_index("ids")
        for start in range(0, len(batch), _SEQUENCES_PER_BATCH):
            chunk = batch.slice(start, _SEQUENCES_PER_BATCH)
            rows = zip(
                chunk["ids"].to_pylist(), chunk["lengths"].to_pylist(), strict=True
            )
            ids = pa.array(
                [list(map(_decompress, pieces, lengths)) for pieces, lengths in rows],
                chunk["ids"].type,
            )
            yield chunk.set_column(ids_index, chunk.field(ids_index), ids)
    release_memory()
