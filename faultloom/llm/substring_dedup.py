"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Split each text into compact windows: runs of consecutive windows that share a MinHash signature.
2. Pair each run with the earliest run of the same signature, so a passage in a million documents yields a million pairs.
3. Merge the run pairs of each document pair into candidate passages with an interval join across all bands.
4. Extract the candidate passages from the texts and verify them window by window.
5. Match the residual windows (those with no exact match in their source) against each other by fingerprint. If two
   documents share a window that is not in the earliest run, both copies reach this step, so no exact duplicate is missed.
6. The same applies to two similar windows that share a signature, so compare each window that is still unmatched with
   every earlier residual window that could be similar, until one matches or the candidates are exhausted.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultloom.llm.compact_windows import (
    Passages,
    PassageSettings,
    first_index_of,
    mask_to_ranges,
    signature_runs,
    find_similar_windows,
    select_prefix_tokens,
)
from faultloom.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind,
    text_or_empty,
    split_words,
)
from faultloom.llm.words import is_run_start, slice_by_bytes, lengths_to_offsets
from faultloom.llm.workspace import (
    MAX_LOOKUP_ROWS,
    Workspace,
    broadcast_if,
    short_lived_shuffles,
)
from faultloom.runtime import materialize

# A span is a range of words in a document; the variant distinguishes different texts with the same id.
_DOC_KEY = ("doc", "variant")
_SPAN_COLUMNS = (*_DOC_KEY, "start", "end")
_SOURCE_SPAN_COLUMNS = tuple(f"source_{name}" for name in _SPAN_COLUMNS)
# Number of bands whose runs are shuffled at once. Capping it keeps disk usage from growing with recall.
_BANDS_PER_PASS = 3
# A piece is a short range of residual windows, identified by the position of its first word.
_PIECE_KEY = (*_DOC_KEY, "piece")
_SOURCE_PIECE_KEY = tuple(f"source_{name}" for name in _PIECE_KEY)
_WINDOWS_PER_PIECE = 128
# Each pass over the residual windows extends the searched part of a token's posting list by this factor.
_GROWTH_FACTOR = 32
# Match verdicts for a window. If a window has several, the highest takes precedence.
_UNMATCHED, _SIMILAR, _VERBATIM = 1, 2, 3
_NULL_ID_SENTINEL = 2**63 - 1
_PASSAGE_TYPE = "struct<start: int, end: int, source_doc_id: bigint>"


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return ``doc_id``, ``removed_words``, ``source_doc_ids``, ``passages`` and the deduplicated ``text`` per document.

    Each removed passage has its start and exclusive end word positions, and the smallest id among the documents it was
    verified against. A passage is kept in the document with the smallest id, and duplicates within a document are not
    removed. Word comparison is case-insensitive for A to Z only. A null text stays null, and a text shorter than a
    window is unchanged. Rows with the same id and text are treated as one document and get the same result; documents
    with a null id are ordered last. Other columns are ignored.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc"
        ),
        F.hash(text_or_empty()).alias("variant"),
        "text",
    )
    with Workspace(docs.sparkSession, "passages") as workspace, short_lived_shuffles(
        docs.sparkSession
    ):
        band_groups = batched(range(settings.bands), _BANDS_PER_PASS)
        pairs = [
            _join_earliest_run(
                _compute_signature_runs(texts, bands, settings), workspace
            )
            for bands in band_groups
        ]
        candidates = workspace.stage(
            _candidate_passages(reduce(DataFrame.union, pairs), settings)
        )
        verified_spans = workspace.stage(
            _verify_candidates(_with_words(candidates, texts, workspace), settings)
        )
        residual_pieces = workspace.stage(
            _inexact_match_pieces(verified_spans, settings)
        )
        exact_matches = workspace.stage(
            _find_exact_repeats(residual_pieces, settings, workspace)
        )
        duplicate_spans = verified_spans.filter(F.col("verdict") != _UNMATCHED).select(
            *_SPAN_COLUMNS, "source_doc"
        )
        for matches in (
            exact_matches,
            *_find_near_repeats(residual_pieces, exact_matches, settings, workspace),
        ):
            duplicate_spans = duplicate_spans.unionByName(matches.drop("piece"))
        removed_spans = materialize(
            _merged(duplicate_spans, _DOC_KEY, F.min("source_doc").alias("source_doc"))
        )

    passage = F.struct(
        "start",
        "end",
        F.nullif("source_doc", F.lit(_NULL_ID_SENTINEL)).alias("source_doc_id"),
    )
    passages_by_doc = removed_spans.groupBy(*_DOC_KEY).agg(
        F.sort_array(F.collect_list(passage)).alias("passages")
    )
    passages = F.coalesce("passages", F.array().cast(f"array<{_PASSAGE_TYPE}>"))
    removed_word_count = F.aggregate(
        passages, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return texts.join(
        broadcast_if(passages_by_doc, removed_spans.count() <= MAX_LOOKUP_ROWS),
        list(_DOC_KEY),
        "left",
    ).select(
        "doc_id",
        removed_word_count.cast("bigint").alias("removed_words"),
        F.sort_array(F.array_distinct(passages["source_doc_id"])).alias(
            "source_doc_ids"
        ),
        passages.alias("passages"),
        F.when(F.isnull("passages"), F.col("text"))
        .otherwise(_remove_passages(F.col("text"), F.col("passages")))
        .alias("text"),
    )


def _compute_signature_runs(
    texts: DataFrame, bands: Sequence[int], settings: PassageSettings
) -> DataFrame:
    """Compute the ``signature`` and span of each run.

    When several runs in a batch share a signature, ``leads`` flags the first and ``follows`` flags the rest.
    """

    def compute_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch = batch.sort_by([(name, "ascending") for name in _DOC_KEY])
            runs = [
                signature_runs(batch["text"][row_slice], bands, settings)
                + [[0], [row_slice.start], [0], [0]]
                for row_slice in slice_by_bytes(batch["text"], 2**19)
            ]
            runs = np.concatenate(runs, axis=1)
            signatures, row_indices, starts, ends = runs[
                :, np.argsort(runs[0], kind="stable")
            ]
            is_follower = ~is_run_start(signatures)
            yield pa.record_batch(
                {
                    "signature": signatures,
                    **{name: batch[name].take(row_indices) for name in _DOC_KEY},
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                    "follows": is_follower,
                    "leads": ~is_follower & np.roll(is_follower, -1),
                }
            )

    schema = "signature bigint, doc bigint, variant int, start int, end int, follows boolean, leads boolean"
    return texts.select(*_DOC_KEY, "text").mapInArrow(compute_runs, schema)


def _join_earliest_run(runs: DataFrame, workspace: Workspace) -> DataFrame:
    """Pair the span of each later run with its source span: the earliest run with the same signature.

    To avoid skew from common passages, only one run per batch goes to a signature's window partition. Its followers
    pass through under a salted key and are then joined to the source found for their leader.
    """
    by_signature = (
        Window.partitionBy("signature", "bystander")
        .orderBy(*_SPAN_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_later = F.struct(*_SPAN_COLUMNS) != F.col("source")
    runs_with_source = workspace.stage(
        runs.withColumn("bystander", F.when(F.col("follows"), F.hash(*_DOC_KEY)))
        .withColumn("source", F.first(F.struct(*_SPAN_COLUMNS)).over(by_signature))
        .filter(is_later | F.col("follows") | F.col("leads"))
    )
    leader_sources = workspace.lookup(
        runs_with_source.filter("leads").select("signature", "source").distinct()
    )
    followers = (
        runs_with_source.filter("follows")
        .drop("source")
        .join(leader_sources, "signature")
    )
    pairs = (
        runs_with_source.filter("not follows").unionByName(followers).filter(is_later)
    )
    return pairs.select(*_SPAN_COLUMNS, "source.*").toDF(
        *_SPAN_COLUMNS, *_SOURCE_SPAN_COLUMNS
    )


def _merged(
    ranges: DataFrame,
    keys: Sequence[str],
    *aggregations: Column,
    shift: Column | None = None,
) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) ranges per key, unless ``shift`` differs by more than 1."""
    by_start = Window.partitionBy(*keys).orderBy(
        "start", *(name for name in ranges.columns if name not in keys)
    )
    is_group_start = F.col("start") > F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    if shift is not None:
        is_group_start |= F.abs(shift - F.lag(shift).over(by_start)) > 1
    return (
        ranges.withColumn("opens", is_group_start)
        .withColumn("stretch", F.count_if("opens").over(by_start))
        .groupBy(*keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregations)
        .drop("stretch")
    )


def _candidate_passages(pairs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Merge run pairs that overlap or are adjacent in the later document and have a similar offset to the same source.

    Each source span is rounded outward to a grid whose step is at most an eighth of the span's length. This bounds the
    number of distinct passages extracted from a text by its length, however many documents copy from it.
    """
    shift = (F.col("start") - F.col("source_start")) / (2 * settings.min_words)
    source_bounds = F.min("source_start").alias("source_start"), F.max(
        "source_end"
    ).alias("source_end")
    start = F.col("source_start")
    end = F.col("source_end")
    grid_step = F.pow(2, F.greatest(F.floor(F.log2(end - start)) - 3, F.lit(0))).cast(
        "int"
    )
    merged = _merged(
        pairs, (*_DOC_KEY, "source_doc", "source_variant"), *source_bounds, shift=shift
    )
    return merged.withColumns(
        {
            "source_start": start - start % grid_step,
            "source_end": end + F.pmod(-end, grid_step),
        }
    )


def _with_words(
    candidates: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``words`` and ``source_words`` to the candidates, extracting each distinct passage from its text once."""
    target_spans = candidates.select(*_SPAN_COLUMNS, F.lit(False).alias("is_source"))
    spans = target_spans.union(
        candidates.select(*_SOURCE_SPAN_COLUMNS, F.lit(True)).distinct()
    )
    spans_by_doc = spans.groupBy(*_DOC_KEY).agg(
        F.collect_list(F.struct("start", "end", "is_source")).alias("places")
    )

    def extract_passages(words: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return F.concat_ws(
                " ", F.slice(words, span["start"] + 1, span["end"] - span["start"])
            )

        return F.transform(
            "places", lambda span: span.withField("words", extract_span(span))
        )

    texts_with_spans = texts.join(
        broadcast_if(spans_by_doc, 2 * candidates.count() <= MAX_LOOKUP_ROWS),
        list(_DOC_KEY),
    )
    passages = workspace.stage(
        texts_with_spans.select(
            *_DOC_KEY, F.inline(bind(split_words(F.col("text")), extract_passages))
        )
    )
    sources = (
        passages.filter("is_source")
        .select(*_SPAN_COLUMNS, "words")
        .toDF(*_SOURCE_SPAN_COLUMNS, "source_words")
    )
    return candidates.join(sources, list(_SOURCE_SPAN_COLUMNS)).join(
        passages.filter("not is_source"), list(_SPAN_COLUMNS)
    )


def _verify_candidates(candidates: DataFrame, settings: PassageSettings) -> DataFrame:
    """Compare each candidate with its source and return spans labeled with a ``verdict``.

    The result has the spans that duplicate ``source_doc``, plus an unmatched row with ``words`` for every candidate
    that is not entirely an exact match.
    """

    def classify_windows(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int]]:
        target = Passages(batch["words"], settings)
        source = Passages(batch["source_words"], settings)
        for index, same_doc_offset in enumerate(batch["lead"].to_pylist()):
            source_positions = first_index_of(
                target.fingerprints(index), source.fingerprints(index)
            )
            is_duplicate = source_positions >= 0
            if same_doc_offset is not None:
                is_duplicate &= source_positions < same_doc_offset + np.arange(
                    len(source_positions)
                )
            unmatched = np.flatnonzero(~is_duplicate)
            if len(unmatched):
                yield index, 0, len(source_positions), _UNMATCHED
            if same_doc_offset is not None:
                continue
            if len(unmatched) < len(source_positions):
                yield from (
                    (index, start, stop, _VERBATIM)
                    for start, stop in mask_to_ranges(is_duplicate).tolist()
                )
            if len(unmatched) and len(
                similar := find_similar_windows(
                    target.tokens(index), source.tokens(index), unmatched, settings
                )
            ):
                is_duplicate[similar] = True
                yield from (
                    (index, start, stop, _SIMILAR)
                    for start, stop in mask_to_ranges(is_duplicate).tolist()
                )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["words"], 2**18)
        ):
            row_indices, starts, stops, verdicts = (
                np.array(list(classify_windows(sub_batch)), np.int64).reshape(-1, 4).T
            )
            passage_starts = sub_batch["start"].to_numpy()[row_indices]
            yield pa.record_batch(
                {
                    **{
                        name: pc.take(sub_batch[name], row_indices)
                        for name in (*_DOC_KEY, "source_doc")
                    },
                    "start": (passage_starts + starts).astype(np.int32),
                    "end": (passage_starts + stops - 1 + settings.min_words).astype(
                        np.int32
                    ),
                    "verdict": verdicts.astype(np.int8),
                    "words": sub_batch["words"].take(
                        pa.array(row_indices, mask=verdicts != _UNMATCHED)
                    ),
                }
            )

    # Within a single document, a window is only a duplicate if the source occurrence comes before it.
    is_same_doc = (F.col("doc") == F.col("source_doc")) & (
        F.col("variant") == F.col("source_variant")
    )
    same_doc_offset = F.when(is_same_doc, F.col("start") - F.col("source_start"))
    inputs = candidates.select(
        *_DOC_KEY,
        "source_doc",
        "start",
        same_doc_offset.alias("lead"),
        "words",
        "source_words",
    )
    schema = "doc bigint, variant int, source_doc bigint, start int, end int, verdict tinyint, words string"
    return inputs.mapInArrow(verify, schema)


def _inexact_match_pieces(
    verified_spans: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Deduplicate the verified windows that have no exact match in any source and group them into pieces.

    Each piece has ``tokens``, ``fingerprints`` and ``open``, the relative positions of windows with no near match either.
    """

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        spans = batch["found"].flatten()
        offsets = lengths_to_offsets(pc.list_value_length(batch["found"]).to_numpy())
        passages = Passages(spans.field("words"), settings)
        starts, ends, verdicts = (
            spans.field(name).to_pylist() for name in ("start", "end", "verdict")
        )
        for row_index, (low, high) in enumerate(pairwise(offsets.tolist())):
            tokens, fingerprints, window_verdicts = np.zeros(
                (3, max(ends[low:high])), np.int64
            )
            for index in range(low, high):
                start = starts[index]
                stop = ends[index] - settings.min_words + 1
                window_verdicts[start:stop] = verdicts[index]
                if verdicts[index] == _UNMATCHED:
                    tokens[start : stop + settings.span - 1] = passages.tokens(
                        index
                    ).view(np.int64)
                    fingerprints[start:stop] = passages.fingerprints(index)
            for range_start, range_stop in mask_to_ranges(
                (window_verdicts == _UNMATCHED) | (window_verdicts == _SIMILAR)
            ).tolist():
                for start, stop in pairwise(
                    [*range(range_start, range_stop, _WINDOWS_PER_PIECE), range_stop]
                ):
                    unmatched = np.flatnonzero(
                        window_verdicts[start:stop] == _UNMATCHED
                    ).astype(np.int32)
                    yield row_index, start, tokens[
                        start : stop + settings.span - 1
                    ], fingerprints[start:stop], unmatched

    def build_piece_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch.slice(start, 64)
            for batch in batches
            for start in range(0, len(batch), 64)
        ):
            if pieces := list(iter_pieces(sub_batch)):
                row_indices, starts, tokens, fingerprints, unmatched = map(
                    pa.array, zip(*pieces, strict=True)
                )
                columns = [sub_batch[name].take(row_indices) for name in _DOC_KEY]
                columns += [starts.cast(pa.int32()), tokens, fingerprints, unmatched]
                yield pa.record_batch(
                    columns, names=[*_PIECE_KEY, "tokens", "fingerprints", "open"]
                )

    sorted_spans = F.sort_array(
        F.collect_list(F.struct("verdict", "start", "end", "words"))
    )
    by_doc = (
        verified_spans.groupBy(*_DOC_KEY)
        .agg(sorted_spans.alias("found"))
        .filter(F.array_contains("found.verdict", _UNMATCHED))
    )
    schema = "doc bigint, variant int, piece int, tokens array<bigint>, fingerprints array<bigint>, open array<int>"
    return by_doc.mapInArrow(build_piece_batches, schema)


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one document, with their row count as ``holders``."""
    doc_hash = F.xxhash64(*_DOC_KEY)
    key_counts = df.groupBy(key).agg(
        (F.min(doc_hash) < F.max(doc_hash)).alias("shared"),
        F.count("*").alias("holders"),
    )
    return key_counts.filter("shared").drop("shared")


def _find_exact_repeats(
    residual_pieces: DataFrame, settings: PassageSettings, workspace: Workspace
) -> DataFrame:
    """Return the windows whose fingerprint also occurs in an earlier document."""
    doc_key = F.struct(*_DOC_KEY)
    start = F.col("piece") + F.col("position")
    windows = residual_pieces.select(
        *_PIECE_KEY, F.posexplode("fingerprints").alias("position", "fingerprint")
    )
    windows = workspace.stage(
        windows.join(
            workspace.lookup(_find_shared_keys(windows, "fingerprint")),
            "fingerprint",
            "semi",
        )
    )
    earliest_docs = workspace.lookup(
        windows.groupBy("fingerprint").agg(F.min(doc_key).alias("earliest"))
    )
    duplicates = windows.join(earliest_docs, "fingerprint").filter(
        doc_key > F.col("earliest")
    )
    bounds = start.alias("start"), (start + settings.min_words).alias("end")
    return duplicates.select(
        *_PIECE_KEY, *bounds, F.col("earliest.doc").alias("source_doc")
    )


def _find_near_repeats(
    residual_pieces: DataFrame,
    exact_matches: DataFrame,
    settings: PassageSettings,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield DataFrames of unmatched windows that are near duplicates of a residual window in an earlier document.

    Windows in ``exact_matches`` are skipped. Prefix filtering compares a window only with pieces that contain one of
    its prefix tokens, so documents that merely share a phrase are never paired. Candidates are probed in growing
    batches until the window matches, so many variants of one passage produce few pairs each.
    """
    if settings.similarity == 1:
        return
    tokens = residual_pieces.select(
        *_PIECE_KEY, F.explode(F.array_distinct("tokens")).alias("token")
    )
    postings = workspace.stage(
        tokens.join(workspace.lookup(_find_shared_keys(tokens, "token")), "token")
    )
    token_counts = postings.groupBy(*_PIECE_KEY).agg(
        F.collect_list(F.struct("token", "holders")).alias("counts")
    )
    token_counts = token_counts.filter(F.size("counts") >= settings.min_shared)
    probes = _filter_unmatched_windows(
        residual_pieces.drop("fingerprints"), exact_matches
    ).join(token_counts, list(_PIECE_KEY))
    sources = residual_pieces.select(*_PIECE_KEY, "tokens").toDF(
        *_SOURCE_PIECE_KEY, "source_tokens"
    )
    bucket = F.pmod(F.xxhash64(*_PIECE_KEY), F.col("holders"))
    low, high = 0, _GROWTH_FACTOR
    while True:
        probes, probe_count = workspace.stage_and_count(
            _with_prefix_tokens(probes, low, settings)
        )
        if not probe_count:
            return
        pass_postings = (
            postings.filter(bucket.between(low, high - 1))
            .select("token", *_PIECE_KEY)
            .toDF("token", *_SOURCE_PIECE_KEY)
        )
        pairs = probes.select(*_PIECE_KEY, F.explode("telling").alias("token")).join(
            pass_postings, "token"
        )
        is_later = F.struct(*_DOC_KEY) > F.struct(
            *(F.col(f"source_{name}").alias(name) for name in _DOC_KEY)
        )
        pairs = (
            pairs.filter(is_later)
            .drop("token")
            .distinct()
            .join(sources, list(_SOURCE_PIECE_KEY))
        )
        matches = workspace.stage(
            _compare_windows(pairs.join(probes, list(_PIECE_KEY)), settings)
        )
        yield matches
        probes = _filter_unmatched_windows(probes.drop("telling"), matches)
        low = high
        high = high * _GROWTH_FACTOR


def _filter_unmatched_windows(pieces: DataFrame, matches: DataFrame) -> DataFrame:
    """Remove matched windows from each piece's ``open`` list and drop the pieces that have none left."""
    matched_positions = matches.groupBy(*_PIECE_KEY).agg(
        F.collect_set(F.col("start") - F.col("piece")).alias("closed")
    )
    unmatched = F.coalesce(F.array_except("open", "closed"), "open")
    pieces = pieces.join(matched_positions, list(_PIECE_KEY), "left").withColumn(
        "open", unmatched
    )
    return pieces.filter(F.size("open") > 0).drop("closed")


def _with_prefix_tokens(
    pieces: DataFrame, probed_buckets: int, settings: PassageSettings
) -> DataFrame:
    """Add the prefix tokens with a frequency above ``probed_buckets`` as ``telling``, dropping pieces that have none."""

    def iter_prefix_tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for tokens, counts, unmatched in zip(
            batch["tokens"], batch["counts"], batch["open"], strict=True
        ):
            tokens = tokens.values.to_numpy()
            count_indices = first_index_of(
                tokens, counts.values.field("token").to_numpy()
            )
            frequencies = np.where(
                count_indices >= 0,
                counts.values.field("holders").to_numpy()[count_indices],
                0,
            )
            prefix_indices = select_prefix_tokens(
                frequencies, unmatched.values.to_numpy(), settings
            )
            yield np.unique(
                tokens[prefix_indices[frequencies[prefix_indices] > probed_buckets]]
            )

    def append_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix_tokens = pa.array(
                list(iter_prefix_tokens(batch)), pa.list_(pa.int64())
            )
            yield batch.append_column("telling", prefix_tokens).filter(
                pc.greater(pc.list_value_length(prefix_tokens), 0)
            )

    return pieces.mapInArrow(
        append_prefix_tokens, f"{pieces.schema.toDDL()}, telling array<bigint>"
    )


def _compare_windows(pairs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return the ``open`` windows with a near match in ``source_tokens``, each with its smallest matching ``source_doc``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = zip(
                batch["tokens"], batch["source_tokens"], batch["open"], strict=True
            )
            similar = [
                find_similar_windows(
                    *(field.values.to_numpy() for field in row), settings
                )
                for row in rows
            ]
            row_indices = np.repeat(np.arange(len(batch)), list(map(len, similar)))
            matches = batch.select([*_PIECE_KEY, "source_doc"]).take(row_indices)
            yield matches.append_column(
                "start", pa.array(matches["piece"].to_numpy() + np.concatenate(similar))
            )

    inputs = pairs.select(*_PIECE_KEY, "source_doc", "tokens", "source_tokens", "open")
    windows = inputs.mapInArrow(
        compare, "doc bigint, variant int, piece int, source_doc bigint, start int"
    )
    earliest_matches = windows.groupBy(*_PIECE_KEY, "start").agg(
        F.min("source_doc").alias("source_doc")
    )
    return earliest_matches.withColumn("end", F.col("start") + settings.min_words)


def _remove_passages(text: Column, passages: Column) -> Column:
    """Remove the words in ``passages``, and their trailing whitespace, from a text. The passages must be sorted."""

    def drop_passage_words(words: Column) -> Column:
        starts = F.array_prepend(passages["end"], 0)
        ends = F.array_append(passages["start"], F.size(words))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN + WHITESPACE_PATTERN), 0)
    return F.concat_ws(
        "",
        F.regexp_extract(text, f"^{WHITESPACE_PATTERN}", 0),
        bind(words, drop_passage_words),
    )
