"""Count tokens with finite-state transducers, splitting long texts into chunks that are counted across tasks.

Within a task, ``PreTokenizer`` composes state maps with a parallel prefix scan, and ``MergeTransducer`` sums the token
counts on its transitions. Across tasks, a chunk's state map can be stored compactly, because whitespace after a letter
or digit resets both transducers to a known state. The map consists of the *head* before the first reset point, whose
count depends on the entry state; the token count between the first and last reset points; and the *tail*, which is the
exit state. A prefix scan over a text's chunks groups adjacent tails and heads into boundary segments (``seam``), and
each segment is counted once.
"""

import json
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultloom.llm.corpus import text_key, text_or_empty
from faultloom.llm.tokenizer import TokenCounter, read_tokenizer_definition
from faultloom.llm.workspace import cache_per_worker, configure_arrow_batch_size

_RESET_PATTERN = re.compile(r"(?<=\w)[ \t\r\n]")
_LAST_RESET_PATTERN = re.compile(r"(?s).*\w(?=[ \t\r\n])")


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, chunk_chars: int = 2**16
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document, with counts matching the ``tokenizers`` library.

    No special tokens are added, and a special token in the text counts as one token. Null text is treated as empty, and
    invalid UTF-8 bytes count as U+FFFD. Duplicate rows are preserved. Other columns are ignored. Only texts longer than
    one chunk are shuffled; the counts do not depend on ``chunk_chars``.
    """
    definition = read_tokenizer_definition(tokenizer_path)
    if any(
        _RESET_PATTERN.search(token["content"])
        for token in json.loads(definition)["added_tokens"]
    ):
        raise ValueError("Added tokens of several words are not supported.")
    configure_arrow_batch_size(docs.sparkSession)
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, definition)

    @F.arrow_udf("bigint")
    def count_udf(texts: pa.Array) -> pa.Array:
        return pa.array(get_counter().count(texts))

    texts = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    is_short = F.col("n_bytes") <= chunk_chars
    short_counts = texts.filter(is_short).select(
        "doc_id", "n_bytes", count_udf("text").alias("n_tokens")
    )
    return short_counts.unionByName(
        _compose_state_maps(
            _state_maps(texts.filter(~is_short), get_counter, chunk_chars), count_udf
        )
    )


def _state_maps(
    texts: DataFrame, get_counter: Callable[[], TokenCounter], chunk_chars: int
) -> DataFrame:
    """Compute each chunk's ``head``, ``inner`` token count and ``tail``.

    If a chunk has no reset point, its head is the whole chunk and its tail is null.
    """

    @F.arrow_udf("head string, inner bigint, tail string")
    def state_map_udf(chunks: pa.Array) -> pa.Array:
        heads, middles, tails = (
            pa.array(part, pa.string())
            for part in zip(*map(_split_at_resets, chunks.to_pylist()))
        )
        return pa.StructArray.from_arrays(
            [heads, get_counter().count(middles), tails], ["head", "inner", "tail"]
        )

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), 0)
    doc_key = F.struct("doc_id", "n_bytes", text_key().alias("text_key"))
    return (
        texts.select(doc_key.alias("identity"), "text")
        .select("identity", F.posexplode(chunks).alias("index", "chunk"))
        .groupBy("identity", "index", "chunk")
        .agg(F.count("*").cast("int").alias("repeats"))
        .select("identity", "repeats", "index", state_map_udf("chunk").alias("map"))
        .select("identity", "repeats", "index", "map.*")
    )


def _split_at_resets(chunk: str) -> tuple[str, str, str | None]:
    if not (first_reset := _RESET_PATTERN.search(chunk)):
        return chunk, "", None
    tail_start = _LAST_RESET_PATTERN.match(chunk).end()
    return (
        chunk[: first_reset.start()],
        chunk[first_reset.start() : tail_start],
        chunk[tail_start:],
    )


def _compose_state_maps(
    state_maps: DataFrame, count_udf: Callable[[Column], Column]
) -> DataFrame:
    preceding_chunks = (
        Window.partitionBy("identity")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fragments = state_maps.withColumn(
        "seam", F.count("tail").over(preceding_chunks)
    ).selectExpr(
        "identity",
        "repeats",
        "index",
        "stack(2, seam, head, `inner`, seam + 1, tail, 0L) AS (seam, text, `inner`)",
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("index", "text")))["text"]
    return (
        fragments.filter(F.col("text").isNotNull())
        .groupBy("identity", "repeats", "seam")
        .agg(
            F.concat_ws("", sorted_fragments).alias("text"),
            F.sum("inner").alias("inner"),
        )
        .select(
            "identity",
            "repeats",
            (count_udf(F.col("text")) + F.col("inner")).alias("n_tokens"),
        )
        .groupBy("identity", "repeats")
        .agg(F.array_repeat(F.sum("n_tokens"), "repeats").alias("per_row"))
        .select(
            "identity.doc_id",
            "identity.n_bytes",
            F.explode("per_row").alias("n_tokens"),
        )
    )
