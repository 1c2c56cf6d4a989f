"""Small test corpora and helpers. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultloom.runtime import create_small_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "Shard",
    "slot",
    "key",
    "size",
    "row",
    "boxed",
    "identity",
    "kept",
    "features",
    "probability",
    "label",
    "digest",
    "start",
    "doc",
    "item",
    "position",
    "group",
    "n_words",
    "n_bytes",
    "text_key",
    "odd.name",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce no common word sequences in practice."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioustrnlé", k=rng.randint(3, 7))) for _ in range(count)
    ]


def text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def split_words(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def ascii_lowercase(content: str | None) -> str:
    return (content or "").translate(_LOWER)


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", "en", "books"),
    (5, "Ünï cödé 漢字 😀 İ\x00 <|endoftext|> it's\n\nit's  ", None, None),
    (6, text(6, 15_000), "en", "books"),
    (7, text(7, 80), "de", "web"),
    (7, text(7, 80), "de", "web"),
    (7, text(70, 60), "de", "web"),
    (8, text(7, 80), "de", "Ärchiv"),
    (None, text(7, 80), "de", "web"),
    (None, text(9, 70), "fr", "web"),
    (None, None, None, None),
    (-(2**63), text(10, 55), "fr", "web"),
]


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    return create_small_table(
        spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA
    ).repartition(num_partitions)


def make_edge_case_documents(spark: SparkSession, extra_rows=()) -> DataFrame:
    """Create documents with nulls, empty and long texts, duplicate rows and IDs, and conflicting column names."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return documents(spark, [*EDGE_CASE_ROWS, *extra_rows]).select(
        "*", *extra_columns, F.create_map(F.lit(1), "lang").alias("tags")
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)
