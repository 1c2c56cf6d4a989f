"""End-to-end tests for the corpus jobs and pipeline."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from faultloom.llm import jobs, jobs_sql
from faultloom.llm.packing import WINDOW
from faultloom.llm.tokenizer import read_tokenizer_definition
from faultloom.runtime import create_small_table
from tests.comparing import assert_tables_equal, connect
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_rows,
    text,
)

JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.quality_rule_verdicts,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.repeated_passages,
    jobs.token_counts,
    jobs.mix_ledger,
    jobs.packed_pieces,
    jobs.shard_manifest,
    corpus_pipeline.run,
)


def write_data_dir(path, docs, labels=()) -> str:
    docs.write.parquet(f"{path}/documents.parquet")
    labels_df = create_small_table(
        docs.sparkSession, labels, "doc_id bigint, quality int, toxic int"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_data_dir(tmp_path, documents(spark, []))).collect() == []


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.exact_copies, jobs_sql.EXACT_DUPLICATES),
        (jobs.near_copies, jobs_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_dedup_jobs_match_reference_sql(spark, sample_dir, job, sql):
    assert_tables_equal(
        job(spark, sample_dir), connect(sample_dir).sql(sql).to_arrow_table()
    )


def test_shard_manifest_records_sizes_and_checksums(spark, tmp_path):
    manifest = jobs.shard_manifest(
        spark, write_data_dir(tmp_path, make_edge_case_documents(spark))
    )
    encoded = [(row[0], (row[1] or "").encode()) for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes", None)
        for doc_id, content in encoded
    ]
    assert collect_sorted_rows(manifest.drop("shard", "slot")) == sort_rows(expected)


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.remove_exact_copies, [1, 7, 7, None, None]),
        (corpus_pipeline.remove_near_copies, [7, 8, None]),
    ],
)
def test_dedup_stages_handle_unfiltered_edge_cases(spark, stage, dropped):
    docs = make_edge_case_documents(spark)
    deduplicated = stage(spark, docs, "")
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) + Counter(
        dropped
    ) == Counter(row[0] for row in EDGE_CASE_ROWS)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [
        (i, text(i, 100), "en", ("web", "books", None)[i % 3]) for i in range(100, 200)
    ]
    # Deliberately corrupted synthetic texts.
    corrupted = [(i, text(i, 50).replace(" ", " ### ")) for i in range(200, 240)]
    duplicates = [(300, text(100, 100).replace("a", "A", 3)), (301, text(101, 99))]
    labels = [(i, int(i < 200), 0) for i in range(150, 230)]
    docs = make_edge_case_documents(spark, clean + corrupted + duplicates)
    packed = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, docs, labels), f"{tmp_path}/out"
    )

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == docs.columns for df in stage_outputs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in df.collect()) for df in (docs, *stage_outputs)
    )
    blank_ids, too_short_ids = [1, 2, 3, None], [4, 5]
    assert raw - filtered - Counter(too_short_ids) == Counter(
        [*blank_ids, *range(200, 240)]
    )
    assert filtered - exact_deduped == {7: 2, None: 1, 100: 1}
    assert exact_deduped - near_deduped == {301: 1}
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 2
    assert (
        Counter(
            row.doc_id
            for row in packed.selectExpr("inline(origins)")
            .filter("start = 0")
            .collect()
        )
        == mixed
    )


def test_last_stage_packs_all_tokens_into_padded_sequences(spark):
    rows = [(i, text(i, 40 * i)) for i in (*range(1, 30), 5)]
    _, last_stage = corpus_pipeline.STAGES[-1]
    actual = Counter()
    for sequence in last_stage(spark, documents(spark, rows), "").collect():
        *segments, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert padding.tolist() == [jobs.END_ID] * (WINDOW - sum(sequence.lengths))
        for (doc_id, start), ids in zip(sequence.origins, segments, strict=True):
            actual.update((doc_id, *token) for token in enumerate(ids.tolist(), start))
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    encoded = [
        (i, tokenizer.encode(content, add_special_tokens=False).ids + [jobs.END_ID])
        for i, content in rows
    ]
    assert actual == Counter(
        (i, *token) for i, ids in encoded for token in enumerate(ids)
    )
