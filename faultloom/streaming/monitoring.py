"""Streaming jobs that maintain the plant's missing-value profile, verdicts and inspection outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultloom.functions.layout import sensor_columns
from faultloom.functions.verdicts import has_valid_probability, verdict_counts
from faultloom.operators.missing import (
    FOR_CLEANING,
    GAP_TABLE,
    GapProfile,
    passes_rule,
    count_non_missing,
)
from faultloom.operators.ordering import is_skewed_key
from faultloom.operators.outcomes import (
    decided,
    inspection_outcomes,
    latest_verdicts,
    unit_scores,
)
from faultloom.operators.thresholds import with_prediction
from faultloom.runtime import run_concurrently, materialize
from faultloom.settings import DEFAULT_COSTS, ID, ErrorCosts
from faultloom.sources.schemas import LABELLED_EXPORT
from faultloom.sources.store import OutputFolder
from faultloom.sources.tables import read_table
from faultloom.streaming.runner import (
    CATCH_UP,
    Pace,
    first_arrivals,
    keep_current,
    read_stream,
    start,
)

_UNIT_HOUR = (ID, "hour")


def stream_missing_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Update per-sensor missing-value counts in ``gap_profile`` without rereading old export files."""
    units = read_stream(spark, data_dir, LABELLED_EXPORT, pace)
    output = OutputFolder(spark, output_dir)
    sensors = sensor_columns(units)
    table = output.table("gap_profile")

    def write_profile(counts: DataFrame, _: str) -> None:
        profile = GapProfile.from_counts(counts, sensors).table(spark)
        table.replace(profile.withColumn("kept", passes_rule(FOR_CLEANING)).coalesce(1))

    counts = count_non_missing(units, sensors)
    start(
        counts, write_profile, output, "gap_profile", pace, mode="complete"
    ).awaitTermination()
    return table.read_or_empty(f"{GAP_TABLE}, kept boolean")


def stream_hourly_verdict_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Count verdicts per hour and model in ``hourly_verdicts``; late rows update their hour's counts."""
    score_log = read_stream(spark, data_dir, "score_log", pace).filter(
        has_valid_probability()
    )
    scores = score_log.select("score_id", "model_id", "scored_at", "probability")
    configs = read_table(spark, data_dir, "model_configs")
    # Avoid date_trunc: it converts through the session time zone, where DST may skip an hour.
    hour = F.expr(
        "cast(date(scored_at) AS timestamp_ntz) + make_dt_interval(0, hour(scored_at))"
    )
    counts = (
        with_prediction(first_arrivals(scores, "score_id"), configs)
        .groupBy(hour.alias("hour_start"), "model_id")
        .agg(*verdict_counts(), F.avg("probability").alias("mean_probability"))
    )
    output = OutputFolder(spark, output_dir)
    return keep_current(
        counts, output, "hourly_verdicts", ["hour_start", "model_id"], pace
    )


def stream_latest_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each unit's latest verdict into ``latest_verdicts``; an older score never overwrites it."""
    configs = read_table(spark, data_dir, "model_configs")
    verdicts = latest_verdicts(read_stream(spark, data_dir, "score_log", pace), configs)
    return keep_current(
        verdicts, OutputFolder(spark, output_dir), "latest_verdicts", [ID], pace
    )


def stream_inspection_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
    costs: ErrorCosts = DEFAULT_COSTS,
) -> DataFrame:
    """As-of join inspections to unit scores and upsert the results into ``inspection_outcomes``.

    ``unit_history`` stores scores and inspections by unit and hour, and ``unit_hours`` stores the last
    score of each unit-hour. A micro-batch recomputes only the hours that receive new events or into
    which one of its scores is carried forward. Late scores therefore update the outcomes they affect,
    and the full history of a frequently measured unit is never scanned.
    """
    output = OutputFolder(spark, output_dir)
    configs = read_table(spark, data_dir, "model_configs")
    history = output.keyed_table("unit_history", *_UNIT_HOUR, "is_score", "event_id")
    hours = output.keyed_table("unit_hours", *_UNIT_HOUR)
    outcomes = output.keyed_table("inspection_outcomes", "inspection_id")
    # Unlike date functions, subtraction does not convert through the session time zone.
    epoch_seconds = F.expr(
        "coalesce(scored_at, inspected_at) - TIMESTAMP_NTZ '1970-01-01'"
    ).cast("bigint")
    key_columns = {
        "hour": F.floor(epoch_seconds / 3600),
        "is_score": F.col("score_id").isNotNull(),
        "event_id": F.coalesce("score_id", "inspection_id"),
    }

    def process_batch(batch: DataFrame, _: str) -> None:
        events = materialize(batch.distinct().withColumns(key_columns))
        affected_hours = materialize(
            _get_affected_hours(
                events, hours.lookup(events) if hours.exists() else None
            )
        )
        updated_hours = affected_hours.filter("is_new").select(
            *_UNIT_HOUR, "last_score"
        )
        run_concurrently(
            spark, lambda: history.upsert(events), lambda: hours.upsert(updated_hours)
        )
        stored_events = materialize(history.lookup(affected_hours, _UNIT_HOUR))
        # Scores from this batch are already in stored_events, unless their timestamp (and so their hour) is null.
        is_loaded = F.expr("carried <=> carried_new AND carried.scored_at IS NOT NULL")
        prior_scores = affected_hours.filter(
            F.col("carried").isNotNull() & ~is_loaded
        ).select(ID, "carried.*")
        scores = (
            stored_events.filter("is_score")
            .select(*prior_scores.columns)
            .union(prior_scores)
        )
        outcomes.upsert(
            inspection_outcomes(
                stored_events.filter("NOT is_score"), scores, configs, costs
            )
        )

    events = unit_scores(read_stream(spark, data_dir, "score_log", pace)).unionByName(
        decided(read_stream(spark, data_dir, "inspections", pace)),
        allowMissingColumns=True,
    )
    start(events, process_batch, output, "inspection_outcomes", pace).awaitTermination()
    return outcomes.read_or_empty(
        "inspection_id bigint, id bigint, score_id bigint, outcome string, cost int"
    )


def _get_affected_hours(events: DataFrame, stored_hours: DataFrame | None) -> DataFrame:
    """Return the unit-hours to recompute, with their ``last_score`` and the latest earlier score (``carried``)."""
    score = F.when(
        F.col("is_score"), F.struct("scored_at", "score_id", "model_id", "probability")
    )
    hours = events.select(
        *_UNIT_HOUR, score.alias("last_score"), F.lit(True).alias("is_new")
    )
    # The aggregation and the window share one shuffle by unit, so pre-aggregate skewed units by hour.
    is_skewed = is_skewed_key(events, ID)
    preaggregated = (
        hours.filter(is_skewed)
        .groupBy(*_UNIT_HOUR, "is_new")
        .agg(F.max("last_score").alias("last_score"))
    )
    hours = hours.filter(~is_skewed).unionByName(preaggregated)
    if stored_hours is not None:
        hours = hours.unionByName(stored_hours.withColumn("is_new", F.lit(False)))
    preceding_window = (
        Window.partitionBy(ID)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hours.repartition(ID)
        .groupBy(*_UNIT_HOUR)
        .agg(
            F.max("last_score").alias("last_score"),
            F.max(F.when(F.col("is_new"), F.col("last_score"))).alias("last_new_score"),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumn("carried", F.max("last_score").over(preceding_window))
        .withColumn("carried_new", F.max("last_new_score").over(preceding_window))
        .filter("is_new OR carried = carried_new")
    )
