"""Jobs for in-service engines: scoring, diagnosis, triage, and single-engine requests.

`model_dir` is a directory of models published by training; if omitted, the checkpoints table is used.
All remaining useful life (RUL) thresholds are exclusive and apply to the unrounded prediction.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    first,
    flatten,
    floor,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    posexplode,
    reverse,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from wearline.functions.numeric import exact_mean, exact_std
from wearline.operators.histories import (
    BLOCK_BITS,
    clean_telemetry,
    filter_by_engines,
    is_complete,
    join_engine_attributes,
)
from wearline.operators.scoring import (
    get_max_context_length,
    score_latest_windows,
    select_serving_models,
)
from wearline.operators.skew import salted_join
from wearline.operators.summaries import (
    MAX_RECENT,
    MIN_RECENT,
    RECENT_DIVISOR,
    histories_as_of,
    history_changes,
)
from wearline.plans.manuals import build_text_index, search_index, search_postings
from wearline.plans.search import search_by_words
from wearline.schema import (
    ALERT_THRESHOLD,
    CHANNEL_COLUMNS,
    CRITICAL_RUL,
    CYCLE_COLUMN,
    DATASETS,
    RUL_CAP,
    SENSOR_COLUMNS,
    SERVICE_ENGINE_KEY,
    SETTING_COLUMNS,
)
from wearline.sources.storage import (
    checkpoint_with_metrics,
    ensure_checkpoint_dir,
    new_scratch_dir,
)

logger = logging.getLogger(__name__)

# The alert thresholds that planners can choose between.
THRESHOLD_CHOICES = tuple(range(10, 55, 5))

# Row count of a history's recent span, and the boundary cycles of the recent and baseline spans.
SPAN_COLUMNS = ["recent_rows", "recent_to", "recent_from", "baseline_to"]
MIN_BASELINE_DEVIATION = 1e-6
TREND_WEIGHT = 0.5
TOP_SENSORS = 3
MANUALS_PER_ENGINE = 2
ENCODER_MATCHES_SCHEMA = (
    "dataset string, unit_nr bigint, match_rank int, query_text string, entry_no bigint, id string, title string, "
    "relevance_score double, query_encoding array<float>"
)

# Each rule is (indicator sensors, hypothesis, search terms for the manuals).
# In order of precedence: the first rule that lists one of an engine's top sensors applies.
ROOT_CAUSE_RULES = [
    (
        [2, 3, 4, 11],
        "Suspected core-temperature or turbine-efficiency degradation",
        "core temperature turbine efficiency degradation",
    ),
    (
        [7, 8, 9],
        "Suspected compressor pressure-performance degradation",
        "compressor pressure performance degradation",
    ),
    (
        [12, 13, 14],
        "Suspected fuel-flow or bypass-flow anomaly",
        "fuel flow bypass flow anomaly",
    ),
    (
        [15, 16, 17, 20, 21],
        "Suspected rotational-speed or cooling-system degradation",
        "rotational speed cooling system degradation",
    ),
]
DEFAULT_ROOT_CAUSE = [
    "Suspected multivariate engine-performance degradation",
    "multivariate engine degradation",
]

# Defaults for omitted request arguments.
DEFAULT_DATASET = DATASETS[0]
DEFAULT_CYCLES = 36
SUGGESTED_ENGINES = 10
# Sentinel as-of timestamp that includes all telemetry.
MAX_TIMESTAMP = "9999-12-31 23:59:59"
# Spark pushes a row_number limit below the shuffle only up to this rank.
WINDOW_GROUP_LIMIT = 1000


def risk_band(rul: Column, threshold: Column | float = ALERT_THRESHOLD) -> Column:
    """Classify RUL as 'critical', 'warning' or 'healthy'. 'critical' applies even if the threshold is below `CRITICAL_RUL`."""
    return (
        when(rul < CRITICAL_RUL, "critical")
        .when(rul < threshold, "warning")
        .when(rul.isNotNull(), "healthy")
    )


def order_priority(rul: Column) -> Column:
    """Map RUL to a work order priority. Orders get 'LOW' only when the threshold is above the default."""
    return (
        when(rul < CRITICAL_RUL, "HIGH")
        .when(rul < ALERT_THRESHOLD, "MEDIUM")
        .when(rul.isNotNull(), "LOW")
    )


def gauge_percent(rul: Column) -> Column:
    """Return RUL as a percentage of the label cap, clamped to [0, 100]."""
    return when(rul > RUL_CAP, 100.0).when(rul < 0, 0.0).otherwise(100 * rul / RUL_CAP)


def threshold_reason(rul: Column, threshold: Column | float) -> Column:
    """Format a message stating whether the prediction is above or below the threshold."""
    template = "Model-predicted RUL %.1f cycles is %s the %.0f-cycle threshold."
    comparison = when(rul < threshold, "below").otherwise("above")
    return format_string(template, rul, comparison, lit(threshold).cast("double"))


# Scoring


def fleet_scoring(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the RUL of every in-service engine from its most recent readings."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    scores = score_latest_windows(
        clean_telemetry(telemetry.filter(col("split") == "test")),
        select_serving_models(checkpoints),
    )
    return scores.select(
        *SERVICE_ENGINE_KEY,
        "latest_cycle",
        "operating_regime",
        "context_length",
        "predicted_rul",
    )


def fleet_risk_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Build the fleet overview: each engine's risk band and gauge, joined with its dataset's KPIs.

    Writes `fleet`, partitioned by dataset and sorted by engine, and `key_figures`.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    engines, kpis = build_risk_overview(
        fleet_scoring(spark, data_dir, model_dir), threshold
    )
    engines.orderBy(*SERVICE_ENGINE_KEY).write.mode("overwrite").partitionBy(
        "dataset"
    ).parquet(f"{output_dir}/fleet")
    kpis.write.mode("overwrite").parquet(f"{output_dir}/key_figures")
    # Safe to broadcast: there is one KPI row per serving model, and the model count has already been checked.
    return engines.join(broadcast(kpis), "dataset")


def build_risk_overview(
    scores: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the scored engines with their risk band and gauge, and the KPIs for each dataset."""
    rul = col("predicted_rul")
    engines = (
        scores.select(
            *SERVICE_ENGINE_KEY, "latest_cycle", "operating_regime", "predicted_rul"
        )
        .withColumns(
            {
                "risk_band": risk_band(rul, threshold),
                "gauge_percent": gauge_percent(rul),
            }
        )
        .checkpoint()
    )
    return engines, engines.groupBy("dataset").agg(
        count("*").alias("fleet_engines"),
        count_if(rul < threshold).alias("fleet_high_risk"),
        avg(rul).alias("fleet_mean_rul"),
    )


def fleet_kpis_by_threshold(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = THRESHOLD_CHOICES,
    model_dir: str | None = None,
) -> DataFrame:
    """Count engines by risk band and work order priority for each dataset and alert threshold."""
    rul = col("predicted_rul")
    threshold = col("threshold")
    bands = ["critical", "warning", "healthy"]
    priorities = ["high", "medium", "low"]
    return (
        fleet_scoring(spark, data_dir, model_dir)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .withColumns(
            {
                "band": risk_band(rul, threshold),
                "priority": when(rul < threshold, order_priority(rul)),
            }
        )
        .groupBy("dataset", "threshold")
        .agg(
            count("*").alias("engines"),
            avg(rul).alias("mean_rul"),
            count("priority").alias("high_risk"),
            *[count_if(col("band") == band).alias(band) for band in bands],
            *[
                count_if(col("priority") == priority.upper()).alias(
                    f"{priority}_orders"
                )
                for priority in priorities
            ],
        )
    )


# Diagnosis


def span_bounds(latest_cycles: Column, total: Column) -> dict[str, Column]:
    """Compute a history's `SPAN_COLUMNS` from its latest cycles (newest first) and total reading count."""
    uncapped_rows = greatest(floor(total / RECENT_DIVISOR), lit(MIN_RECENT))
    recent_rows = least(uncapped_rows, lit(MAX_RECENT), total)
    return {
        "recent_rows": recent_rows,
        "recent_to": get(latest_cycles, 0),
        "recent_from": get(latest_cycles, recent_rows.cast("int") - 1),
        "baseline_to": get(
            latest_cycles, least(recent_rows, total - recent_rows).cast("int")
        ),
    }


def get_latest_with_spans(readings: DataFrame, min_readings: int) -> DataFrame:
    """Return each in-service engine's latest readings with the `SPAN_COLUMNS` of its full history.

    Keeps at least `min_readings` rows per engine, where available. The recent span reaches its maximum
    size at 80 readings, so older rows cannot affect the bounds.
    """
    recency_window = Window.partitionBy(*reversed(SERVICE_ENGINE_KEY)).orderBy(
        desc(CYCLE_COLUMN)
    )
    unbounded_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        readings.withColumn("recency", row_number().over(recency_window))
        .filter(col("recency") <= max(min_readings, MAX_RECENT * RECENT_DIVISOR))
        .withColumn("latest", collect_list(CYCLE_COLUMN).over(unbounded_window))
        .withColumns(span_bounds(col("latest"), size("latest")))
        .drop("recency", "latest")
    )


def rank_sensor_shifts(readings: DataFrame) -> DataFrame:
    """Score and rank each in-service engine's raw sensors by their shift from the baseline.

    The score is the mean shift plus half the trend over the recent readings, both in baseline standard
    deviations. The baseline covers all earlier readings but is at least as long as the recent span, so the
    two overlap for histories with fewer than ten readings.
    """
    block_readings = readings.withColumn("block", shiftright(CYCLE_COLUMN, BLOCK_BITS))
    block_stats = block_readings.groupBy(*SERVICE_ENGINE_KEY, "block").agg(
        size(collect_set(CYCLE_COLUMN)).alias("rows"),
        F.slice(
            sort_array(collect_set(CYCLE_COLUMN), asc=False), 1, MAX_RECENT + 1
        ).alias("tail"),
    )

    # Both spans depend only on the history length and its last 21 cycles, so the bounds can be attached to every block.
    engine_window = Window.partitionBy(*SERVICE_ENGINE_KEY)
    is_recent_block = (
        row_number().over(engine_window.orderBy(desc("block"))) <= MAX_RECENT + 1
    )
    spans = (
        block_stats.withColumn("tail", when(is_recent_block, col("tail")))
        .withColumn("total", F.sum("rows").over(engine_window))
        .withColumn(
            "latest",
            sort_array(flatten(collect_list("tail").over(engine_window)), asc=False),
        )
        .withColumns(span_bounds(col("latest"), col("total")))
        .select(*SERVICE_ENGINE_KEY, "block", *SPAN_COLUMNS)
    )
    scores = score_sensor_shifts(
        block_readings.join(spans.hint("shuffle_hash"), [*SERVICE_ENGINE_KEY, "block"])
    )
    rank_window = engine_window.orderBy(F.round("score", 6).desc(), "sensor_no")
    return scores.withColumn("sensor_rank", row_number().over(rank_window))


def score_sensor_shifts(readings: DataFrame) -> DataFrame:
    """Compute unranked shift scores from readings with their engine's `SPAN_COLUMNS`. Only partial aggregates are shuffled."""
    cycle, value = col(CYCLE_COLUMN), col("value")
    baseline_value = when(cycle <= col("baseline_to"), value)
    sensor_stats = (
        readings.select(
            "*",
            posexplode(
                F.slice("channels", len(SETTING_COLUMNS) + 1, len(SENSOR_COLUMNS))
            ).alias("index", "value"),
        )
        .groupBy(
            *SERVICE_ENGINE_KEY, (col("index") + 1).alias("sensor_no"), "recent_rows"
        )
        .agg(
            count(baseline_value).alias("baseline_rows"),
            exact_mean(baseline_value).alias("baseline_mean"),
            exact_std(baseline_value).alias("baseline_std"),
            exact_mean(when(cycle >= col("recent_from"), value)).alias("recent_mean"),
            F.max(when(cycle == col("recent_from"), value)).alias("recent_first"),
            F.max(when(cycle == col("recent_to"), value)).alias("recent_last"),
        )
    )
    shift, trend, score = shift_metrics(col)
    return sensor_stats.select(
        *SERVICE_ENGINE_KEY,
        "sensor_no",
        "recent_rows",
        "baseline_rows",
        shift.alias("shift_score"),
        trend.alias("trend_score"),
        score.alias("score"),
    )


def shift_metrics(get_stat: Callable[[str], Column]) -> tuple[Column, Column, Column]:
    """Return a sensor's shift, trend and score. `get_stat` looks up a baseline or recent statistic by name."""
    scale = when(get_stat("baseline_std") < MIN_BASELINE_DEVIATION, 1.0).otherwise(
        get_stat("baseline_std")
    )
    shift = F.abs(get_stat("recent_mean") - get_stat("baseline_mean")) / scale
    trend = F.abs(get_stat("recent_last") - get_stat("recent_first")) / scale
    return shift, trend, shift + TREND_WEIGHT * trend


def diagnosis_columns(top: Column) -> dict[str, Column]:
    """Build the diagnosis columns and the search query for manuals from the top sensors' `sensor_no` and `score`."""
    sensor_names = transform(
        top, lambda sensor: format_string("sensor_%d", sensor["sensor_no"])
    )
    template = "sensor_%d (anomaly score %.2f)"
    evidence = transform(
        top,
        lambda sensor: format_string(
            template, sensor["sensor_no"], F.round(sensor.score, 6)
        ),
    )
    rule_matches = [
        when(arrays_overlap(top["sensor_no"], lit(sensors)), lit(texts))
        for sensors, *texts in ROOT_CAUSE_RULES
    ]
    cause = coalesce(*rule_matches, when(top.isNotNull(), lit(DEFAULT_ROOT_CAUSE)))
    query_parts = (
        lit("turbofan maintenance manual "),
        cause[1],
        lit(" evidence "),
        array_join(sensor_names, ", "),
    )
    return {
        "top_sensors": sensor_names,
        "hypothesis": cause[0],
        "evidence": array_join(evidence, ", "),
        "query_text": concat(*query_parts),
    }


def infer_root_causes(scores: DataFrame) -> DataFrame:
    """Derive each engine's `top_sensors`, `hypothesis`, `evidence` and `query_text` from `rank_sensor_shifts` output."""
    return (
        scores.filter(col("sensor_rank") <= TOP_SENSORS)
        .groupBy(*SERVICE_ENGINE_KEY)
        .agg(
            sort_array(collect_list(struct("sensor_rank", "sensor_no", "score"))).alias(
                "top"
            )
        )
        .withColumns(diagnosis_columns(col("top")))
        .drop("top")
    )


def diagnose_engines(in_service: DataFrame, engines: DataFrame) -> DataFrame:
    """Infer root causes for the given engines. Telemetry for other engines is filtered out at scan time."""
    readings = clean_telemetry(filter_by_engines(in_service, engines)).select(
        *SERVICE_ENGINE_KEY, CYCLE_COLUMN, "channels"
    )
    return infer_root_causes(rank_sensor_shifts(readings.checkpoint()))


def sensor_shift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each sensor's recent values deviate from the engine's baseline."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    return rank_sensor_shifts(clean_telemetry(telemetry.filter(col("split") == "test")))


def root_cause_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likely root cause for every in-service engine from its top three sensors by shift score."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    return infer_root_causes(
        rank_sensor_shifts(clean_telemetry(telemetry.filter(col("split") == "test")))
    ).drop("query_text")


# Triage


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: list[str],
    output_col: str,
    child_expr: Column,
) -> DataFrame:
    """Collect each parent's child rows into the sorted array `output_col`, using one shuffle instead of a join's two.

    `key` must be unique in `parents`, and every child must have a parent. Assumes few children per parent.
    """
    parent_aggs = [
        first(column, ignorenulls=True).alias(column)
        for column in parents.drop(*key).columns
    ]
    return (
        parents.unionByName(
            children.select(*key, child_expr.alias(output_col)),
            allowMissingColumns=True,
        )
        .groupBy(*key)
        .agg(*parent_aggs, sort_array(collect_list(output_col)).alias(output_col))
    )


def assess_engines(
    telemetry: DataFrame, models: DataFrame, threshold: float
) -> DataFrame:
    """Score every in-service engine, then flag (`anomaly`), diagnose and prioritize those below the threshold.

    Unflagged engines skip diagnosis, so their `priority` and `infer_root_causes` columns are null.
    Span bounds are computed during the scoring pass, so diagnosis scans each history only once.
    """
    in_service = telemetry.filter(col("split") == "test")
    rul = col("predicted_rul")
    is_flagged = col("anomaly")
    latest_readings = get_latest_with_spans(
        clean_telemetry(in_service), get_max_context_length(models)
    )
    scores = score_latest_windows(
        latest_readings, models, [*SERVICE_ENGINE_KEY, *SPAN_COLUMNS]
    ).withColumn("anomaly", rul < threshold)
    scores, metrics = checkpoint_with_metrics(scores, flagged=count_if(is_flagged))

    spans = scores.filter(is_flagged).select(*SERVICE_ENGINE_KEY, *SPAN_COLUMNS)
    sensor_scores = score_sensor_shifts(
        clean_telemetry(
            join_engine_attributes(
                in_service, spans, SERVICE_ENGINE_KEY, metrics["flagged"]
            ),
            SPAN_COLUMNS,
        )
    )
    sensor_struct = struct(F.round("score", 6), -col("sensor_no"), "sensor_no", "score")
    top_sensors = when(is_flagged, F.slice(reverse("sensors"), 1, TOP_SENSORS))
    return (
        nest_children(
            scores.drop(*SPAN_COLUMNS),
            sensor_scores,
            SERVICE_ENGINE_KEY,
            "sensors",
            sensor_struct,
        )
        .withColumns(
            {
                **diagnosis_columns(top_sensors),
                "priority": when(is_flagged, order_priority(rul)),
            }
        )
        .drop("sensors")
    )


def assess_summaries(
    histories: DataFrame, scores: DataFrame, key: list[str], threshold: Column | float
) -> DataFrame:
    """Like `assess_engines`, but use existing scores and the span statistics in unpacked history summaries."""

    def to_sortable_score(span_stats: Column, index: Column) -> Column:
        score = shift_metrics(span_stats.getField)[2]
        return struct(
            (-F.round(score, 6)).alias("order"),
            (index + 1).alias("sensor_no"),
            score.alias("score"),
        )

    rul = col("predicted_rul")
    top_sensors = F.slice(
        sort_array(transform("spans", to_sortable_score)), 1, TOP_SENSORS
    )
    return (
        scores.join(histories.select(*key, top_sensors.alias("top")), key)
        .withColumn("anomaly", rul < threshold)
        .withColumn("top", when(col("anomaly"), col("top")))
        .withColumns(
            {
                **diagnosis_columns(col("top")),
                "priority": when(col("anomaly"), order_priority(rul)),
            }
        )
        .drop("top")
    )


def manual_matches(
    assessed: DataFrame, manuals: DataFrame | str, key: list[str] = SERVICE_ENGINE_KEY
) -> DataFrame:
    """Retrieve the top manuals for each flagged engine by keyword search on its hypothesis and sensors.

    `manuals` is either the manuals table or the directory of a word index built from it.
    """
    flagged = assessed.filter(col("anomaly"))
    queries = flagged.select(*key, "query_text", lit(MANUALS_PER_ENGINE).alias("top_k"))
    if isinstance(manuals, str):
        matches = search_postings(queries, manuals, key)
    else:
        matches = search_by_words(
            queries, manuals, key, manuals.select("entry_no", "id", "title")
        )
    return matches.select(
        *key, "match_rank", "query_text", "entry_no", "id", "title", "relevance_score"
    )


def encoder_matches(assessed: DataFrame, index_dir: str, output_dir: str) -> DataFrame:
    """Like `manual_matches`, but use vector search with the encoder and embeddings of a stored index.

    If the index is missing or returns no matches, the affected engines get no manuals and are
    written to `failed_lookups` with the reason.
    """
    flagged = assessed.filter(col("anomaly")).select(*SERVICE_ENGINE_KEY, "query_text")
    matches = assessed.sparkSession.createDataFrame([], ENCODER_MATCHES_SCHEMA)
    reason = "the index has no entries"
    try:
        search_results = search_index(
            flagged.withColumn("top_k", lit(MANUALS_PER_ENGINE)),
            index_dir,
            SERVICE_ENGINE_KEY,
        )
        matches = search_results.select(*matches.columns).checkpoint()
    except FileNotFoundError as error:
        logger.error("Manuals could not be looked up: %s", error)
        reason = str(error)
    failed_lookups = flagged.join(matches, SERVICE_ENGINE_KEY, "left_anti").withColumn(
        "reason", lit(reason)
    )
    failed_lookups.write.mode("overwrite").parquet(f"{output_dir}/failed_lookups")
    return matches


def order_text_columns() -> list[Column]:
    """Build the work order `failure_mode_id` and `description` columns. Both are null for unflagged engines."""
    condition = format_string("%s. Evidence: %s.", "hypothesis", "evidence")
    template = "PROPOSED WORK ORDER — %s engine %d. Predicted RUL: %.1f cycles. Suspected condition: %s."
    description = format_string(
        template, "dataset", "unit_nr", "predicted_rul", condition
    )
    is_flagged = col("anomaly")
    return [
        when(is_flagged, condition).alias("failure_mode_id"),
        when(is_flagged, description).alias("description"),
    ]


def draft_orders(assessed: DataFrame) -> DataFrame:
    """Draft a work order with priority and evidence for each flagged engine. Drafts have ID 0."""
    return assessed.filter(col("anomaly")).select(
        "dataset",
        col("unit_nr").alias("engine_id"),
        lit(0).cast("bigint").alias("work_order_id"),
        lit("PROPOSED").alias("status"),
        "priority",
        *order_text_columns(),
    )


def add_decisions(
    assessed: DataFrame,
    matches: DataFrame,
    threshold: Column | float,
    key: list[str] = SERVICE_ENGINE_KEY,
) -> DataFrame:
    """Add a `decision` message to each assessed engine, and a `manuals` array of matches if it is flagged."""
    match_struct = struct("match_rank", "id", "title", "relevance_score")
    template = "Maintenance action recommended for %s engine %d. Proposed priority: %s. Predicted RUL: %.1f cycles."
    flagged_message = format_string(
        template, "dataset", "unit_nr", "priority", "predicted_rul"
    )
    reason = threshold_reason(col("predicted_rul"), threshold)
    healthy_message = format_string(
        "Engine %d (%s) is healthy. %s", "unit_nr", "dataset", reason
    )
    return (
        nest_children(assessed, matches, key, "manuals", match_struct)
        .withColumn("manuals", when(col("anomaly"), coalesce("manuals", array())))
        .withColumn(
            "decision", when(col("anomaly"), flagged_message).otherwise(healthy_message)
        )
    )


def triage_manual_matches(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Find the two manuals that best match the diagnosis of each flagged engine."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    manuals = spark.read.parquet(f"{data_dir}/manuals.parquet")
    return manual_matches(
        assess_engines(telemetry, select_serving_models(checkpoints), threshold),
        manuals,
    )


def triage_encoder_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Find the top two manuals for each flagged engine using the trained encoder and the stored index.

    If `index_dir` is omitted, an index is first built at `text_index` in the output directory.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    if not index_dir:
        index_dir = f"{output_dir}/text_index"
        build_text_index(spark, data_dir, index_dir)
    assessed = assess_engines(
        telemetry, select_serving_models(checkpoints), threshold
    ).checkpoint()
    return encoder_matches(assessed, index_dir, output_dir)


def proposed_work_orders(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Draft a work order with priority and evidence for each flagged engine, without storing it."""
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    return draft_orders(
        assess_engines(telemetry, select_serving_models(checkpoints), threshold)
    )


def fleet_triage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    datasets: Sequence[str] | None = None,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
    index_dir: str | None = None,
    word_index_dir: str | None = None,
) -> DataFrame:
    """Triage every in-service engine: predict, flag, diagnose, attach manuals and set a priority.

    Overwrites the triaged datasets' partitions in `decisions`. Engines that cannot be scored are written
    with `error` set to 'no_model' or 'no_readings'. No work orders are created. Manuals are matched by
    keyword search, optionally reusing the term counts indexed in `word_index_dir`, or by vector search
    with the text index in `index_dir`.
    """
    if index_dir and word_index_dir:
        raise ValueError("name a text index or a word index, not both")
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    if index_dir:
        find_manuals = partial(
            encoder_matches, index_dir=index_dir, output_dir=output_dir
        )
    else:
        manuals = word_index_dir or spark.read.parquet(f"{data_dir}/manuals.parquet")
        find_manuals = partial(manual_matches, manuals=manuals)
    decisions = run_fleet_triage(
        telemetry,
        select_serving_models(checkpoints),
        find_manuals,
        threshold,
        output_dir,
        datasets,
    )
    return decisions.drop("run_tag", "latest_cycle")


def run_fleet_triage(
    telemetry: DataFrame,
    models: DataFrame,
    find_manuals: Callable[[DataFrame], DataFrame],
    threshold: float,
    output_dir: str,
    datasets: Sequence[str] | None,
) -> DataFrame:
    """Compute and write the `fleet_triage` decisions using the given models and `find_manuals` function."""
    if datasets:
        telemetry = telemetry.filter(col("dataset").isin(*datasets))
    assessed = assess_engines(telemetry, models, threshold).checkpoint()
    triaged = add_decisions(assessed, find_manuals(assessed), threshold)

    in_service = telemetry.filter((col("split") == "test") & col("unit_nr").isNotNull())
    has_model = col("dataset").isin(
        [model.dataset for model in models.select("dataset").collect()]
    )
    decisions = (
        in_service.select(*SERVICE_ENGINE_KEY)
        .distinct()
        .join(triaged.hint("merge"), SERVICE_ENGINE_KEY, "left")
        .withColumn(
            "error",
            when(~has_model, "no_model").when(col("decision").isNull(), "no_readings"),
        )
        .select(
            *SERVICE_ENGINE_KEY,
            "run_tag",
            "latest_cycle",
            "predicted_rul",
            "anomaly",
            "hypothesis",
            col("manuals.id").alias("manual_ids"),
            "priority",
            coalesce("decision", format_string("Prediction failed: %s", "error")).alias(
                "decision"
            ),
            "error",
        )
    )
    metrics = {
        "engines": count("*"),
        "flagged": count_if("anomaly"),
        "failed": count("error"),
    }
    decisions, metrics = checkpoint_with_metrics(decisions, **metrics)
    (
        decisions.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if datasets else "static")
        .partitionBy("dataset")
        .parquet(f"{output_dir}/decisions")
    )
    logger.info(
        "%(engines)d engines triaged: %(flagged)d flagged, %(failed)d failed", metrics
    )
    return decisions


# Single-engine requests. An invalid request gets an error status without failing the batch.


def get_triage_calls(tool_calls: DataFrame) -> DataFrame:
    """Return deduplicated triage calls with their engine key and `threshold` resolved. Retries are exact duplicates."""
    threshold = when(F.abs("rul_threshold") < math.inf, col("rul_threshold")).otherwise(
        ALERT_THRESHOLD
    )
    return (
        tool_calls.filter(col("tool") == "triage")
        .select(
            "call_id",
            "called_at",
            upper(coalesce("dataset", lit(DEFAULT_DATASET))).alias("dataset"),
            col("engine_id").alias("unit_nr"),
            threshold.alias("threshold"),
        )
        .distinct()
    )


def triage_status(models: DataFrame) -> Column:
    """Return 'ok' for a call with a `predicted_rul`, otherwise the first applicable error status."""
    return (
        when(~col("dataset").isin(DATASETS), "unsupported_dataset")
        .when(
            ~col("dataset").isin(
                [model.dataset for model in models.select("dataset").collect()]
            ),
            "no_model",
        )
        .when(isnull("predicted_rul"), "engine_not_found")
        .otherwise("ok")
    )


def triage_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build a response for each triage call using its engine, dataset and threshold.

    Only requested engines are processed. Each is scored once and diagnosed at most once.
    """
    ensure_checkpoint_dir(spark)
    tool_calls = spark.read.parquet(f"{data_dir}/tool_calls.parquet")
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )

    calls = get_triage_calls(tool_calls).drop("called_at")
    models = select_serving_models(checkpoints)
    is_supported = col("dataset").isin(DATASETS)
    in_service = telemetry.filter((col("split") == "test") & is_supported)
    rul = col("predicted_rul")
    threshold = col("threshold")
    requested_engines = (
        calls.groupBy(*SERVICE_ENGINE_KEY)
        .agg(F.max(threshold).alias("threshold"))
        .checkpoint()
    )
    readings = clean_telemetry(
        filter_by_engines(in_service, requested_engines.select(*SERVICE_ENGINE_KEY))
    )
    scores = (
        score_latest_windows(readings, models)
        .select(*SERVICE_ENGINE_KEY, "predicted_rul")
        .checkpoint()
    )

    flagged = (
        scores.join(requested_engines, SERVICE_ENGINE_KEY)
        .filter(rul < threshold)
        .select(*SERVICE_ENGINE_KEY)
    )
    diagnosed = scores.join(
        diagnose_engines(in_service, flagged), SERVICE_ENGINE_KEY, "left"
    )

    # Small enough to broadcast: ten unit numbers for each of the four supported datasets.
    suggestions = (
        in_service.filter(is_complete())
        .select(*SERVICE_ENGINE_KEY)
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("dataset").orderBy("unit_nr"))
        )
        .filter(col("rank") <= SUGGESTED_ENGINES)
        .groupBy("dataset")
        .agg(sort_array(collect_list("unit_nr")).alias("lowest_units"))
    )
    status = triage_status(models)
    return (
        salted_join(
            calls, diagnosed, SERVICE_ENGINE_KEY, spread_by=["call_id"], how="left"
        )
        .join(broadcast(suggestions), "dataset", "left")
        .select(
            "call_id",
            "dataset",
            col("unit_nr").alias("engine_id"),
            status.alias("status"),
            when(status == "engine_not_found", coalesce("lowest_units", array())).alias(
                "available_engines"
            ),
            "predicted_rul",
            (rul < threshold).alias("anomaly"),
            when(rul.isNotNull(), threshold_reason(rul, threshold)).alias("reason"),
            risk_band(rul, threshold).alias("risk_band"),
            when(rul < threshold, col("hypothesis")).alias("hypothesis"),
            when(rul < threshold, order_priority(rul)).alias("priority"),
        )
    )


def triage_call_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    call_ids: Sequence[int] | None = None,
    hindsight: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Replay triage calls, optionally filtered by `call_ids`, against the telemetry received as of each call.

    A response contains the prediction, latest sensor values and decision. For a flagged engine it also has
    the evidence, manuals and a proposed work order, which is not stored. With `hindsight`, all telemetry
    is used. Overwrites `triage_answers` with the responses, including those for failed calls.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    calls = get_triage_calls(spark.read.parquet(f"{data_dir}/tool_calls.parquet"))
    if call_ids:
        calls = calls.filter(col("call_id").isin(*call_ids))
    as_of = lit(MAX_TIMESTAMP).cast("timestamp_ntz") if hindsight else col("called_at")
    responses = answer_triage_calls(
        calls.withColumn("as_of", as_of), data_dir, model_dir
    ).checkpoint()
    responses.write.mode("overwrite").parquet(f"{output_dir}/triage_answers")
    return responses


def triage_engine(
    spark: SparkSession,
    data_dir: str,
    engine_id: int,
    dataset: str = DEFAULT_DATASET,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Triage one engine using all its telemetry and return a full response as in `triage_call_replay`."""
    call_rows = [(0, dataset.upper(), engine_id, float(threshold))]
    calls = spark.createDataFrame(
        call_rows, "call_id bigint, dataset string, unit_nr bigint, threshold double"
    )
    calls = calls.withColumn("as_of", lit(MAX_TIMESTAMP).cast("timestamp_ntz"))
    return answer_triage_calls(calls, data_dir, model_dir).drop("call_id")


def answer_triage_calls(
    calls: DataFrame, data_dir: str, model_dir: str | None
) -> DataFrame:
    """Build the full response for each `get_triage_calls` row from the telemetry received up to its `as_of` time.

    Each engine's history is processed once regardless of call count, and identical requests are computed once.
    """
    spark = calls.sparkSession
    ensure_checkpoint_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    manuals = spark.read.parquet(f"{data_dir}/manuals.parquet")

    models = select_serving_models(checkpoints)
    threshold = col("threshold")
    snapshot_key = [*SERVICE_ENGINE_KEY, "as_of"]
    request_key = [*SERVICE_ENGINE_KEY, "as_of", "threshold"]
    requests = (
        calls.filter(col("dataset").isin(DATASETS))
        .select(*request_key)
        .dropna()
        .distinct()
        .checkpoint()
    )
    requested_telemetry = filter_by_engines(
        telemetry.filter(col("split") == "test"),
        requests.select(*SERVICE_ENGINE_KEY).distinct(),
    )
    changes = history_changes(requested_telemetry, col("received_at"))
    histories = histories_as_of(
        changes,
        requests.select(*snapshot_key).distinct(),
        get_max_context_length(models),
    ).checkpoint()

    latest_sensors = F.slice(
        element_at("latest", -1)["channels"],
        len(SETTING_COLUMNS) + 1,
        len(SENSOR_COLUMNS),
    )
    scores = (
        score_latest_windows(
            histories.select(*snapshot_key, inline("latest")), models, snapshot_key
        )
        .join(
            histories.select(*snapshot_key, latest_sensors.alias("latest_sensors")),
            snapshot_key,
        )
        .join(requests, snapshot_key)
    )
    assessed = assess_summaries(histories, scores, snapshot_key, threshold).checkpoint()
    triaged = add_decisions(
        assessed, manual_matches(assessed, manuals, request_key), threshold, request_key
    )

    status = triage_status(models)
    return salted_join(
        calls, triaged, request_key, spread_by=["call_id"], how="left"
    ).select(
        "call_id",
        "dataset",
        col("unit_nr").alias("engine_id"),
        status.alias("status"),
        coalesce("decision", format_string("Prediction failed: %s", status)).alias(
            "decision"
        ),
        "latest_cycle",
        "operating_regime",
        "latest_sensors",
        "predicted_rul",
        "anomaly",
        "priority",
        *order_text_columns(),
        col("manuals.id").alias("manual_ids"),
        col("manuals.title").alias("manual_titles"),
        col("manuals.relevance_score").alias("manual_scores"),
    )


def latest_readings_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the engine's most recent readings, oldest first, for each `get_latest_readings` call.

    Collects only as many readings per engine as its largest request needs. Each response is
    also written to `answers` as a JSON document with values keyed by name.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    tool_calls = spark.read.parquet(f"{data_dir}/tool_calls.parquet")
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")

    calls = (
        tool_calls.filter(col("tool") == "get_latest_readings")
        .select(
            "call_id",
            upper(coalesce("dataset", lit(DEFAULT_DATASET))).alias("dataset"),
            col("engine_id").alias("unit_nr"),
            coalesce("num_cycles", lit(DEFAULT_CYCLES)).alias("num_cycles"),
        )
        .distinct()
    )
    request_key = [*SERVICE_ENGINE_KEY, "num_cycles"]
    is_supported = col("dataset").isin(DATASETS)
    requests = (
        calls.filter(is_supported & (col("num_cycles") >= 1))
        .select(*request_key)
        .dropna()
        .distinct()
        .checkpoint()
    )
    engine_limits = requests.groupBy(*SERVICE_ENGINE_KEY).agg(
        F.max("num_cycles").alias("depth")
    )
    max_cycles = requests.agg(F.max("num_cycles")).first()[0] or 1

    readings = clean_telemetry(
        filter_by_engines(
            telemetry.filter(col("split") == "test"),
            requests.select(*SERVICE_ENGINE_KEY),
        )
    )
    engine_window = Window.partitionBy(*SERVICE_ENGINE_KEY)
    if max_cycles > WINDOW_GROUP_LIMIT:
        # Spark would shuffle full histories to rank them, so first prune blocks outside the requested range.
        block_readings = readings.withColumn(
            "block", shiftright(CYCLE_COLUMN, BLOCK_BITS)
        )
        required_blocks = (
            block_readings.groupBy(*SERVICE_ENGINE_KEY, "block")
            .agg(size(collect_set(CYCLE_COLUMN)).alias("rows"))
            .withColumn(
                "newer_rows",
                F.sum("rows").over(engine_window.orderBy(desc("block"))) - col("rows"),
            )
            .join(engine_limits, SERVICE_ENGINE_KEY)
            .filter(col("newer_rows") < col("depth"))
        )
        readings = block_readings.join(
            required_blocks.hint("shuffle_hash"),
            [*SERVICE_ENGINE_KEY, "block"],
            "left_semi",
        )

    reading_struct = struct(
        col(CYCLE_COLUMN).alias("cycle"),
        F.slice("channels", 1, len(SETTING_COLUMNS)).alias("operating_settings"),
        F.slice("channels", len(SETTING_COLUMNS) + 1, len(SENSOR_COLUMNS)).alias(
            "sensors"
        ),
    )
    readings_by_request = (
        readings.withColumn(
            "recency", row_number().over(engine_window.orderBy(desc(CYCLE_COLUMN)))
        )
        .filter(col("recency") <= max_cycles)
        .join(engine_limits.hint("shuffle_hash"), SERVICE_ENGINE_KEY)
        .filter(col("recency") <= col("depth"))
        .groupBy(*SERVICE_ENGINE_KEY)
        .agg(
            sort_array(collect_list(reading_struct)).alias("readings"),
            F.max(CYCLE_COLUMN).alias("latest_cycle"),
        )
        .join(requests.hint("shuffle_hash"), SERVICE_ENGINE_KEY)
        .withColumn("cycles_returned", least("num_cycles", size("readings")))
        .withColumn(
            "readings",
            F.slice("readings", -col("cycles_returned"), col("cycles_returned")),
        )
    )
    status = (
        when(~is_supported, "unsupported_dataset")
        .when(col("num_cycles") < 1, "bad_request")
        .when(col("latest_cycle").isNull(), "engine_not_found")
        .otherwise("ok")
    )
    responses = (
        salted_join(
            calls, readings_by_request, request_key, spread_by=["call_id"], how="left"
        )
        .withColumns({"engine_id": col("unit_nr"), "status": status})
        .select(
            "call_id",
            "dataset",
            "engine_id",
            "status",
            "cycles_returned",
            "latest_cycle",
            "readings",
        )
        # A response is about 1000x the size of its call, so rebalance the partitions.
        .hint("rebalance", "call_id")
        .checkpoint()
    )

    def to_named_reading(reading: Column) -> Column:
        settings = map_from_arrays(lit(SETTING_COLUMNS), reading["operating_settings"])
        sensors = map_from_arrays(lit(SENSOR_COLUMNS), reading["sensors"])
        return struct(
            reading["cycle"].alias("cycle"),
            settings.alias("operating_settings"),
            sensors.alias("sensors"),
        )

    documents = (
        responses.withColumnRenamed("cycles_returned", "num_cycles")
        .withColumn("readings", transform("readings", to_named_reading))
        .withColumn(
            "latest_operating_settings",
            element_at("readings", -1)["operating_settings"],
        )
        .withColumn("latest_sensors", element_at("readings", -1)["sensors"])
        .withColumn("feature_columns", lit(CHANNEL_COLUMNS))
    )
    documents.write.mode("overwrite").json(
        f"{output_dir}/answers", ignoreNullFields=False
    )
    return responses
