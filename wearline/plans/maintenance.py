"""Maintenance system jobs: work orders, spare parts inventory, dashboards and exports.

The work order and inventory tables are versioned (see `wearline.sources.storage`), so writes are
atomic and every job here is idempotent. Read-only jobs take the output directory of the write jobs
as `store_dir`; if omitted, they read the tables in `data_dir`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    instr,
    isnull,
    lit,
    max_by,
    replace,
    rpad,
    size,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from wearline.operators.histories import clean_telemetry
from wearline.operators.scoring import score_latest_windows, select_serving_models
from wearline.operators.skew import add_row_numbers, salted_join
from wearline.plans.fleet import (
    assess_engines,
    add_decisions,
    draft_orders,
    gauge_percent,
    manual_matches,
    proposed_work_orders,
    risk_band,
)
from wearline.schema import (
    ALERT_THRESHOLD,
    CYCLE_COLUMN,
    DEFAULT_RUN_TIME,
    SENSOR_COLUMNS,
    SERVICE_ENGINE_KEY,
    SETTING_COLUMNS,
)
from wearline.sources.storage import (
    bloom_filter_options,
    compact_versions,
    ensure_checkpoint_dir,
    list_committed_versions,
    new_scratch_dir,
    next_version,
    filter_new_rows,
)

ORDER_DETAIL_COLUMNS = [
    "engine_id",
    "priority",
    "description",
    "status",
    "created_at",
    "failure_mode_id",
]
REQUIRED_ARGUMENTS = ["engine_id", "priority", "description"]
# For lineage, each stored order records its source call and each stored part records its source load.
ORDERS_SCHEMA = (
    "id bigint, engine_id bigint, priority string, description string, status string, created_at string, "
    "failure_mode_id string, call_id bigint"
)
# Bloom filters on orders and rejected calls let a batch identify new calls without scanning all earlier ones.
CALL_ID_BLOOM_OPTIONS = bloom_filter_options("call_id")
STOCK_SCHEMA = "part_id string, part_name string, quantity int, min_stock int, load_id bigint, loaded_at timestamp_ntz"

REQUIRED_LOAD_COLUMNS = ["part_id", "part_name", "quantity"]
DEFAULT_MIN_STOCK = 10
# Failure modes that mention the high pressure compressor require this spare part.
COMPRESSOR_KEYWORD = "HPC"
COMPRESSOR_BLADE_PART_ID = "HPC-BLADE-001"


# Work orders


def read_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored work orders, one row per id, each with its source `call_id`."""
    versions = list_committed_versions(spark, f"{store_dir}/work_orders")
    if not versions:
        raise FileNotFoundError(f"{store_dir} holds no table of work orders")
    return spark.read.schema(ORDERS_SCHEMA).parquet(*versions)


def get_or_create_order_table(existing: DataFrame, table_dir: str) -> DataFrame:
    """Return the stored orders, initializing the table from `existing` if it does not exist."""
    spark = existing.sparkSession
    if not list_committed_versions(spark, table_dir):
        initial_orders = existing.select(
            "id", *ORDER_DETAIL_COLUMNS, lit(None).cast("bigint").alias("call_id")
        )
        initial_orders.write.parquet(
            f"{table_dir}/version={next_version(spark, table_dir)}"
        )
    return spark.read.schema(ORDERS_SCHEMA).parquet(
        *list_committed_versions(spark, table_dir)
    )


def open_orders(
    drafts: DataFrame, order_by: Sequence[str], table_dir: str
) -> DataFrame:
    """Mark drafts as 'OPEN' and assign consecutive ids, sorted by `order_by`, after the highest stored id.

    Ids increase across versions, so only the latest non-empty version is needed to find the maximum.
    """
    spark = drafts.sparkSession
    versions = map(
        spark.read.schema("id bigint").parquet,
        reversed(list_committed_versions(spark, table_dir)),
    )
    max_ids = (version.agg(F.max("id")).first()[0] for version in versions)
    max_id = next(
        (version_max for version_max in max_ids if version_max is not None), 0
    )
    numbered = add_row_numbers(
        drafts.withColumn("status", lit("OPEN")), ["status"], order_by
    )
    return numbered.withColumn("id", col("position") + max_id)


def append_with_bloom_filter(rows: DataFrame, table_dir: str) -> None:
    """Append a table version with a Bloom filter for `call_id` lookups, then run compaction."""
    spark = rows.sparkSession
    rows.write.options(**CALL_ID_BLOOM_OPTIONS).parquet(
        f"{table_dir}/version={next_version(spark, table_dir)}"
    )
    compact_versions(spark, table_dir, write_options=CALL_ID_BLOOM_OPTIONS)


def ingest_order_calls(
    tool_calls: DataFrame, existing: DataFrame, table_dir: str, quarantine_dir: str
) -> None:
    """Append an order for each valid create call not yet ingested, assigning ids in `call_id` order.

    Calls missing a required argument are quarantined, with the argument names listed in `missing_values`.
    """
    spark = tool_calls.sparkSession
    missing_values = array_compact(
        array(*[when(isnull(name), name) for name in REQUIRED_ARGUMENTS])
    )
    calls = (
        tool_calls.filter(col("tool") == "create_work_order")
        .select("call_id", "called_at", *REQUIRED_ARGUMENTS, "failure_mode_id")
        .distinct()
    )
    rejected = calls.withColumn("missing_values", missing_values).filter(
        size("missing_values") > 0
    )
    if quarantine_paths := list_committed_versions(spark, quarantine_dir):
        rejected = filter_new_rows(
            rejected,
            spark.read.schema("call_id bigint").parquet(*quarantine_paths),
            "call_id",
        )
    append_with_bloom_filter(rejected, quarantine_dir)

    # Format as ISO 8601 with six fractional digits or none. `date_format` would depend on the session time zone.
    iso_time = replace(col("called_at").cast("string"), lit(" "), lit("T"))
    created_at = when(
        iso_time.contains("."), rpad(iso_time, instr(iso_time, ".") + 6, "0")
    ).otherwise(iso_time)
    stored = get_or_create_order_table(existing, table_dir)
    new_calls = filter_new_rows(
        calls.dropna(subset=REQUIRED_ARGUMENTS), stored, "call_id"
    )
    orders = open_orders(
        new_calls.withColumn("created_at", created_at), ["call_id"], table_dir
    )
    append_with_bloom_filter(orders.select(*stored.columns), table_dir)


def create_work_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the requested work orders to `work_orders` with consecutive ids and return the full table.

    Calls missing a required argument are quarantined in `rejected_calls`.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    tool_calls = spark.read.parquet(f"{data_dir}/tool_calls.parquet")
    existing = spark.read.parquet(f"{data_dir}/work_orders.parquet")
    ingest_order_calls(
        tool_calls,
        existing,
        f"{output_dir}/work_orders",
        f"{output_dir}/rejected_calls",
    )
    return get_or_create_order_table(existing, f"{output_dir}/work_orders")


def dispatch_work_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Store the fleet's proposals as open orders created at `run_time` and return the new orders.

    A proposal is skipped if an order with the same engine and description exists, regardless of status.
    """
    ensure_checkpoint_dir(spark)
    table_dir = f"{output_dir or new_scratch_dir(spark)}/work_orders"
    stored = get_or_create_order_table(
        spark.read.parquet(f"{data_dir}/work_orders.parquet"), table_dir
    )

    new_proposals = (
        proposed_work_orders(spark, data_dir, threshold, model_dir)
        .join(
            stored.select("engine_id", "description").distinct(),
            ["engine_id", "description"],
            "left_anti",
        )
        .withColumns(
            {
                "created_at": lit(run_time.isoformat()),
                "call_id": lit(None).cast("bigint"),
            }
        )
    )
    orders = open_orders(
        new_proposals, ["dataset", "engine_id"], table_dir
    ).checkpoint()
    append_with_bloom_filter(orders.select(*stored.columns), table_dir)
    return orders.select(
        "id", "dataset", *REQUIRED_ARGUMENTS, "failure_mode_id", "status", "created_at"
    )


def work_order_lookup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Join each `get_work_order` call to its order by id, setting `error` if there is no match."""
    tool_calls = spark.read.parquet(f"{data_dir}/tool_calls.parquet")
    orders = (
        read_orders(spark, store_dir)
        if store_dir
        else spark.read.parquet(f"{data_dir}/work_orders.parquet")
    )

    orders = orders.select(
        "id", col("id").alias("work_order_id"), *ORDER_DETAIL_COLUMNS
    )
    calls = (
        tool_calls.filter(col("tool") == "get_work_order")
        .select("call_id", "work_order_id")
        .distinct()
    )
    return salted_join(
        calls, orders, ["work_order_id"], spread_by=["call_id"], how="left"
    ).select(
        "call_id",
        "work_order_id",
        *ORDER_DETAIL_COLUMNS,
        when(isnull("id"), "Work order not found").alias("error"),
    )


# Spare parts. Part id matching is case- and whitespace-sensitive.


def stock_status() -> Column:
    """Return 'ADEQUATE' if the quantity is at least the minimum stock level, otherwise 'LOW'."""
    is_adequate = col("quantity") >= coalesce("min_stock", lit(DEFAULT_MIN_STOCK))
    return when(is_adequate, "ADEQUATE").otherwise("LOW")


def get_latest_stock(rows: DataFrame, key: Sequence[str] = ("part_id",)) -> DataFrame:
    """Return the row with the highest load id per `key`. Initial rows have a null load id, which sorts first."""
    latest_row = max_by(
        struct("part_name", "quantity", "min_stock", "load_id"), struct("load_id")
    )
    return rows.groupBy(*key).agg(latest_row.alias("row")).select(*key, "row.*")


def stock_ledger(rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per part and load time, preserving history for point-in-time lookups."""
    return get_latest_stock(rows, ["part_id", "loaded_at"])


def read_stock(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current inventory, one row per part, each with its source `load_id`."""
    versions = list_committed_versions(spark, f"{store_dir}/spare_stock")
    if not versions:
        raise FileNotFoundError(f"{store_dir} holds no inventory")
    return get_latest_stock(spark.read.schema(STOCK_SCHEMA).parquet(*versions))


def get_or_create_stock_table(existing: DataFrame, table_dir: str) -> DataFrame:
    """Return the current inventory, initializing the table from `existing` if it does not exist."""
    spark = existing.sparkSession
    if not list_committed_versions(spark, table_dir):
        initial_stock = existing.to(StructType.fromDDL(STOCK_SCHEMA))
        initial_stock.write.parquet(
            f"{table_dir}/version={next_version(spark, table_dir)}"
        )
    return get_latest_stock(
        spark.read.schema(STOCK_SCHEMA).parquet(
            *list_committed_versions(spark, table_dir)
        )
    )


def upsert_stock_loads(
    loads: DataFrame, existing: DataFrame, table_dir: str, quarantine_dir: str
) -> None:
    """Atomically upsert loads into the inventory. A part's highest load id wins, regardless of arrival order.

    Loads missing a part id, name or quantity are quarantined, with the column names listed in `missing_values`.
    """
    spark = loads.sparkSession
    missing_values = array_compact(
        array(*[when(isnull(name), name) for name in REQUIRED_LOAD_COLUMNS])
    )
    quarantined_ids = spark.read.schema("load_id bigint").parquet(
        *list_committed_versions(spark, quarantine_dir)
    )
    rejected = loads.withColumn("missing_values", missing_values).filter(
        size("missing_values") > 0
    )
    rejected = rejected.distinct().join(quarantined_ids, "load_id", "left_anti")
    rejected.write.parquet(
        f"{quarantine_dir}/version={next_version(spark, quarantine_dir)}"
    )
    compact_versions(spark, quarantine_dir)

    get_or_create_stock_table(existing, table_dir)
    valid_loads = loads.dropna(subset=REQUIRED_LOAD_COLUMNS).fillna(
        {"min_stock": DEFAULT_MIN_STOCK}
    )
    entries = stock_ledger(valid_loads).to(StructType.fromDDL(STOCK_SCHEMA))
    entries.write.parquet(f"{table_dir}/version={next_version(spark, table_dir)}")
    compact_versions(spark, table_dir, stock_ledger)


def spare_stock_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the load feed into the `spare_stock` table and return the current inventory.

    Invalid loads are quarantined in `rejected_loads`.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    existing = spark.read.parquet(f"{data_dir}/spare_stock.parquet")
    loads = spark.read.parquet(f"{data_dir}/spare_loads.parquet")
    upsert_stock_loads(
        loads, existing, f"{output_dir}/spare_stock", f"{output_dir}/rejected_loads"
    )
    return get_or_create_stock_table(existing, f"{output_dir}/spare_stock")


def spare_availability(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up the stock level for each `check_parts_inventory` call. Pending loads are excluded."""
    tool_calls = spark.read.parquet(f"{data_dir}/tool_calls.parquet")
    stock = (
        read_stock(spark, store_dir)
        if store_dir
        else spark.read.parquet(f"{data_dir}/spare_stock.parquet")
    )

    calls = (
        tool_calls.filter(col("tool") == "check_parts_inventory")
        .select("call_id", "part_id")
        .distinct()
    )
    parts = stock.fillna({"min_stock": DEFAULT_MIN_STOCK}).withColumn(
        "stock_status", stock_status()
    )
    found = col("stock_status").isNotNull()
    return salted_join(
        calls, parts, ["part_id"], spread_by=["call_id"], how="left"
    ).select(
        "call_id",
        "part_id",
        found.alias("found"),
        "part_name",
        "quantity",
        "min_stock",
        (col("stock_status") == "ADEQUATE").alias("in_stock"),
        "stock_status",
        when(~found, "Part not found in inventory").alias("message"),
    )


def check_compressor_spares(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Filter stored or proposed orders to compressor failure modes and add the compressor blade stock level."""
    blade_stock = stock.filter(col("part_id") == COMPRESSOR_BLADE_PART_ID)
    return (
        orders.filter(col("failure_mode_id").rlike(f"(?i){COMPRESSOR_KEYWORD}"))
        .withColumn(
            "blades",
            blade_stock.select(
                struct("quantity", stock_status().alias("status"))
            ).scalar(),
        )
        .select(
            *orders.columns,
            lit(COMPRESSOR_BLADE_PART_ID).alias("part_id"),
            "blades.quantity",
            coalesce("blades.status", lit("NOT_FOUND")).alias("stock_status"),
        )
    )


def order_spare_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check compressor blade stock for every order with a high pressure compressor failure mode."""
    orders = (
        read_orders(spark, store_dir)
        if store_dir
        else spark.read.parquet(f"{data_dir}/work_orders.parquet")
    )
    stock = (
        read_stock(spark, store_dir)
        if store_dir
        else spark.read.parquet(f"{data_dir}/spare_stock.parquet")
    )
    return check_compressor_spares(
        orders.select("id", "engine_id", "failure_mode_id"), stock
    )


# Call log replay


def get_stock_as_of(lookups: DataFrame, ledger: DataFrame) -> DataFrame:
    """For distinct (`part_id`, `called_at`) pairs, return the ledger row with the highest load id as of that time.

    The as-of join uses a running maximum. To limit skew, the window is partitioned by part and hour, with
    the maximum of earlier hours carried forward, so no single task gets all loads and lookups for a hot key.
    """
    level = struct("load_id", "part_name", "quantity", "min_stock").alias("level")
    events = (
        ledger.select(
            "part_id", col("loaded_at").alias("called_at"), level
        ).unionByName(lookups, allowMissingColumns=True)
        # Initial stock levels have a null timestamp, so they get their own hour bucket, which sorts first.
        .withColumn(
            "hour",
            struct(to_date("called_at").alias("day"), hour("called_at").alias("hour")),
        )
    )
    preceding_hours = (
        Window.partitionBy("part_id")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_levels = events.groupBy("part_id", "hour").agg(
        F.max(F.max("level")).over(preceding_hours).alias("carried")
    )
    running_max = F.max("level").over(
        Window.partitionBy("part_id", "hour").orderBy("called_at")
    )
    return (
        events.join(prior_levels, ["part_id", "hour"])
        .withColumn("known", greatest("carried", running_max))
        .filter(col("level").isNull() & col("known").isNotNull())
        .select("part_id", "called_at", "known.*")
    )


def maintenance_call_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the maintenance call log: create orders, look them up and check stock.

    All orders and loads are first written to the tables shared with the other jobs, and responses are read
    from there. An order lookup sees orders from lower call ids, and a stock check sees loads up to its
    timestamp, so reruns are deterministic. `outcome` is 'ok', 'not_found' or 'rejected'.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    tool_calls = spark.read.parquet(f"{data_dir}/tool_calls.parquet")
    orders = create_work_orders(spark, data_dir, output_dir).select(
        col("id").alias("work_order_id"),
        col("call_id").alias("created_by"),
        struct("id", *ORDER_DETAIL_COLUMNS).alias("work_order"),
    )
    spare_stock_upsert(spark, data_dir, output_dir)
    ledger = spark.read.schema(STOCK_SCHEMA).parquet(
        *list_committed_versions(spark, f"{output_dir}/spare_stock")
    )

    tool = col("tool")
    call_columns = ["call_id", "tool"]
    new_ids = orders.select(
        col("created_by").alias("call_id"), "work_order_id"
    ).dropna()
    create_calls = (
        tool_calls.filter(tool == "create_work_order")
        .select(*call_columns)
        .distinct()
        .join(new_ids, "call_id", "left")
    )
    lookup_calls = (
        tool_calls.filter(tool == "get_work_order")
        .select(*call_columns, "work_order_id")
        .distinct()
    )
    is_visible = col("created_by").isNull() | (col("created_by") <= col("call_id"))
    order_responses = salted_join(
        create_calls.union(lookup_calls),
        orders,
        ["work_order_id"],
        ["call_id"],
        how="left",
    ).select(*call_columns, when(is_visible, col("work_order")).alias("work_order"))

    as_of_key = ["part_id", "called_at"]
    stock_calls = (
        tool_calls.filter(tool == "check_parts_inventory")
        .select(*call_columns, *as_of_key)
        .distinct()
    )
    spare = struct(
        "part_id",
        "part_name",
        "quantity",
        "min_stock",
        "load_id",
        stock_status().alias("stock_status"),
    )
    levels = (
        get_stock_as_of(stock_calls.select(*as_of_key).dropna().distinct(), ledger)
        .fillna({"min_stock": DEFAULT_MIN_STOCK})
        .select(*as_of_key, spare.alias("spare"))
    )
    stock_responses = salted_join(
        stock_calls, levels, as_of_key, ["call_id"], how="left"
    ).select(*call_columns, "spare")

    outcome = (
        when(col("work_order").isNotNull() | col("spare").isNotNull(), "ok")
        .when(tool == "create_work_order", "rejected")
        .otherwise("not_found")
    )
    responses = order_responses.unionByName(stock_responses, allowMissingColumns=True)
    return responses.select(
        *call_columns, outcome.alias("outcome"), "work_order", "spare"
    )


# Exports and dashboards


def maintenance_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Write each engine's prediction and open orders to `export` for external systems, as CSV partitioned by dataset.

    Orders have a unit number but no dataset, so they count toward that unit in every dataset.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_scratch_dir(spark)
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    orders = (
        read_orders(spark, store_dir)
        if store_dir
        else spark.read.parquet(f"{data_dir}/work_orders.parquet")
    )

    scores = score_latest_windows(
        clean_telemetry(telemetry.filter(col("split") == "test")),
        select_serving_models(checkpoints),
    )
    open_order_stats = (
        orders.filter(col("status") == "OPEN")
        .groupBy("engine_id")
        .agg(count("*").alias("open_orders"), F.max("id").alias("latest_open_order"))
    )
    export = (
        scores.withColumnRenamed("unit_nr", "engine_id")
        .join(open_order_stats, "engine_id", "left")
        .select(
            "dataset",
            "engine_id",
            "latest_cycle",
            "predicted_rul",
            risk_band(col("predicted_rul")).alias("risk_band"),
            "run_tag",
            coalesce("open_orders", lit(0)).alias("open_orders"),
            "latest_open_order",
        )
        .checkpoint()
    )
    export.write.mode("overwrite").partitionBy("dataset").csv(
        f"{output_dir}/export", header=True, escape='"'
    )
    return export


def engine_dashboard(
    spark: SparkSession,
    data_dir: str,
    threshold: float = ALERT_THRESHOLD,
    model_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Build one denormalized dashboard row per engine, so selecting an engine only requires a filter.

    Each row has the latest sensor readings, gauge value, decision, manuals, proposed order, blade stock
    (if the order requires blades) and fleet-level KPIs.
    """
    telemetry = spark.read.parquet(f"{data_dir}/telemetry.parquet")
    checkpoints = spark.read.parquet(
        f"{model_dir}/models/*/*" if model_dir else f"{data_dir}/checkpoints.parquet"
    )
    manuals = spark.read.parquet(f"{data_dir}/manuals.parquet")
    stock = (
        read_stock(spark, store_dir)
        if store_dir
        else spark.read.parquet(f"{data_dir}/spare_stock.parquet")
    )

    assessments = assess_engines(
        telemetry, select_serving_models(checkpoints), threshold
    ).checkpoint()
    decisions = add_decisions(
        assessments, manual_matches(assessments, manuals), threshold
    ).checkpoint()
    latest_sensors = (
        clean_telemetry(telemetry.filter(col("split") == "test"))
        .groupBy(*SERVICE_ENGINE_KEY)
        .agg(
            F.slice(
                max_by("channels", CYCLE_COLUMN),
                len(SETTING_COLUMNS) + 1,
                len(SENSOR_COLUMNS),
            ).alias("latest_sensors")
        )
    )
    proposals = draft_orders(decisions).select(
        "dataset",
        col("engine_id").alias("unit_nr"),
        "failure_mode_id",
        col("description").alias("proposed_order"),
    )
    blade_stock = check_compressor_spares(proposals, stock).select(
        *SERVICE_ENGINE_KEY, "stock_status"
    )

    # Safe to broadcast: there is one KPI row per serving model, and the model count has already been checked.
    rul = col("predicted_rul")
    fleet_kpis = decisions.groupBy("dataset").agg(
        count("*").alias("fleet_engines"),
        count_if(rul < threshold).alias("fleet_high_risk"),
        avg(rul).alias("fleet_mean_rul"),
    )
    return (
        decisions.join(latest_sensors, SERVICE_ENGINE_KEY)
        .join(proposals, SERVICE_ENGINE_KEY, "left")
        .join(blade_stock, SERVICE_ENGINE_KEY, "left")
        .select(
            *SERVICE_ENGINE_KEY,
            "latest_cycle",
            "operating_regime",
            "latest_sensors",
            "predicted_rul",
            risk_band(rul, threshold).alias("risk_band"),
            gauge_percent(rul).alias("gauge_percent"),
            "decision",
            "manuals",
            "priority",
            "proposed_order",
            col("stock_status").alias("blade_stock"),
        )
        .join(broadcast(fleet_kpis), "dataset")
    )
