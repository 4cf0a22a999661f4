"""Test that jobs writing to the work order and inventory tables are idempotent."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests import awkward_tables
from tests.support import START, read_all_versions, assert_same_rows, write_tables
from wearline.plans import maintenance


@pytest.mark.parametrize("probed_keys", [1000, 1], ids=["probed", "joined"])
def test_create_work_orders_is_idempotent(
    spark, tmp_path, awkward_dir, monkeypatch, probed_keys
):
    monkeypatch.setattr("wearline.sources.storage.MAX_PROBED_KEYS", probed_keys)
    first_run_rows = maintenance.create_work_orders(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        maintenance.create_work_orders(spark, awkward_dir, str(tmp_path)).collect(),
        first_run_rows,
    )
    assert [
        row.missing_values
        for row in read_all_versions(spark, f"{tmp_path}/rejected_calls").collect()
    ] == [["priority"]]


def test_small_batch_skips_row_groups_without_matching_keys(spark, tmp_path):
    def create_orders(call_ids):
        order = {
            "called_at": START,
            "tool": "create_work_order",
            "engine_id": 1,
            "priority": "LOW",
            "description": "",
        }
        data_dir = write_tables(
            tmp_path / "data",
            tool_calls=[{"call_id": call_id, **order} for call_id in call_ids],
        )
        maintenance.create_work_orders(spark, data_dir, str(tmp_path))

    create_orders(range(0, 20_000, 2))
    create_orders([7, 9])
    # Zero out the first batch's column chunks so that reading them fails. Leave the footers and Bloom filters intact.
    for path in tmp_path.glob("work_orders/version=1/*.parquet"):
        content, row_group = bytearray(path.read_bytes()), pq.read_metadata(
            path
        ).row_group(0)
        compressed_size = sum(
            row_group.column(index).total_compressed_size
            for index in range(row_group.num_columns)
        )
        content[4 : 4 + compressed_size] = bytes(compressed_size)
        path.write_bytes(content)
        path.with_name(f".{path.name}.crc").unlink()

    create_orders(range(1, 200, 2))
    inserted_rows = (
        spark.read.parquet(f"{tmp_path}/work_orders/version=3")
        .select("id", "call_id")
        .collect()
    )
    assert_same_rows(
        inserted_rows,
        enumerate(
            [call_id for call_id in range(1, 200, 2) if call_id not in (7, 9)],
            start=10_003,
        ),
    )


def test_order_ids_start_at_one_in_empty_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, tool_calls=awkward_tables.build_edge_case_tables()["tool_calls"]
    )
    orders = sorted(maintenance.create_work_orders(spark, data_dir).collect())
    expected = [(1, "T02:30:00"), (2, "T02:30:00.080000"), (3, "T02:30:00")]
    assert [(row.id, row.created_at[10:]) for row in orders] == expected


def test_dispatch_work_orders_is_idempotent(spark, tmp_path, awkward_dir):
    created_count = maintenance.dispatch_work_orders(
        spark, awkward_dir, str(tmp_path)
    ).count()
    assert (
        maintenance.dispatch_work_orders(spark, awkward_dir, str(tmp_path)).count()
        == 0
        < created_count
    )

    orders_df = read_all_versions(spark, f"{tmp_path}/work_orders").drop("call_id")
    existing_df = spark.read.parquet(f"{awkward_dir}/work_orders.parquet")
    assert orders_df.count() == 4 + created_count
    assert_same_rows(orders_df.filter(col("id") <= 70).collect(), existing_df.collect())


def test_spare_stock_upsert_is_idempotent(spark, tmp_path, awkward_dir):
    first_run_rows = maintenance.spare_stock_upsert(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert_same_rows(
        maintenance.spare_stock_upsert(spark, awkward_dir, str(tmp_path)).collect(),
        first_run_rows,
    )
    rejected_df = read_all_versions(spark, f"{tmp_path}/rejected_loads").select(
        "load_id", "missing_values"
    )
    assert_same_rows(rejected_df.collect(), [(6, ["part_name"]), (9, ["part_id"])])


def test_interrupted_upsert_preserves_previous_inventory(spark, tmp_path, awkward_dir):
    merged_rows = maintenance.spare_stock_upsert(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    (tmp_path / "spare_stock" / "version=1" / "_SUCCESS").unlink()

    existing_df = spark.read.parquet(f"{awkward_dir}/spare_stock.parquet")
    stored_df = maintenance.get_or_create_stock_table(
        existing_df, f"{tmp_path}/spare_stock"
    )
    assert_same_rows(stored_df.drop("load_id").collect(), existing_df.collect())
    assert_same_rows(
        maintenance.spare_stock_upsert(spark, awkward_dir, str(tmp_path)).collect(),
        merged_rows,
    )


def test_reports_compressor_blades_missing_from_inventory(spark, awkward_dir):
    failure_modes = [("Suspected hpc wear",), ("Suspected fan wear",), (None,)]
    proposals_df = spark.createDataFrame(failure_modes, "failure_mode_id string")
    stock_df = spark.read.parquet(f"{awkward_dir}/spare_stock.parquet").filter(
        col("part_id") == "A"
    )
    result_df = maintenance.check_compressor_spares(proposals_df, stock_df)
    assert_same_rows(
        result_df.collect(),
        [("Suspected hpc wear", "HPC-BLADE-001", None, "NOT_FOUND")],
    )


def test_export_writes_csv_partitioned_by_dataset(spark, tmp_path, awkward_dir):
    exported_df = maintenance.maintenance_export(spark, awkward_dir, str(tmp_path))
    csv_df = spark.read.csv(
        f"{tmp_path}/export", exported_df.schema, header=True
    ).select(*exported_df.columns)
    assert_same_rows(csv_df.collect(), exported_df.collect())
    assert (
        next(tmp_path.glob("export/dataset=FD002/*.csv"))
        .read_text()
        .startswith("engine_id,latest_cycle,")
    )


def test_replay_uses_point_in_time_state_and_persists_final_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wearline.sources.storage.MAX_VERSIONS", 1)
    order = {
        "tool": "create_work_order",
        "engine_id": 3,
        "priority": "HIGH",
        "description": "x",
    }
    get_order = {"tool": "get_work_order", "work_order_id": 1}
    check_stock = {"tool": "check_parts_inventory", "part_id": "P"}
    log = [
        get_order,
        check_stock,
        {**order, "failure_mode_id": "HPC-1"},
        get_order,
        check_stock,
        {**order, "priority": None},
        check_stock,
    ]
    calls = [
        {"call_id": hour, "called_at": START + timedelta(hours=hour), **call}
        for hour, call in enumerate(log)
    ]
    part = {"part_id": "P", "part_name": "pin"}
    # The late-arriving load has a lower load_id, so it does not overwrite the existing record.
    loads = [
        {
            **part,
            "load_id": load_id,
            "loaded_at": START + timedelta(hours=hour),
            "quantity": quantity,
        }
        for load_id, hour, quantity in ((8, 4, 50), (7, 5, 0))
    ]
    tables = {
        "tool_calls": calls * 2,
        "spare_stock": [{**part, "quantity": 9}],
        "spare_loads": loads,
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    store_dir = str(tmp_path)

    responses = sorted(
        maintenance.maintenance_call_replay(spark, data_dir, store_dir).collect()
    )
    assert [row.outcome for row in responses] == [
        "not_found",
        "ok",
        "ok",
        "ok",
        "ok",
        "rejected",
        "ok",
    ]
    assert [row.spare[2:] for row in responses if row.spare] == [
        (9, 10, None, "LOW"),
        *[(50, 10, 8, "ADEQUATE")] * 2,
    ]
    assert responses[2].work_order == responses[3].work_order
    assert (
        sorted(
            maintenance.maintenance_call_replay(spark, data_dir, store_dir).collect()
        )
        == responses
    )

    assert {
        row.status
        for row in maintenance.work_order_lookup(spark, data_dir, store_dir).collect()
    } == {"OPEN"}
    assert {
        row.quantity
        for row in maintenance.spare_availability(spark, data_dir, store_dir).collect()
    } == {50}
    assert maintenance.order_spare_check(spark, data_dir, store_dir).count() == 1
    assert (
        maintenance.read_stock(spark, store_dir).count()
        == maintenance.read_orders(spark, store_dir).count()
        == 1
    )
    with pytest.raises(FileNotFoundError):
        maintenance.work_order_lookup(spark, data_dir, data_dir)
