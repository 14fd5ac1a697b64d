"""Test incremental merges and reconciliation of the stored layers end to end. All files are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from spokehouse.changes.rollups import Rollup
from spokehouse.concurrency import ConcurrentJobsError
from spokehouse.marts import kpis
from spokehouse.plans.layers import build_gold, build_silver
from spokehouse.plans.merging import merge_layers
from spokehouse.plans.reconciliation import reconcile_table, reconcile
from spokehouse.sources.dataset import Dataset
from spokehouse.storage.targets import Table
from tests.comparison import assert_same_rows
from tests.landed_files import write_landing_file, deliver_opening_files

SECOND_RANGE, THIRD_RANGE = 2**20, 2**21


def find_mismatched_tables(lakehouse) -> set[str]:
    return {row.table_name for row in reconcile(lakehouse).collect() if not row.agrees}


def test_merge_recovers_pending_order_items_after_failure_and_skips_unchanged_partitions(
    house, landing, tmp_path, monkeypatch
):
    def run_merge():
        return merge_layers(house, str(landing), str(tmp_path / "checkpoints"))[
            "kpi_daily_revenue"
        ]

    def list_first_range_files() -> set[Path]:
        layer_dirs = (Path(layer.location) for layer in (house.silver, house.gold))
        return {
            path
            for layer_dir in layer_dirs
            for path in layer_dir.glob("*/order_id_range*=0/*.parquet")
        }

    def fail_revenue_rewrite(table, *args, original_rewrite=Table.rewrite):
        if table.name.endswith("kpi_daily_revenue"):
            raise OSError("cluster lost")
        original_rewrite(table, *args)

    deliver_opening_files(landing)
    write_landing_file(
        landing, "orders", "more.csv", f"{SECOND_RANGE},7,4,2024-06-01,,,1,1"
    )
    write_landing_file(
        landing,
        "order_items",
        "more.csv",
        f"{SECOND_RANGE},1,4,1,20.0,0",
        f"{THIRD_RANGE},1,3,1,30.0,0",
    )
    assert_same_rows(run_merge(), [(date(2024, 5, 1), 10.0)])
    first_range_files = list_first_range_files()

    write_landing_file(landing, "products", "late.csv", "4,Bell,1,1,2024,20.0")
    write_landing_file(
        landing, "orders", "late.csv", f"{THIRD_RANGE},7,4,2024-07-01,,,1,1"
    )
    # Temporarily corrupt the first range partition's files so that any run that reads them fails.
    original_contents = {path: path.read_bytes() for path in first_range_files}
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    with monkeypatch.context() as patch, pytest.raises(
        ConcurrentJobsError, match="cluster lost"
    ):
        patch.setattr(Table, "rewrite", fail_revenue_rewrite)
        run_merge()
    assert_same_rows(
        run_merge(),
        [(date(2024, 5, 1), 10.0), (date(2024, 6, 1), 20.0), (date(2024, 7, 1), 30.0)],
    )
    assert len(first_range_files) >= 3 and list_first_range_files() == first_range_files
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert find_mismatched_tables(house) == set()


def test_reconciliation_reports_manually_modified_tables(spark, nan_dir):
    lakehouse = Dataset(spark, nan_dir).lakehouse()
    build_silver(lakehouse)
    build_gold(lakehouse)
    transforms = {
        "dim_stores": lambda df: df.withColumn("city", lit("Elsewhere")),
        "kpi_daily_revenue": lambda df: df.withColumn(
            "daily_revenue", col("daily_revenue") * 1.0001
        ),
        "fact_inventory": lambda df: df.where("store_id = 1"),
    }
    for table_name, transform in transforms.items():
        lakehouse.gold.table(table_name).rewrite(
            transform(lakehouse.gold.read(table_name))
        )
    assert find_mismatched_tables(lakehouse) == set(transforms)


def test_reconciliation_detects_incorrect_silver_prices_propagated_to_gold(
    spark, edge_dir
):
    lakehouse = Dataset(spark, edge_dir).lakehouse()
    items_df = build_silver(lakehouse)["order_items"]
    lakehouse.silver.replace(
        "order_items", items_df.withColumn("list_price", col("list_price") * 100)
    )
    build_gold(lakehouse)
    assert find_mismatched_tables(lakehouse) == {"order_items"}


@pytest.mark.parametrize("summed_by", [None, "key"])
def test_reconciliation_compares_values_by_key_and_column(frame, summed_by):
    def matches_expected(*actual) -> bool:
        schema = "key int, first int, second int, amount double"
        return (
            reconcile_table(frame(expected, schema), frame(actual, schema), summed_by)
            .first()
            .agrees
        )

    expected = [(1, None, 5, 10.0), (None, 2, 2, 20.0)]
    assert matches_expected(*reversed(expected))
    assert matches_expected((1, None, 5, 10.0 + 1e-12), expected[1]) == bool(summed_by)
    assert not matches_expected((1, None, 5, -10.0), expected[1])
    assert not matches_expected((1, None, 5, 20.0), (None, 2, 2, 10.0))
    assert not matches_expected((1, 5, None, 10.0), expected[1])
    assert not matches_expected((1, None, 5, None), expected[1])
    assert not matches_expected((1, None, 5, float("nan")), expected[1])


def test_refresh_ranges_aggregates_without_join_and_drops_stale_keys(
    house, frame, monkeypatch
):
    def make_sales_df(*rows):
        return frame(rows, "order_id long, order_date date, net_amount double")

    may, june, july = (date(2024, month, 1) for month in (5, 6, 7))
    monkeypatch.setattr(
        "spokehouse.changes.rollups.within",
        lambda *_: pytest.fail("sales joined to their own keys"),
    )
    rollup = Rollup(
        house.gold.create(),
        "revenue",
        "order_date",
        house.gold.layouts["fact_sales"],
        kpis.daily_revenue,
    )
    old_rows = [(SECOND_RANGE, may, 2.0), (SECOND_RANGE + 1, june, 4.0)]
    rollup.refresh_ranges(make_sales_df(), make_sales_df((1, may, 1.0), *old_rows))
    rollup.refresh_ranges(
        make_sales_df(*old_rows),
        make_sales_df((SECOND_RANGE, july, 8.0), (SECOND_RANGE + 1, None, 16.0)),
    )
    assert_same_rows(
        house.gold.read("revenue"), [(may, 1.0), (july, 8.0), (None, 16.0)]
    )
