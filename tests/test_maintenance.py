"""Test compaction, file withdrawal, PII erasure and surrogate keys. All files and personal data are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from spokehouse.cli import main
from spokehouse.ingest.load import BronzeLoader, LoadOptions
from spokehouse.maintenance.compaction import compact
from spokehouse.marts import surrogates
from spokehouse.marts.queries import star_surrogate_keys
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.landing import LandingArea
from spokehouse.storage.partitioning import by_value
from spokehouse.storage.targets import Table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.landed_files import write_landing_file, deliver_opening_files

REWRITABLE = LoadOptions(rewritable=True)


@pytest.fixture
def loader(spark, house, landing, tmp_path) -> BronzeLoader:
    return BronzeLoader(
        LandingArea(spark, str(landing)), house.bronze, str(tmp_path / "checkpoints")
    )


def test_compaction_preserves_rows_and_skips_compact_partitions(spark, house):
    def list_files(partition_prefix: str) -> set[Path]:
        return set(Path(table.location).glob(f"part={partition_prefix}*/*.parquet"))

    table = house.bronze.create().table("rows", by_value("part"))
    table.create(spark.range(1).selectExpr("id", "2L AS part"))
    table.append(
        spark.range(24_000, numPartitions=6).selectExpr(
            "id % 23000 AS id", "nullif(id % 2, 0) AS part"
        ),
        [],
    )
    expected_rows = table.read().collect()
    unchanged_files = list_files("2")
    assert (
        compact(
            table,
            file_bytes=sum(path.stat().st_size for path in list_files("1")) // 2 + 500,
        )
        == 2
    )
    assert 1 <= len(list_files("1")) <= 2
    compact(table)
    assert (
        len(list_files("1")) == len(list_files("__HIVE")) == 1
        and list_files("2") == unchanged_files
    )
    assert compact(table) == 0
    assert_same_rows(table.read(), expected_rows)


def test_compaction_rejects_streaming_sink_table(loader, landing, house):
    for brand_id in range(2):
        write_landing_file(landing, "brands", f"{brand_id}.csv", f"{brand_id},A")
        loader.load("brands")
    with pytest.raises(ValueError, match="streaming sink"):
        compact(house.bronze.table("brands"))
    assert loader.load("brands").count() == 2


def test_replaying_written_but_uncheckpointed_batch_is_idempotent(
    loader, landing, monkeypatch
):
    def append_and_fail(table, df, original_append=Table.append):
        original_append(table, df)
        raise OSError("cluster lost")

    write_landing_file(landing, "stocks", "stocks.csv", "1,1,5")
    loader.load("stocks", REWRITABLE)
    write_landing_file(landing, "stocks", "more.csv", "1,1,5", "2,1,6")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", append_and_fail)
        loader.load("stocks", REWRITABLE)
    stocks_df = loader.load("stocks", REWRITABLE).select("store_id", "file_name")
    assert_same_rows(stocks_df, [(1, "stocks.csv"), (1, "more.csv"), (2, "more.csv")])


def test_withdrawn_files_are_not_reloaded_and_pii_is_erased_from_all_table_files(
    spark, landing, tmp_path, monkeypatch
):
    def run_cli(*args: str) -> None:
        schema_args = [
            f"--{layer}=maintained_{layer}" for layer in ("bronze", "silver", "gold")
        ]
        main([*args, f"--location={tmp_path}/tables", *schema_args])

    monkeypatch.setattr("spokehouse.cli.build_session", lambda: spark)
    build_args = (
        "build",
        f"--landing={landing}",
        f"--checkpoints={tmp_path}/checkpoints",
        "--rewritable",
    )
    deliver_opening_files(landing)
    write_landing_file(landing, "orders", "wrong.csv", "1,7,4,2024-09-09,,,1,1")
    run_cli(*build_args, "--only=bronze")
    run_cli("withdraw", "orders/wrong.csv")
    run_cli("compact")
    run_cli(*build_args, "--only=bronze")
    run_cli("erase", "2999-01-01")
    run_cli("check")
    assert_same_rows(
        spark.table("maintained_gold.kpi_daily_revenue"), [(date(2024, 5, 1), 10.0)]
    )
    contents = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in (tmp_path / "tables").rglob("*.parquet")
        ]
    )
    assert "steel" in contents and not any(
        value in contents for value in ("Ann", "shop.example", "00501")
    )


@pytest.mark.parametrize("data_dir", ["sample_dir", "edge_dir"], indirect=True)
def test_surrogate_keys_are_stable_across_runs(spark, data_dir):
    entities = ("customers", "order_items", "orders", "products", "staffs", "stores")
    cutoff_ctes = ", ".join(
        f"raw_{name} AS (FROM main.raw_{name} WHERE ingested_at < '2024-07-01')"
        for name in entities
    )
    expected_sql = f"""
        WITH first_run AS (WITH {cutoff_ctes} FROM ${{star_members}}), second_run AS ${{star_members}}
        SELECT 1 AS run_no, * FROM first_run
        UNION ALL SELECT 2, * FROM second_run
        UNION ALL SELECT 2, dimension, business_id, true, 0, NULL
        FROM first_run ANTI JOIN second_run USING (dimension, business_id)
    """
    members_df = star_surrogate_keys(spark, data_dir)
    assert_matches_sql(members_df.drop("surrogate_key"), expected_sql, data_dir)
    key_sets = (["business_id"], ["surrogate_key"], ["business_id", "surrogate_key"])
    *counts, min_key = members_df.agg(
        *(count_distinct("dimension", *c) for c in key_sets), F.min("surrogate_key")
    ).first()
    assert len(set(counts)) == 1 and min_key == 1


def test_store_staff_and_customer_keys_are_looked_up_once_per_order(
    spark, edge_dir, monkeypatch, configure
):
    def spy_lookup(df, keys_df, on, original_lookup=surrogates.lookup):
        lookup_row_counts[on] = df.count()
        return original_lookup(df, keys_df, on)

    lookup_row_counts = {}
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("spokehouse.operators.joins.MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(surrogates, "lookup", spy_lookup)
    members_df = star_surrogate_keys(spark, edge_dir, runs_as_of=(None,))
    assert_matches_sql(
        members_df.drop("run_no", "surrogate_key"), "FROM ${star_members}", edge_dir
    )
    order_count = Dataset(spark, edge_dir).sales().per_order().count()
    assert lookup_row_counts == dict.fromkeys(
        ["store_id", "staff_id", "customer_id"], order_count
    )
