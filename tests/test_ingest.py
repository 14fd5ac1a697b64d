"""Test CSV ingestion from disk and end-to-end runs. All files, including the malformed ones, are synthetic."""

import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokehouse.concurrency import ConcurrentJobsError
from spokehouse.entities import ENTITIES, INGESTED_AT
from spokehouse.ingest import audit, queries
from spokehouse.ingest.alignment import align_records_by_header
from spokehouse.ingest.inference import infer_schemas
from spokehouse.ingest.load import BronzeLoader, LoadOptions, read_bronze
from spokehouse.plans.layers import run_layers
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.landing import LandingArea
from spokehouse.sql_specs import sql_spec
from tests.comparison import assert_same_rows, run_sql_to_pandas
from tests.landed_files import write_landing_file, deliver_opening_files


@pytest.fixture
def loader(spark, house, landing, tmp_path) -> BronzeLoader:
    return BronzeLoader(
        LandingArea(spark, str(landing)), house.bronze, str(tmp_path / "checkpoints")
    )


def test_each_file_is_loaded_once(loader, landing):
    initial_file = write_landing_file(landing, "brands", "brands.csv", "1,A", "1,A")
    initial_rows = loader.load("brands").collect()
    assert len(initial_rows) == 2 and all(row.ingested_at for row in initial_rows)

    initial_file.write_text(initial_file.read_text() + "2,appended to a known file\n")
    assert_same_rows(loader.load("brands"), initial_rows)

    backdated_file = write_landing_file(landing, "brands", "more.csv", "3,C")
    os.utime(backdated_file, (1e9, 1e9))
    brands_df = loader.load("brands")
    assert_same_rows(brands_df.where("brand_id = 1"), initial_rows)
    assert_same_rows(brands_df.drop(INGESTED_AT), [(1, "A"), (1, "A"), (3, "C")])


def test_stopped_load_exposes_only_complete_batches_and_resumes(loader, landing):
    for brand_id in range(8):
        write_landing_file(
            landing, "brands", f"{brand_id}.csv", f"{brand_id},A", f"{brand_id},B"
        )
    partial_df = loader.load(
        "brands", LoadOptions(max_files_per_batch=1), max_batches=2
    )
    rows_per_file = [
        row["count"] for row in partial_df.groupBy("brand_id").count().collect()
    ]
    assert len(rows_per_file) == 2 and set(rows_per_file) == {2}
    assert_same_rows(
        loader.load("brands").drop(INGESTED_AT),
        [(n, name) for n in range(8) for name in "AB"],
    )


def test_backlog_can_use_file_mtime_as_ingestion_time(loader, landing):
    for day, name in enumerate(("brands.csv", "more.csv")):
        os.utime(
            write_landing_file(landing, "brands", name, f"1,{name}"),
            (0, 1e9 + day * 86_400),
        )
    arrivals = loader.area.arrivals()
    write_landing_file(landing, "brands", "after the listing.csv", "2,late")
    brands_df = loader.load("brands", LoadOptions(arrivals=arrivals))
    expected = [
        (1, "brands.csv", datetime(2001, 9, 9, 1, 46, 40)),
        (1, "more.csv", datetime(2001, 9, 10, 1, 46, 40)),
    ]
    assert_same_rows(brands_df.where("brand_id = 1"), expected)
    assert brands_df.where("brand_id = 2").first().ingested_at.year > 2001


def test_aligns_fields_by_header(loader, landing):
    headers = {
        "swapped": "Quantity,STORE_ID,product_id",
        "renamed": "store_id,article,quantity",
        "missing": "store_id,quantity",
        "twice": "store_id,store_id,quantity",
    }
    for name, header in headers.items():
        write_landing_file(landing, "stocks", name, "1,2,3", header=header)
    expected = [
        (2, 3, 1, "swapped"),
        (1, 2, 3, "renamed"),
        (1, None, 2, "missing"),
        (1, None, 3, "twice"),
    ]
    assert_same_rows(
        align_records_by_header(loader.area.lines(), ENTITIES["stocks"]), expected
    )


def test_file_is_duplicate_only_if_all_records_match(loader, landing):
    files = {
        "z": ["1,A", "2,B"],
        "shuffled": ["2,B", "", "1,A"],
        "doubled": ["1,A", "1,A"],
        "other": ["2,B", "2,B"],
    }
    for offset_seconds, (name, records) in enumerate(files.items()):
        os.utime(
            write_landing_file(landing, "brands", name, *records),
            (0, 1e9 + offset_seconds),
        )
    write_landing_file(landing, "categories", "z", *files["z"])
    assert_same_rows(
        audit.find_duplicate_files(loader.area.lines(), loader.area.arrivals()),
        [("brands", "shuffled", "z", 2)],
    )


def test_bronze_tables_are_partitioned(loader, landing, house):
    deliver_opening_files(landing)
    write_landing_file(landing, "stocks", "more.csv", "4,3,10")
    loader.load_all()
    partitions = {
        str(path.relative_to(house.bronze.location))
        for path in Path(house.bronze.location).glob("*/*=*")
    }
    assert partitions == {
        "customers/customer_id_range_20_1024=0",
        "order_items/order_id_range_20_1024=0",
        "orders/order_month=2024-05-01",
        "products/category_id=1",
        "stocks/store_id=4",
    }


def test_schema_inference_can_override_declared_schemas(loader, landing):
    deliver_opening_files(landing)
    orders_df = loader.load("orders", LoadOptions(infer_declared=True))
    assert (
        dict(orders_df.dtypes).items()
        >= {"order_id": "int", "order_date": "date", "shipped_date": "string"}.items()
    )


def test_schema_is_inferred_only_on_initial_load(loader, landing):
    initial_file = write_landing_file(
        landing, "events", "events.csv", "1,theirs,0.5", header="id,ingested_at,rate"
    )
    loader.load("events")
    initial_file.write_text("")
    write_landing_file(
        landing, "events", "more.csv", "2,theirs,0.25", header="id,ingested_at,rate"
    )
    assert_same_rows(
        loader.load("events").drop(INGESTED_AT),
        [(1, "theirs", 0.5), (2, "theirs", 0.25)],
    )
    assert loader.load("events", max_batches=1).columns == [
        "id",
        "own_ingested_at",
        "rate",
        INGESTED_AT,
    ]


def test_tables_with_inferred_schemas_persist_across_sessions(loader, landing):
    write_landing_file(landing, "stocks", "stocks.csv", "4,3,10")
    write_landing_file(
        landing,
        "orders",
        "orders.csv",
        "1,2024-05-01 10:00:00",
        header="Order_ID,created_at",
    )
    loaded_tables = loader.load_all(LoadOptions(infer_declared=True))
    reopened_bronze = replace(
        loader.bronze, name=f"{loader.bronze.name}_again"
    ).create()
    for entity, df in loaded_tables.items():
        assert read_bronze(reopened_bronze, entity).dtypes == df.dtypes
        assert_same_rows(read_bronze(reopened_bronze, entity), df)


def test_entity_failure_is_raised_after_other_entities_load(house, landing, tmp_path):
    deliver_opening_files(landing)
    write_landing_file(landing, "clash", "clash.csv", "1,2", header="ID,id")
    with pytest.raises(ConcurrentJobsError) as exc_info:
        run_layers(house, str(landing), str(tmp_path / "checkpoints"))
    assert list(exc_info.value.failures) == ["clash"]
    assert house.bronze.read("orders").count() == 1
    assert not house.silver.table("orders").exists()


def test_restored_part_files_match_archived_lines(spark, sample_dir):
    archive = Dataset(spark, sample_dir).archive(
        col("entity").isin("products", "customers")
    )
    landing_area = archive.restore(lines_per_part=20).land()
    assert (
        len(
            list(
                Path(landing_area.folder, "customers").glob(
                    "*/file_name=customers.csv/*/part-*"
                )
            )
        )
        > 2
    )
    assert_same_rows(landing_area.lines().headers, archive.lines().headers)
    assert_same_rows(landing_area.lines().records, archive.lines().records)


def test_detects_header_in_file_with_multiple_splits(spark, landing, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    write_landing_file(
        landing,
        "events",
        "events.csv",
        *(f"{n},{datetime(2024, 1, 1)}" for n in range(200)),
        header="No,At",
    )
    lines = LandingArea(spark, str(landing)).opening_lines()
    assert infer_schemas(lines) == {"events": [("No", "int"), ("At", "timestamp_ntz")]}
    assert lines.records.count() == 200


def test_sampling_is_independent_of_file_splits(spark, landing, configure):
    write_landing_file(
        landing, "events", "events.csv", *map(str, range(1000)), header="No"
    )
    landing_area = LandingArea(spark, str(landing))
    unsplit_sample = landing_area.opening_lines(sample=0.3).records.collect()
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    assert 250 < len(unsplit_sample) < 350
    assert_same_rows(landing_area.opening_lines(sample=0.3).records, unsplit_sample)


def test_latest_file_in_backlog_takes_precedence(house, landing, tmp_path):
    deliver_opening_files(landing)
    for offset_seconds, name in enumerate(("Zenith", "Apex")):
        os.utime(
            write_landing_file(landing, "brands", f"{name}.csv", f"1,{name}"),
            (0, 1e9 + offset_seconds),
        )
    assert (
        run_layers(house, str(landing), str(tmp_path / "checkpoints"))["dim_products"]
        .first()
        .brand_name
        == "Apex"
    )


def test_accepted_and_quarantined_counts_sum_to_input_count(spark, house, edge_dir):
    lines = Dataset(spark, edge_dir).archive().lines()
    quarantined = (
        audit.quarantine_invalid_records(lines, house.bronze)
        .agg(F.sum("record_count"))
        .first()[0]
    )
    accepted = sum(
        house.bronze.read(f"accepted_{entity}").count() for entity in ENTITIES
    )
    assert (
        quarantined > 0
        and quarantined + accepted
        == lines.records.where(col("entity").isin(*ENTITIES)).count()
    )
    assert house.bronze.read("accepted_orders").dtypes == list(
        ENTITIES["orders"].columns.items()
    )


@pytest.mark.parametrize("data_dir", ["large_dir", "edge_dir"], indirect=True)
def test_sampled_inference_is_deterministic_and_misses_only_rare_type_mismatches(
    spark, data_dir
):
    sampled = queries.ingest_sampled_schema_inference(spark, data_dir).collect()
    assert_same_rows(queries.ingest_sampled_schema_inference(spark, data_dir), sampled)
    exact = run_sql_to_pandas(sql_spec("ingest_schema_inference"), data_dir)
    assert_same_rows([row[:3] for row in sampled], exact.iloc[:, :3].values.tolist())

    fields = run_sql_to_pandas(
        "SELECT * FROM ${landed_values} WHERE file_name = entity || '.csv'", data_dir
    )
    for entity, column_no, _, data_type in sampled:
        compatible_types = fields[
            (fields.entity == entity) & (fields.column_no == column_no)
        ].fits
        assert sum(data_type not in types for types in compatible_types) <= 40
        if data_type == "string" and len(compatible_types) > 40:
            assert set.intersection(*map(set, compatible_types)) == {"string"}
