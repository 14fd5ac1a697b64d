"""Test overwrites and upserts on table and folder targets."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, lit, raise_error, repeat

from spokehouse.lakehouse import Lakehouse
from spokehouse.operators.merge import MergeRule, merge
from spokehouse.storage.discovery import UnsupportedTargetError, resolve_target
from spokehouse.storage.footprint import ScanScope
from spokehouse.storage.partitioning import (
    by_key_hash,
    by_key_range,
    by_month,
    by_month_of_text,
    by_value,
)
from spokehouse.storage.scratch import (
    IterationStager,
    Scratch,
    get_scratch_root,
    stage,
    workspace,
)
from spokehouse.storage.swap import swap_folder
from spokehouse.storage.targets import Folder, SchemaMismatchError, Table
from spokehouse.storage.upsert import build_merge_statement, replace_rows, upsert
from tests.comparison import assert_same_rows

SCHEMA = "id bigint, value string, version int"
MERGE_RULE = MergeRule(["id"], "version")

TARGET_ROWS = [
    (1, "old", 5),
    (2, "old", 5),
    (3, "old", 5),
    (4, "old", 5),
    (5, "old", None),
    (6, "old", 5),
    (None, "old", 5),
]
SOURCE_ROWS = [
    (1, None, 6),
    (2, "new", 5),
    (3, "new", 4),
    (4, "new", None),
    (5, "new", 9),
    (7, "new", 1),
    (None, "new", 9),
]
EXPECTED_MERGED_ROWS = [
    (1, None, 6),
    (2, "new", 5),
    *TARGET_ROWS[2:],
    (7, "new", 1),
    (None, "new", 9),
]


@pytest.fixture
def new_table(house):
    return lambda partitioning=None: replace(
        house.silver.create().table("rows"), partitioning=partitioning
    )


@pytest.fixture(
    params=[
        "plain table",
        "managed table",
        "ranged table",
        "table by value",
        "folder",
        "orc folder",
    ]
)
def target(request, spark, new_table, tmp_path):
    folder = str(tmp_path / "odd name [1]")
    return {
        "plain table": new_table(),
        "managed table": replace(new_table(by_key_hash("id", 3)), location=None),
        "ranged table": new_table(by_key_range("id", bits=1)),
        "table by value": new_table(by_value("value", "string")),
        "folder": Folder(spark, folder, by_key_range("id", bits=1)),
        "orc folder": Folder(spark, folder, by_value("id"), "orc"),
    }[request.param]


def list_data_files(folder: str) -> set[Path]:
    return {path.relative_to(folder) for path in Path(folder).rglob("*.parquet")}


def test_merge_dataframes(frame):
    merged = merge(frame(TARGET_ROWS, SCHEMA), frame(SOURCE_ROWS, SCHEMA), MERGE_RULE)
    assert_same_rows(merged, EXPECTED_MERGED_ROWS)


def test_upsert_creates_target_then_merges_idempotently(frame, target):
    def upsert_rows(rows):
        source = frame(rows, SCHEMA.upper())
        return upsert(source, target, MERGE_RULE).select("id", "value", "version")

    assert_same_rows(upsert_rows([]), [])
    assert_same_rows(upsert_rows(TARGET_ROWS), TARGET_ROWS)
    assert_same_rows(
        upsert_rows([*SOURCE_ROWS, (7, "superseded", 0)]), EXPECTED_MERGED_ROWS
    )
    assert_same_rows(upsert_rows(SOURCE_ROWS[:-1]), EXPECTED_MERGED_ROWS)


def test_target_resolved_by_name_preserves_partitioning(
    spark, frame, new_table, tmp_path
):
    table = new_table(by_key_range("id", bits=1))
    folder = Folder(spark, str(tmp_path), by_key_hash("id", 3))
    for target, name in ((table, table.name), (folder, folder.path)):
        target.create(frame(TARGET_ROWS, SCHEMA))
        assert (
            resolve_target(name, frame([], SCHEMA), "id").partitioning
            == target.partitioning
        )
        assert_same_rows(
            upsert(frame(SOURCE_ROWS, SCHEMA), name, MERGE_RULE), EXPECTED_MERGED_ROWS
        )


@pytest.mark.parametrize(
    ("kind", "format", "columns"),
    [
        ("table", "orc", ["version"]),
        ("table", "parquet", ["value", "version"]),
        ("table", "orc", []),
        ("folder", "parquet", []),
        ("folder", "orc", ["version", "value"]),
    ],
)
def test_upsert_preserves_existing_format_and_partitioning(
    spark, frame, new_table, tmp_path, kind, format, columns
):
    existing = [*TARGET_ROWS, (8, "a/b=c:", 0), (9, None, 0)]
    updates = [*SOURCE_ROWS, (8, "moved", 1), (9, "moved", 1)]
    name, folder = new_table().name, tmp_path / "rows"
    frame(existing, SCHEMA.title()).write.saveAsTable(
        name, format, partitionBy=columns, path=str(folder)
    )
    upsert(frame(updates, SCHEMA), name if kind == "table" else str(folder), MERGE_RULE)
    result = (
        spark.table(name) if kind == "table" else spark.read.load(str(folder), format)
    )
    assert_same_rows(
        result.select("id", "value", "version"), [*EXPECTED_MERGED_ROWS, *updates[-2:]]
    )
    files = [path.relative_to(folder) for path in folder.rglob("part-*")]
    assert {(path.suffix, len(path.parts) - 1) for path in files} == {
        (f".{format}", len(columns))
    }
    assert [path.name for path in tmp_path.iterdir()] == ["rows"]


def test_upsert_rejects_unsupported_targets_without_modifying_them(
    frame, new_table, tmp_path
):
    df = frame(TARGET_ROWS, SCHEMA)
    csv_path = f"{tmp_path}/csv"
    monthly_table = new_table(by_month_of_text("value", "month"))
    monthly_table.create(df)
    df.write.saveAsTable(f"{monthly_table.name}_as_text", "csv", path=csv_path)
    df.write.bucketBy(2, "id").saveAsTable(
        f"{monthly_table.name}_in_buckets", path=f"{tmp_path}/buckets"
    )
    paths_before = set(tmp_path.rglob("*"))
    for name in (
        monthly_table.name,
        f"{monthly_table.name}_as_text",
        csv_path,
        f"{monthly_table.name}_in_buckets",
    ):
        with pytest.raises(UnsupportedTargetError):
            upsert(frame(SOURCE_ROWS, SCHEMA), name, MERGE_RULE)
    assert set(tmp_path.rglob("*")) == paths_before


def test_swap_folder_rejects_non_partition_subdirectories(spark, frame, tmp_path):
    for folder in (tmp_path, tmp_path / "archive"):
        frame(TARGET_ROWS, SCHEMA).write.parquet(str(folder), mode="append")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ValueError):
        swap_folder(frame(SOURCE_ROWS, SCHEMA), str(tmp_path), "parquet")
    assert set(tmp_path.rglob("*")) == paths_before


def test_upsert_uses_merge_statement_for_transactional_table(
    frame, new_table, monkeypatch
):
    table = new_table()
    table.create(frame(TARGET_ROWS, SCHEMA))
    monkeypatch.setattr(Table, "details", lambda _: {"Provider": "delta"})
    with pytest.raises(Exception, match="does not support MERGE"):
        upsert(frame(SOURCE_ROWS, SCHEMA), table.name, MERGE_RULE)


@pytest.mark.parametrize(
    ("step", "retried_version"), [("swap_in", 2), ("_clear", 2), ("swap_in", 3)]
)
def test_upsert_retry_recovers_from_partial_failure(
    frame, new_table, monkeypatch, step, retried_version
):
    def run_then_fail(table, argument, original=getattr(Table, step)):
        original(table, argument)
        raise OSError("cluster lost")

    def build_updates(version):
        return frame(
            [(key, 9, version) for key in (1, 2, 3, 5)],
            "id int, shop long, version int",
        )

    table = new_table(by_value("shop"))
    existing = [(1, 1, 1, "a"), (2, None, 1, "b"), (3, 3, 1, "c"), (4, 3, 1, "d")]
    table.create(frame(existing, "id int, shop long, version int, note string"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, step, run_then_fail)
        upsert(build_updates(2), table, MERGE_RULE)
    merged = upsert(build_updates(retried_version), table, MERGE_RULE).select(
        "id", "shop", "version", "note"
    )
    upserted_rows = [
        (key, 9, retried_version, note)
        for key, note in {1: "a", 2: "b", 3: "c", 5: None}.items()
    ]
    assert_same_rows(merged, [*upserted_rows, existing[3]])


def test_upsert_handles_source_above_broadcast_limit(frame, new_table, monkeypatch):
    monkeypatch.setattr("spokehouse.storage.footprint.MAX_BROADCAST_KEYS", 0)
    table = new_table(by_key_range("id", bits=1))
    table.create(frame(TARGET_ROWS, SCHEMA))
    assert_same_rows(
        upsert(frame(SOURCE_ROWS, SCHEMA), table, MERGE_RULE), EXPECTED_MERGED_ROWS
    )


def test_upsert_preserves_identity_and_target_only_columns(frame, new_table):
    table = new_table()
    table.create(
        frame([(1, 100, "kept", 1)], "id int, serial int, note string, version int")
    )
    source = frame([(1, 7, 2), (2, 8, 2)], "id int, serial int, version int")
    merged = upsert(source, table, replace(MERGE_RULE, identity=["serial"]))
    assert_same_rows(merged, [(1, 100, "kept", 2), (2, None, None, 2)])


def test_invalid_merges_are_rejected(frame, new_table):
    df = frame(TARGET_ROWS, SCHEMA)
    table = new_table()
    table.create(df)
    with pytest.raises(ValueError, match="identity"):
        MergeRule(["id"], identity=["id"])
    with pytest.raises(ValueError, match="list"):
        MergeRule("id")
    with pytest.raises(ValueError, match="no column surplus"):
        upsert(df.withColumn("surplus", lit(1)), table, MERGE_RULE)


def test_folder_with_unrelated_files_is_not_treated_as_missing(spark, frame, tmp_path):
    (tmp_path / "letter.txt").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        upsert(
            frame(TARGET_ROWS, SCHEMA),
            Folder(spark, str(tmp_path), by_key_range("id")),
            MERGE_RULE,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["letter.txt"]


def test_upsert_fails_on_partitioning_mismatch(frame, new_table):
    df = frame(TARGET_ROWS, SCHEMA)
    new_table(by_key_range("id", bits=1)).create(df)
    with pytest.raises(AnalysisException):
        upsert(df, new_table(by_key_range("id", bits=2)), MERGE_RULE)


def test_upsert_moves_rows_across_partitions_and_preserves_unaffected_files(
    spark, frame, new_table
):
    schema = "id int, day date, version int"
    january, february, march, april = (date(2024, month, 9) for month in (1, 2, 3, 4))
    table = new_table(by_month("day", "month"))
    table.create(
        frame(
            [
                (1, january, 1),
                (2, february, 1),
                (3, None, 1),
                (4, march, 1),
                (5, march, 1),
            ],
            schema,
        )
    )
    unaffected_files = {
        path for path in list_data_files(table.location) if "2024-01" in str(path)
    }

    source = frame([(1, april, 0), (2, april, 2), (3, april, 2), (4, april, 2)], schema)
    expected = [
        (1, january, 1),
        (2, april, 2),
        (3, april, 2),
        (4, april, 2),
        (5, march, 1),
    ]
    assert_same_rows(upsert(source, table, MERGE_RULE), expected)
    assert_same_rows(spark.read.parquet(table.location).drop("month"), expected)
    assert unaffected_files and unaffected_files <= list_data_files(table.location)


def test_insert_only_upsert_does_not_rewrite_files(frame, new_table):
    table = new_table(by_key_range("id"))
    table.create(frame(TARGET_ROWS, SCHEMA))
    files_before = list_data_files(table.location)
    upsert(frame([(9, "new", 1), (1, "stale", 1)], SCHEMA), table, MERGE_RULE)
    assert files_before < list_data_files(table.location)


def test_upserting_unchanged_rows_does_not_rewrite_files(frame, new_table):
    table = new_table(by_key_range("id"))
    df = frame(TARGET_ROWS[:-1], SCHEMA)
    table.create(df)
    files_before = list_data_files(table.location)
    upsert(df, table, MERGE_RULE)
    assert list_data_files(table.location) == files_before


def test_long_string_keys_are_not_broadcast(spark, new_table):
    def measure_scope(key_length: int) -> ScanScope:
        return ScanScope.measure(
            spark.range(100).select(repeat(lit("x"), key_length).alias("id")),
            new_table(),
        )

    assert measure_scope(10).is_small and not measure_scope(200_000).is_small


def test_failed_rewrite_leaves_target_unchanged(frame, target):
    target.create(frame(TARGET_ROWS, SCHEMA))
    stale_df = frame(TARGET_ROWS[:1], SCHEMA)
    with pytest.raises(Exception, match="lost"):
        replace_rows(
            target,
            stale_df,
            stale_df.withColumn("version", raise_error("lost").cast("int")),
        )
    assert_same_rows(target.read().select("id", "value", "version"), TARGET_ROWS)


@pytest.mark.parametrize(
    "layouts",
    [{}, {"rows": by_key_range("id", bits=1)}],
    ids=["unpartitioned", "partitioned"],
)
def test_failed_replace_preserves_existing_rows_across_sessions(spark, frame, layouts):
    silver = Lakehouse.isolated(spark, layouts).silver
    silver.replace("rows", frame(TARGET_ROWS, SCHEMA))
    df = spark.range(20, numPartitions=10).selectExpr(
        "id", "'new' AS value", "1 AS version"
    )
    with pytest.raises(Exception, match="lost"):
        silver.replace(
            "rows",
            df.withColumn("value", expr("if(id < 19, value, raise_error('lost'))")),
        )
    assert_same_rows(silver.read("rows"), TARGET_ROWS)
    assert_same_rows(
        replace(silver, name=f"{silver.name}_again").create().read("rows"), TARGET_ROWS
    )
    assert_same_rows(silver.replace("rows", df), df)
    assert_same_rows(silver.replace("rows", df.limit(0)), [])


def test_merge_statement_resolves_but_fails_on_unsupported_format(
    spark, frame, new_table
):
    df = frame(TARGET_ROWS, SCHEMA)
    table = new_table()
    table.create(df)
    statement = build_merge_statement(
        df, table, replace(MERGE_RULE, identity=["value"])
    )
    assert "value`" not in statement
    with pytest.raises(Exception, match="does not support MERGE"):
        spark.sql(statement, source=df)


def test_replace_drops_old_partitions_in_dynamic_overwrite_mode(
    frame, new_table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = new_table(by_key_range("id", bits=1))
    table.replace(frame(TARGET_ROWS, SCHEMA))
    assert_same_rows(table.replace(frame(TARGET_ROWS[:1], SCHEMA)), TARGET_ROWS[:1])


def test_schema_mismatch_is_rejected_before_any_table_is_replaced(frame, house):
    df = frame(TARGET_ROWS, SCHEMA)
    house.silver.replace_tables({"first": df, "second": df})
    with pytest.raises(SchemaMismatchError, match="version"):
        house.silver.replace_tables(
            {"first": df.limit(0), "second": df.withColumn("version", lit("text"))}
        )
    assert_same_rows(house.silver.read("first"), TARGET_ROWS)


def test_new_table_does_not_overwrite_non_empty_location(spark, house, tmp_path):
    (tmp_path / "letter.txt").write_text("not a table")
    with pytest.raises(AnalysisException):
        Table(
            spark, f"{house.silver.create().name}.rows", location=str(tmp_path)
        ).replace(spark.range(1))
    assert (tmp_path / "letter.txt").exists()


def test_orphaned_temporary_files_do_not_block_writes(spark, house):
    table = house.silver.create().table("rows")
    spark.range(5, 9).write.parquet(f"{table.location}/_temporary/0/task_1")
    assert_same_rows(table.replace(spark.range(2)), [(0,), (1,)])


def test_tables_are_recovered_without_metastore(spark, frame, tmp_path):
    def open_silver(schema):
        return Lakehouse.open(
            spark,
            silver=schema,
            location=str(tmp_path),
            layouts={"rows": by_value("id")},
        ).silver

    written_df = open_silver("spark_catalog.first_session").replace(
        "rows", frame(TARGET_ROWS, SCHEMA)
    )
    recovered_df = open_silver("second_session").create().read("rows")
    assert recovered_df.dtypes == written_df.dtypes
    assert_same_rows(recovered_df, written_df)


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    house = Lakehouse.open(
        spark, silver="relative_silver", location=os.path.relpath(tmp_path)
    )
    house.silver.replace("rows", spark.range(3))
    assert list_data_files(str(tmp_path / "silver" / "rows"))


def test_scratch_removes_only_its_own_folder(spark):
    retained_df = Scratch(spark).stage(spark.range(3))
    with Scratch(spark) as scratch:
        scratch.stage(spark.range(3))
    assert scratch.path("").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path("")).exists()
    assert retained_df.count() == 3


def test_workspace_and_iteration_stager_clean_up_temporary_data(spark):
    root = Path(get_scratch_root(spark))
    retained_df = stage(spark.range(3))
    paths_before = set(root.iterdir())
    with workspace():
        stager, df = IterationStager(), retained_df
        for _ in range(3):
            df = stager.stage(df)
        assert len(set(root.iterdir()) - paths_before) == 1
        gold = Lakehouse.isolated(spark).gold
        gold.replace("rows", df)
    assert set(root.iterdir()) == paths_before and not spark.catalog.databaseExists(
        gold.name
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=sc, conf={}))
