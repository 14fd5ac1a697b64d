"""Test that task count, rather than task size, scales with row count and that session settings are restored."""

import uuid

import pytest

from spokehouse import sizing
from spokehouse.catalogue import QUERIES
from spokehouse.sql_specs import sql_spec
from tests.comparison import assert_matches_sql, run_sql

SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
CODEC = "spark.sql.parquet.compression.codec"


def test_settings_scale_with_row_count_and_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with sizing.sized_for(spark, sizing.ROWS_PER_TASK):
        assert spark.conf.getAll == original_conf
    with pytest.raises(OSError), sizing.sized_for(spark, 500 * sizing.ROWS_PER_TASK):
        assert [
            *map(spark.conf.get, (sizing.SHUFFLE_PARTITIONS_SETTING, SCAN_BYTES, CODEC))
        ] == ["500", "8388608", "zstd"]
        raise OSError("cluster lost")
    assert spark.conf.getAll == original_conf


def test_sizing_preserves_higher_parallelism_and_explicit_codec(spark, configure):
    configure(
        {sizing.SHUFFLE_PARTITIONS_SETTING: "900", SCAN_BYTES: "1MB", CODEC: "snappy"}
    )
    with sizing.sized_for(spark, 500 * sizing.ROWS_PER_TASK):
        assert [
            *map(spark.conf.get, (sizing.SHUFFLE_PARTITIONS_SETTING, SCAN_BYTES, CODEC))
        ] == ["900", "1048576", "snappy"]


@pytest.mark.parametrize(
    "name",
    [
        "category_brand_rollup",
        "products_bought_together",
        "gold_layer_build",
        "duplicate_key_report",
    ],
)
def test_task_count_scales_with_order_line_count(
    spark, edge_dir, configure, monkeypatch, name
):
    min_tasks = 16
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    configure(
        {
            sizing.SHUFFLE_PARTITIONS_SETTING: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(
        sizing,
        "ROWS_PER_TASK",
        len(run_sql("FROM raw_order_items", edge_dir)) // min_tasks,
    )
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert_matches_sql(QUERIES[name](spark, edge_dir), sql_spec(name), edge_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        >= min_tasks
    )
