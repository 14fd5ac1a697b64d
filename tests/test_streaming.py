"""Streamed tables match a full batch rebuild, regardless of batch order or where a run fails."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from spokehouse.entities import ENTITIES
from spokehouse.lakehouse import Lakehouse
from spokehouse.marts import star
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.replay import Replay
from spokehouse.sql_specs import sql_spec
from spokehouse.storage.partitioning import by_key_range
from spokehouse.storage.targets import Table, Target
from spokehouse.streaming import feeds, tables
from spokehouse.streaming.runner import StreamRun
from tests.comparison import assert_matches_sql, assert_same_rows

MESSAGE_SCHEMA = "message_id long, order_status int, changed_at timestamp_ntz, received_at timestamp_ntz"


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def data(spark, edge_dir) -> Dataset:
    return Dataset(spark, edge_dir)


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that appends rows to a named file source and returns its streaming DataFrame."""

    def append_to_stream(df, name="inbox"):
        df.coalesce(1).write.parquet(str(tmp_path / name), mode="append")
        return spark.readStream.schema(df.schema).parquet(str(tmp_path / name))

    return append_to_stream


@pytest.fixture
def survive_failures(monkeypatch):
    """Retry a job until it completes, injecting a failure before every second table rewrite (at most twice)."""
    call_counter = count(1)
    original_rewrite = Table.rewrite
    failures = []

    def flaky_rewrite(table, *args):
        if next(call_counter) % 2 == 0 and len(failures) < 2:
            failures.append(table.name)
            raise OSError("cluster lost")
        original_rewrite(table, *args)

    def run_with_retries(start_query):
        try:
            start_query().awaitTermination()
        except StreamingQueryException as error:
            assert "cluster lost" in str(error)
            run_with_retries(start_query)

    monkeypatch.setattr(Table, "rewrite", flaky_rewrite)
    yield run_with_retries
    assert failures


def make_out_of_order_batches(df, num_batches=3):
    """Split rows into batches by hash, so older versions can arrive after newer ones and ties span batches."""
    return [
        df.where(pmod(xxhash64("*"), lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    ]


def make_messages_df(frame, *rows):
    parse_time = lambda time: datetime.fromisoformat(f"2025-01-01 {time}")
    return frame(
        [
            (message_id, None, parse_time(time), datetime.now())
            for message_id, time in rows
        ],
        MESSAGE_SCHEMA,
    )


@pytest.mark.parametrize("entity", ["customers", "products", "orders"])
def test_silver_handles_out_of_order_batches_and_replay_writes_nothing(
    data, house, run, send, entity
):
    batches = make_out_of_order_batches(data.raw(entity))
    for batch_df in batches:
        tables.maintain_silver(
            send(batch_df), ENTITIES[entity], house, run
        ).awaitTermination()
    files_before_replay = set(Path(house.silver.location).rglob("*.parquet"))
    tables.maintain_silver(
        send(batches[0]), ENTITIES[entity], house, run
    ).awaitTermination()

    assert set(Path(house.silver.location).rglob("*.parquet")) == files_before_replay
    assert_same_rows(
        house.silver.read(entity).select(*data.current(entity).columns),
        data.current(entity),
    )


def test_daily_revenue_handles_out_of_order_batches_and_failures(
    data, house, run, send, survive_failures
):
    orders_table = house.silver.create().table("orders")
    products_df = data.raw("products")
    orders_table.create(data.current("orders"))
    for batch_df in make_out_of_order_batches(data.raw("order_items")):
        stream_df = send(batch_df)
        survive_failures(
            lambda: tables.maintain_daily_revenue(
                stream_df, orders_table, products_df, house, run
            )
        )
    assert_matches_sql(
        house.gold.read("kpi_daily_revenue"), sql_spec("kpi_daily_revenue"), data.folder
    )


def test_customer_value_handles_out_of_order_batches_and_failures(
    data, house, run, send, survive_failures
):
    amounts_table = house.silver.create().table(
        "order_amounts", by_key_range("order_id", bits=4, folders=4)
    )
    amounts_table.create(data.sales().per_order("order_id"))
    for batch_df in make_out_of_order_batches(data.raw("orders")):
        stream_df = send(batch_df)
        survive_failures(
            lambda: tables.maintain_customer_value(stream_df, amounts_table, house, run)
        )
    assert_matches_sql(
        house.gold.read("customer_ltv"), sql_spec("customer_value"), data.folder
    )


@pytest.mark.parametrize("job", ["sales", "revenue", "value"])
def test_replay_adds_no_state_and_order_update_touches_only_its_partitions(
    data, run, send, monkeypatch, job
):
    partitioning = by_key_range("order_id", bits=4, folders=4)
    house = Lakehouse.isolated(data.spark, {"fact_sales": partitioning})
    static_table = house.bronze.create().table("sold_orders", partitioning)
    products_df = data.raw("products")
    static_table.create(data.sales().per_order("order_date"))
    query_factories = {
        "sales": lambda orders_df, items_df: tables.maintain_sales_fact(
            orders_df, items_df, products_df, house, run
        ),
        "revenue": lambda _, items_df: tables.maintain_daily_revenue(
            items_df, static_table, products_df, house, run
        ),
        "value": lambda orders_df, _: tables.maintain_customer_value(
            orders_df, static_table, house, run
        ),
    }

    def run_and_count_state_rows(transform) -> dict[Path, int]:
        query_factories[job](
            *(
                send(transform(data.raw(name)), name)
                for name in ("orders", "order_items")
            )
        ).awaitTermination()
        return {
            path: pq.read_metadata(path).num_rows
            for path in Path(house.silver.location).rglob("*.parquet")
        }

    def read_with_pruning_check(table, partitions=None, original_read=Target.read):
        assert table.partitioning != partitioning or len(partitions) <= 1, table.name
        return original_read(table, partitions)

    initial_counts = run_and_count_state_rows(lambda df: df)
    replayed_counts = run_and_count_state_rows(lambda df: df)
    assert sum(replayed_counts.values()) == sum(initial_counts.values())
    order_filter = (
        col("order_id") == static_table.read().agg(F.max("order_id")).first()[0]
    )
    monkeypatch.setattr(Target, "read", read_with_pruning_check)
    new_ingested_at = expr("ingested_at + INTERVAL 9 YEARS")
    updated_counts = run_and_count_state_rows(
        lambda df: df.where(order_filter).withColumn("ingested_at", new_ingested_at)
    )
    rewritten_partitions = {
        path.parent for path in updated_counts.keys() - replayed_counts.keys()
    }
    assert rewritten_partitions and len(rewritten_partitions) == len(
        {path.parent for path in rewritten_partitions}
    )


def test_deduplicates_redeliveries_and_evicts_expired_state(frame, house, run, send):
    table = house.silver.create().table("messages")

    def run_and_count_state_rows(*rows):
        query = feeds.deduplicate_feed(send(make_messages_df(frame, *rows)), table, run)
        query.awaitTermination()
        table.refresh()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert run_and_count_state_rows((1, "10:00"), (1, "10:00"), (2, "10:30")) == 1
    run_and_count_state_rows((2, "10:30"), (1, "10:00"), (3, "10:25"), (4, "10:05"))
    assert sorted(row.message_id for row in table.read().collect()) == [1, 2, 3]


def test_skewed_key_is_partially_deduplicated_before_final_shuffle(
    frame, house, run, send
):
    for _ in range(4):
        stream_df = send(make_messages_df(frame, *[(1, "10:00")] * 500))
    table = house.silver.create().table("messages")
    query = feeds.deduplicate_feed(stream_df, table, run)
    query.awaitTermination()
    dropped_counts = [
        op.customMetrics["numDroppedDuplicateRows"]
        for op in query.recentProgress[0].stateOperators
    ]
    assert dropped_counts == [3, 4 * 499]
    assert table.read().count() == 1


def test_open_hourly_window_keeps_counting_after_restart(frame, house, run, send):
    table = house.gold.create().table("activity")
    for batch in (
        [(1, "10:55"), (1, "10:55")],
        [(1, "10:55"), (2, "10:59"), (3, "11:00")],
        [],
    ):
        feeds.count_hourly_activity(
            send(make_messages_df(frame, *batch)), table, run
        ).awaitTermination()
    assert_same_rows(
        table.read(),
        [(datetime(2025, 1, 1, 10), None, 2), (datetime(2025, 1, 1, 11), None, 1)],
    )


def test_query_with_processing_time_trigger_keeps_running(data, house, run, send):
    first_batch_df, second_batch_df = make_out_of_order_batches(
        data.table("stock_feed"), 2
    )
    inventory_table = house.gold.create().table("fact_inventory")
    query = feeds.maintain_inventory(
        send(first_batch_df),
        inventory_table,
        StreamRun(run.checkpoint_dir, "100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        send(second_batch_df)
        query.processAllAvailable()
    finally:
        query.stop()
    snapshot_df = inventory_table.read().select(*star.FACT_INVENTORY, "last_updated")
    assert_matches_sql(snapshot_df, sql_spec("stream_fact_inventory"), data.folder)


@pytest.mark.parametrize("seconds_apart", [0, 1])
def test_replay_emits_evenly_sized_batches_in_arrival_order(spark, run, seconds_apart):
    df = spark.range(900).selectExpr(
        "id", f"timestamp_ntz'2025-01-01' + id * INTERVAL {seconds_apart} SECOND AS at"
    )
    replay, batches = Replay(df, "at"), []
    while replay.remaining:
        run.each_batch(
            replay.release(), lambda batch_df: batches.append(batch_df.collect())
        ).awaitTermination()
    assert len(batches) == 3 and all(250 < len(batch) < 350 for batch in batches)
    assert sorted(row.id for batch in batches for row in batch) == list(range(900))
    arrival_times = [
        time for batch in batches for time in sorted(row.at for row in batch)
    ]
    assert arrival_times == sorted(arrival_times)
