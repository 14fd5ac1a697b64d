"""Test cleaning rules and deduplication. All personal data is synthetic."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import rand

from spokehouse import entities
from spokehouse.cleaning import rules
from spokehouse.cleaning.clean import clean, select_latest_columns, clean_latest_records
from spokehouse.functions.names import ColumnCollisionError, lowercase_columns
from spokehouse.operators.latest import latest_by_key
from spokehouse.sources.dataset import Dataset
from tests.comparison import assert_same_rows
from tests.edge_data import NAN


def test_lowercases_column_names_and_rejects_collisions(frame):
    assert lowercase_columns(frame([(1, 2)], "ID int, `Unit.Price` int")).columns == [
        "id",
        "unit.price",
    ]
    with pytest.raises(ColumnCollisionError, match="id"):
        lowercase_columns(frame([(1, 2)], "ID int, id int"))


def test_email_domain_handles_null_and_malformed_addresses(frame):
    expected = [
        ("a@x.y", "x.y"),
        ("noat", None),
        (None, None),
        ("a@b@c", "b"),
        ("", None),
        ("a@", ""),
        ("@@x", ""),
    ]
    emails_df = frame([row[:1] for row in expected], "email string")
    assert_same_rows(rules.add_email_domain(emails_df), expected)


def test_full_name_skips_nulls_but_not_empty_strings(frame):
    names_df = frame(
        [("A", "B"), (None, "B"), (None, None), ("", "B")],
        "first_name string, last_name string",
    )
    assert_same_rows(rules.combine_names(names_df), [("A B",), ("B",), ("",), (" B",)])


def test_defaults_fill_null_and_nan(frame):
    prices_df = frame([(None,), (NAN,), (5.0,)], "list_price double")
    assert_same_rows(
        rules.fill_defaults(list_price=0.0, absent=1)(prices_df),
        [(0.0,), (0.0,), (5.0,)],
    )


def test_parses_order_date_strings(frame):
    expected = {
        " 2016-1-2 ": date(2016, 1, 2),
        "2016-01-02 10:00:00": date(2016, 1, 2),
        "2016-01-02Twhenever": date(2016, 1, 2),
        "2016": date(2016, 1, 1),
        "2016-7": date(2016, 7, 1),
        **dict.fromkeys(
            [
                "NULL",
                "",
                "01/02/2016",
                "2016-02-30",
                "2016-01-02x",
                "20160102",
                "+2016-01-02",
            ]
        ),
    }
    assert_same_rows(
        rules.read_order_date(frame(zip(expected), "created string")), expected.items()
    )


def test_order_date_uses_first_available_column_regardless_of_type(spark):
    orders_df = spark.sql(
        "SELECT date'2001-01-01' AS created, timestamp'2002-02-02 23:30:00' AS created_at"
    )
    assert rules.read_order_date(orders_df).first().order_date == date(2002, 2, 2)
    assert rules.read_order_date(
        orders_df.drop("created_at")
    ).first().order_date == date(2001, 1, 1)


@pytest.mark.parametrize("entity", entities.ENTITIES.values(), ids=entities.ENTITIES)
def test_source_without_known_columns_is_only_deduplicated(frame, entity):
    cleaned_df = clean_latest_records(
        frame([("x",), ("x",), (None,)], "Other string"), entity
    )
    assert cleaned_df.columns == ["other"]
    assert_same_rows(cleaned_df, [("x",), (None,)])


def test_deduplication_key_uses_available_columns(frame):
    items_df = frame(
        [(1, 1, 7, 2), (1, 2, 7, 3)],
        "order_id int, order_item_id int, product_id int, quantity int",
    )
    assert clean_latest_records(items_df, entities.ORDER_ITEMS).count() == 2
    assert_same_rows(
        clean_latest_records(items_df.drop("order_item_id"), entities.ORDER_ITEMS),
        [(1, 7, 3)],
    )


def test_keyless_rows_are_deduplicated_after_cleaning(frame):
    customers_df = frame(
        [("A B", None), ("A", "B")], "First_Name string, Last_Name string"
    )
    assert_same_rows(clean_latest_records(customers_df, entities.CUSTOMERS), [("A B",)])


def test_latest_by_key_keeps_entire_row_and_breaks_ties(frame):
    df = frame(
        [
            *[(1, 9.0, 1), (1, None, 3), (1, 5.0, 2)],
            *[(2, 1.0, 1), (2, NAN, 1), (2, None, 1)],
            *[(3, 9.0, None), (3, 1.0, 0)],
            *[(None, 1.0, 1), (None, 2.0, 1)],
        ],
        "key int, `odd.name` double, version int",
    )
    expected = [(1, None, 3), (2, NAN, 1), (3, 1.0, 0), (None, 2.0, 1)]
    assert_same_rows(latest_by_key(df, ["key"], ["version"]), expected)


def test_cleaning_is_invariant_to_row_order_and_duplicates(spark, edge_dir):
    raw_df = Dataset(spark, edge_dir).raw("customers")
    shuffled_df = raw_df.union(raw_df).repartition(5).sortWithinPartitions(rand(1))
    assert_same_rows(
        clean_latest_records(shuffled_df, entities.CUSTOMERS),
        clean_latest_records(raw_df, entities.CUSTOMERS),
    )


@pytest.mark.parametrize(
    "columns",
    [["order_id"], ["customer_id"], ["order_date", "order_status"], ["staff_id"]],
)
def test_column_pruning_preserves_latest_values(spark, edge_dir, columns):
    raw_df = Dataset(spark, edge_dir).raw("orders")
    pruned_df = select_latest_columns(raw_df, entities.ORDERS, columns)
    assert set(pruned_df.columns) == {"order_id", *columns}
    assert_same_rows(
        pruned_df,
        clean_latest_records(raw_df, entities.ORDERS).select(*pruned_df.columns),
    )


def test_process_timestamp_uses_given_time(frame):
    processed_at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    cleaned_df = clean(
        frame([(1,)], "brand_id int"), entities.BRANDS, processed_at=processed_at
    )
    assert cleaned_df.first().process_timestamp.astimezone(timezone.utc) == processed_at
