"""Build SCD Type 2 validity periods from record versions and run as-of joins against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, struct, unix_date

from spokehouse.operators import running
from spokehouse.operators.joins import lookup, union_all

# Sentinel epoch day used for the start of each key's first period and for null dates.
_MIN_DAY = -(2**31)


def build_validity_periods(
    versions: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse consecutive versions with identical ``tracked_cols`` values into one row per validity period.

    Expects one row per ``key`` and ``time_col``. A period runs from ``valid_from``, the time of its first version, to
    ``valid_to`` (exclusive), which is null for the last period. Reverting to earlier values starts a new period. A key
    may have any number of versions.
    """
    state = struct(*tracked_cols)
    return (
        running.sort_into_blocks(
            versions.select(key, time_col, *tracked_cols), [time_col], group_by=[key]
        )
        .with_preceding(
            previous=running.running_max(struct(time_col, state.alias("state")))
        )
        .where(~state.eqNullSafe(col("previous.state")))
        .with_following(valid_to=running.running_min(time_col))
        .rows.select(key, col(time_col).alias("valid_from"), "valid_to", *tracked_cols)
    )


def lookup_as_of(
    df: DataFrame, date_col: str, versions: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join each row to the version of its ``key`` that was effective on the date in ``date_col``.

    ``versions`` has one row per key and ``valid_from`` date, so the join fan-out is bounded by the number of calendar
    days. Rows with a null date, or dated before their key's first version, get nulls. An inner join drops only rows
    whose key has no versions.
    """

    def to_epoch_day(col_name: str) -> Column:
        return coalesce(unix_date(col_name), lit(_MIN_DAY))

    starts = union_all([versions, versions.select(key).distinct()]).withColumn(
        "_first_day", to_epoch_day("valid_from")
    )
    periods = starts.withColumn(
        "_next_day",
        lead("_first_day").over(Window.partitionBy(key).orderBy("_first_day")),
    )
    outside_period = (to_epoch_day(date_col) < col("_first_day")) | (
        to_epoch_day(date_col) >= col("_next_day")
    )
    joined = lookup(df, periods.drop("valid_from"), key, how)
    return joined.where(~coalesce(outside_period, lit(False))).drop(
        "_first_day", "_next_day"
    )
