"""Row counts and control totals for stored tables, used to compare runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from spokehouse.entities import ENTITIES, INGESTED_AT
from spokehouse.lakehouse import Lakehouse, Namespace
from spokehouse.operators.joins import union_all

# Maps each gold table to the column summed for its control total, if any.
GOLD_MEASURES = {
    "dim_customers": None,
    "dim_staffs": None,
    "dim_stores": None,
    "dim_products": "list_price",
    "fact_inventory": "quantity",
    "fact_sales": "net_amount",
    "kpi_daily_revenue": "daily_revenue",
    "kpi_top_products": "total_sales",
    "customer_ltv": "ltv",
}


def compute_gold_totals(gold: Namespace) -> DataFrame:
    """Return each gold table's ``row_count`` and ``measure_total``."""
    return union_all(
        gold.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum(measure) if measure else lit(None))
            .cast("double")
            .alias("measure_total"),
        )
        for name, measure in GOLD_MEASURES.items()
    )


def compute_control_totals(house: Lakehouse) -> DataFrame:
    """Return control totals for each silver and gold table, labelled by ``layer``.

    Silver tables report ``row_count`` and ``last_ingested_at``. For gold tables, see :func:`compute_gold_totals`.
    """
    silver_totals = (
        house.silver.read(name).agg(
            lit("silver").alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.max(INGESTED_AT).alias("last_ingested_at"),
        )
        for name in ENTITIES
    )
    return union_all(
        [
            *silver_totals,
            compute_gold_totals(house.gold).withColumn("layer", lit("gold")),
        ]
    )
