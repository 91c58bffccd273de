"""Cost reports at list prices. Amounts stay decimal until they are rounded, and currencies are never converted."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flawmill.functions.time import ReportWindow, utc_midnight
from flawmill.operators.relational import (
    BROADCAST_ROWS,
    LookupTable,
    running_and_total_sums,
)

PRICE_KEY = ["cloud", "sku_name", "usage_unit"]
DAY_KEY = ["workspace_id", "usage_date"]
MONEY_PLACES = 4


class Workspace(NamedTuple):
    workspace_id: str
    name: str
    url: str


def with_usage_cost(
    usage: DataFrame, prices: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Join each usage record to the price in effect at its end time and compute its ``cost``.

    Overlapping price periods duplicate a record. Unpriced records are kept, with a null ``unit_list_price`` and
    zero cost.
    """
    price_list = prices.select(
        *PRICE_KEY,
        "price_start_time",
        "price_end_time",
        F.coalesce("pricing.effective_list.default", "pricing.default").alias(
            "unit_list_price"
        ),
        "currency_code",
    )
    usage_end = F.col("usage_end_time")
    in_effect = (F.col("price_start_time") <= usage_end) & F.coalesce(
        usage_end < F.col("price_end_time"), F.lit(True)
    )
    return (
        LookupTable(price_list, PRICE_KEY, broadcast_rows)
        .attach(usage, in_effect)
        .drop("price_end_time")
        .fillna({"currency_code": "USD"})
        .withColumn(
            "cost", F.col("usage_quantity") * F.coalesce("unit_list_price", F.lit(0))
        )
    )


def compute_daily_cost(priced_usage: DataFrame) -> DataFrame:
    """Sum cost and quantity per workspace and day, excluding account-level usage. Supports batch and streaming input."""
    return (
        priced_usage.where(F.col("workspace_id").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("usage_rows"),
            F.round(F.sum("cost"), MONEY_PLACES).alias("daily_cost_usd"),
            F.round(F.sum("usage_quantity"), MONEY_PLACES).alias(
                "daily_usage_quantity"
            ),
            F.max("currency_code").alias("currency_code"),
        )
    )


def build_cost_report(
    usage: DataFrame,
    prices: DataFrame,
    window: ReportWindow,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Report daily, running and total cost for every workspace, or for one ``workspace`` with its name and URL.

    The running and total costs sum the rounded daily costs, so they reconcile with the displayed values.
    """
    usage = usage.where(window.covers_date("usage_date"))
    workspace_columns = []
    if workspace is not None:
        usage = usage.where(F.col("workspace_id") == workspace.workspace_id)
        workspace_columns = [
            F.lit(workspace.name).alias("workspace_name"),
            F.lit(workspace.url).alias("workspace_url"),
        ]
    running_cost, total_cost = running_and_total_sums(
        F.col("daily_cost_usd"), ["workspace_id"], "usage_date"
    )
    report = compute_daily_cost(with_usage_cost(usage, prices)).select(
        "workspace_id",
        *workspace_columns,
        F.col("usage_date").alias("usage_date_utc"),
        F.col("usage_date").alias("usage_date_kst"),
        *window.both_zones(utc_midnight("usage_date"), "usage_time"),
        F.col("daily_cost_usd").cast("double"),
        running_cost.cast("double").alias("running_cost_usd"),
        total_cost.cast("double").alias("total_cost_usd_30d"),
        F.col("daily_usage_quantity").cast("double"),
        "currency_code",
    )
    return report.orderBy("usage_date_utc", "workspace_id")


def compute_cost_by_product(
    usage: DataFrame, prices: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute the cost and the number of unpriced records per workspace, product and currency."""
    return (
        with_usage_cost(usage.where(window.covers_date("usage_date")), prices)
        .withColumnRenamed("billing_origin_product", "product")
        .fillna("N/A", ["workspace_id", "product"])
        .groupBy("workspace_id", "product", "currency_code")
        .agg(
            F.count("*").alias("usage_rows"),
            F.count_if(F.col("unit_list_price").isNull()).alias("unpriced_rows"),
            F.coalesce(
                F.round(F.sum("cost"), MONEY_PLACES).cast("double"), F.lit(0.0)
            ).alias("cost"),
        )
    )
