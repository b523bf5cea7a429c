"""Lines billed below what the same payer is usually charged for the same service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ["order_series", "order_no"]
GROUP = ["payer_id", "service_type", "service_code", "quarter"]


def payer_lines(charges: DataFrame, orders: DataFrame) -> DataFrame:
    """Dated lines with quantity and price, with their order's payer and calendar quarter."""
    complete = charges.filter("quantity is not null and price is not null and executed_at is not null")
    payers = orders.filter("payer_id is not null").select(*ORDER, "payer_id")
    quarter = F.date_trunc("quarter", "executed_at").cast("date")
    return complete.join(payers, ORDER).withColumn("quarter", quarter)


def tariffs(lines: DataFrame, min_lines: int) -> DataFrame:
    """The price that more than half of a group's lines carry, for groups of ``min_lines`` and more.

    Lines are counted by price first, so that a service on a tenth of all lines is a few rows afterwards.
    """
    prices = lines.groupBy(*GROUP, "price").agg(F.count("*").alias("n"))
    usual = F.max_by("price", "n")
    groups = prices.groupBy(*GROUP).agg(usual.alias("tariff"), F.max("n").alias("most"), F.sum("n").alias("n"))
    return groups.filter((F.col("most") * 2 > F.col("n")) & (F.col("n") >= min_lines)).select(*GROUP, "tariff")


def underpriced_charges(charges: DataFrame, orders: DataFrame, min_lines: int = 10) -> DataFrame:
    """Each line priced below its payer's tariff for the service in that quarter, with the shortfall.

    A reversed line has a negative shortfall and cancels the line that it reverses.
    """
    lines = payer_lines(charges, orders)
    below = lines.join(tariffs(lines, min_lines), GROUP).filter(F.col("price") < F.col("tariff"))
    return below.select(
        "admission_id", "patient_id", *ORDER, "service_type", "service_code", "executed_at", "payer_id", "quantity", "price", "tariff",
        (F.col("quantity") * (F.col("tariff") - F.col("price"))).cast("decimal(38,7)").alias("shortfall"),
    )
