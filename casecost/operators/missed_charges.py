"""Orders that lack a service nearly always billed with their procedure."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecost.functions.expressions import line_amount

ORDER = ["order_series", "order_no"]
PROCEDURE = ["procedure_type", "procedure_code"]
SERVICE = ["service_type", "service_code"]


def procedure_orders(surgeries: DataFrame) -> DataFrame:
    """The distinct complete orders of each procedure."""
    named = [F.col(a).alias(b) for a, b in zip(SERVICE, PROCEDURE, strict=True)]
    return surgeries.filter("order_series is not null and order_no is not null").select(*named, *ORDER).distinct()


def billed_services(charges: DataFrame) -> DataFrame:
    """Services that orders bill, with the ``amount``; fully reversed ones are not billed."""
    sums = charges.groupBy(*ORDER, *SERVICE).agg(F.sum("quantity").alias("quantity"), F.sum(line_amount()).alias("amount"))
    return sums.filter("quantity > 0").select(*ORDER, *SERVICE, F.coalesce("amount", F.lit(0)).alias("amount"))


def expected_services(orders: DataFrame, billed: DataFrame, min_share: Decimal, min_orders: int) -> DataFrame:
    """Services that at least ``min_share`` of a procedure's orders bill, for procedures with ``min_orders``.

    There are few for each procedure: at most what an order bills on average, over the share.
    """
    sizes = orders.groupBy(*PROCEDURE).agg(F.count("*").alias("procedure_orders")).filter(F.col("procedure_orders") >= min_orders)
    together = orders.join(billed, ORDER).groupBy(*PROCEDURE, *SERVICE).agg(F.count("*").alias("billing_orders"), F.sum("amount").alias("amount"))
    share = F.lit(str(min_share)).cast(f"decimal(18,{max(0, -min_share.as_tuple().exponent)})")
    return together.join(sizes, PROCEDURE).filter(F.col("billing_orders") >= F.col("procedure_orders") * share)


def missed_charges(surgeries: DataFrame, charges: DataFrame, min_share: Decimal = Decimal("0.8"), min_orders: int = 10) -> DataFrame:
    """One row for each order and expected service that it doesn't bill.

    ``usual_amount`` is the average over the procedure's orders that bill the service.
    """
    orders, billed = procedure_orders(surgeries), billed_services(charges)
    expected = expected_services(orders, billed, min_share, min_orders)
    return (
        orders.join(expected, PROCEDURE)
        .join(billed.select(*ORDER, *SERVICE), [*ORDER, *SERVICE], "left_anti")
        .select(*PROCEDURE, *ORDER, *SERVICE, "procedure_orders", "billing_orders", (F.col("amount").cast("double") / F.col("billing_orders")).alias("usual_amount"))
    )
