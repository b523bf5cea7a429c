"""Data-quality operators: validation on load, quarantine, repeats and orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecost.functions.expressions import line_amount
from casecost.params import ALL_TIME, MONEY_SUM
from casecost.schemas import KEYED_TABLES, KEYS, TABLES

SERVICE_KEY = ["service_type", "service_code"]
ORDER_KEY = ["order_series", "order_no"]
LINE_KEY = ["admission_id", "order_no", "order_series"]


def validate_table(name: str, df: DataFrame) -> DataFrame:
    """One row of load checks for one table.

    Rows are first reduced to distinct rows with their copy counts (one
    aggregate with map-side combine); every figure then comes from that.
    conflicting_key_rows counts rows whose complete key is carried by more
    than one distinct row; it is computed for key-identified tables only.
    """
    keys, keyed = list(KEYS[name]), name in KEYED_TABLES
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    distinct = df.groupBy(*df.columns).agg(F.count("*").alias("_rows"))
    if keyed:
        per_key = distinct.groupBy(*keys).agg(F.count("*").alias("_variants"), F.sum("_rows").alias("_rows"))
    else:
        per_key = distinct.select(*keys, F.lit(1).alias("_variants"), "_rows")
    conflicting = (
        F.sum(F.when(complete & (F.col("_variants") > 1), F.col("_rows")).otherwise(0))
        if keyed else F.lit(0)
    )
    totals = per_key.agg(
        F.sum("_rows").alias("row_count"),
        (F.sum("_rows") - F.sum("_variants")).alias("repeated_rows"),
        F.sum(F.when(~complete, F.col("_rows")).otherwise(0)).alias("null_key_rows"),
        conflicting.alias("conflicting_key_rows"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.col("null_key_rows"), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.col("conflicting_key_rows"), F.lit(0)).cast("bigint").alias("conflicting_key_rows"),
    )


def source_validation(tables) -> DataFrame:
    """Load checks for all eleven tables, one row per table."""
    return reduce(DataFrame.unionByName, [validate_table(n, tables.table(n)) for n in TABLES])


def charges_quarantine(charges: DataFrame, services: DataFrame, orders: DataFrame) -> DataFrame:
    """Every charge line with the first reason it cannot be billed, or null."""
    svc = services.select(*SERVICE_KEY, F.lit(True).alias("_svc")).distinct()
    ords = orders.select(*ORDER_KEY, F.lit(True).alias("_ord")).distinct()
    checked = charges.join(svc, SERVICE_KEY, "left").join(ords, ORDER_KEY, "left")
    reason = (
        F.when(F.col("admission_id").isNull(), F.lit("null_admission"))
        .when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("executed_at").isNull(), F.lit("null_executed_at"))
        .when(F.col("_svc").isNull(), F.lit("unknown_service"))
        .when(F.col("_ord").isNull(), F.lit("unknown_order"))
    )
    return checked.withColumn("reason", reason).select(*charges.columns, "reason")


def duplicate_charge_lines(charges: DataFrame) -> DataFrame:
    """Distinct charge lines that occur more than once, with their copy count.

    All ten columns are compared, null equal to null.
    """
    return charges.groupBy(*charges.columns).agg(F.count("*").alias("copies")).filter(F.col("copies") >= 2)


def uncatalogued_charges(charges: DataFrame, services: DataFrame) -> DataFrame:
    """Billed (type, code) pairs missing from the catalogue, with counts and dates."""
    missing = charges.join(services.select(*SERVICE_KEY), SERVICE_KEY, "left_anti")
    return missing.groupBy(*SERVICE_KEY).agg(
        F.count("*").alias("lines"),
        F.sum(line_amount()).cast(MONEY_SUM).alias("amount"),
        F.min("executed_at").alias("first_executed_at"),
        F.max("executed_at").alias("last_executed_at"),
    )


def orphan_charges(charges: DataFrame, surgeries: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Charges of the period that reach no surgical case of the same period."""
    grain = list(scope.grain)
    lines = scope.restrict(charges, "executed_at")
    cases = scope.restrict(surgeries, "started_at").select(*grain, *LINE_KEY).distinct()
    orphans = lines.join(cases, grain + LINE_KEY, "left_anti")
    return orphans.groupBy(*grain, "admission_id", "order_series", "order_no").agg(
        F.count("*").alias("lines"), F.sum(line_amount()).cast(MONEY_SUM).alias("amount")
    )
