"""Charge-line operators: labels, surgery flag, bucket totals, insured services.

Plan shape, chosen for large charge tables:

* The service catalogue is small and fixed, so the label lookup is a
  broadcast join and charge lines never move for it; the hot material code
  that sits on a tenth of all lines causes no skew.
* The surgery flag needs "does this order have a surgery with this code".
  When surgeries are small (checked on their stored size) their distinct
  (order, code) keys are broadcast. Otherwise surgeries are reduced to one
  row per order holding the set of its procedure codes (bounded by the
  catalogue, not by the data); charge lines are then shuffled once, on the
  order key, and both the flag join and the per-order bucket sums run on
  that one partitioning.
* Insured services are pre-aggregated per order and stay before the order
  lookup, so only one row per order crosses the network for that join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecost.functions.expressions import line_amount
from casecost.operators.relational import filter_compare, filter_not_in
from casecost.params import (
    EXTRA_BUCKETS,
    FIXED_BUCKETS,
    INSURED_EXCLUDED_LABELS,
    INSURED_SERVICE_TYPE,
    MONEY_SUM,
    SELF_PAY_NAME,
    ALL_TIME,
)

SERVICE_KEY = ["service_type", "service_code"]
ORDER_KEY = ["order_no", "order_series"]


def labels_of(services: DataFrame) -> DataFrame:
    """The catalogue reduced to its join key and label."""
    return services.select(*SERVICE_KEY, "label")


def classify_charges(charges: DataFrame, services: DataFrame) -> DataFrame:
    """Every charge line with its catalogue label; uncatalogued lines get null.

    Row count is unchanged (the catalogue key is unique).
    """
    return charges.join(labels_of(services), SERVICE_KEY, "left").select(*charges.columns, "label")


def surgical_keys(surgeries: DataFrame) -> DataFrame:
    """Distinct (order_no, order_series, service_code) of surgeries with a complete
    order key, over all history."""
    return (
        surgeries.filter(F.col("order_no").isNotNull() & F.col("order_series").isNotNull())
        .select("order_no", "order_series", "service_code")
        .distinct()
    )


def surgical_codes_by_order(surgeries: DataFrame) -> DataFrame:
    """One row per complete order key with the set of its surgery codes.

    The set holds distinct procedure codes, so its size is bounded by the
    service catalogue however many surgery rows an order has.
    """
    return (
        surgeries.filter(F.col("order_no").isNotNull() & F.col("order_series").isNotNull())
        .groupBy(*ORDER_KEY)
        .agg(F.collect_set("service_code").alias("_surgical_codes"))
    )


def with_surgery_flag(lines: DataFrame, surgeries: DataFrame) -> DataFrame:
    """Adds ``_is_surgery`` to charge lines.

    Lines meet one row per order that holds its code set: both sides are
    shuffled on the order key only, and a later per-order aggregate reuses that
    partitioning instead of shuffling again.
    """
    code_type = surgeries.schema["service_code"].dataType
    if getattr(code_type, "collation", "UTF8_BINARY") != "UTF8_BINARY":
        # Code sets cannot hold collated text, so collated codes join on keys.
        keys = surgical_keys(surgeries).withColumn("_is_surgery", F.lit(True))
        flagged = lines.join(keys, ["order_no", "order_series", "service_code"], "left")
        return flagged.withColumn("_is_surgery", F.coalesce(F.col("_is_surgery"), F.lit(False)))
    flagged = lines.join(surgical_codes_by_order(surgeries), ORDER_KEY, "left")
    is_surgery = F.coalesce(F.array_contains("_surgical_codes", F.col("service_code")), F.lit(False))
    return flagged.withColumn("_is_surgery", is_surgery).drop("_surgical_codes")


def flag_surgical_charges(charges: DataFrame, surgeries: DataFrame) -> DataFrame:
    """Every charge line with ``is_surgery`` = 1 when a surgery of any date shares
    its order_no, order_series and service_code, else 0. Service type,
    admission and patient are ignored; null keys never match."""
    flagged = with_surgery_flag(charges, surgeries)
    return flagged.select(*charges.columns, F.col("_is_surgery").cast("int").alias("is_surgery"))


def charge_totals(charges: DataFrame, services: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Billed amount per admission, order, service code and label in a period.

    Lines with a null factor are skipped; the amount is null when no line of
    the group has both factors.
    """
    lines = scope.restrict(charges, "executed_at")
    grain = list(scope.grain)
    keys = grain + ["admission_id", "order_no", "order_series", "service_code", "label"]
    return (
        lines.join(labels_of(services), SERVICE_KEY, "left")
        .groupBy(*keys)
        .agg(F.sum(line_amount()).cast(MONEY_SUM).alias("amount"))
    )


def bucketed_lines(charges: DataFrame, services: DataFrame, surgeries: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Charge lines of the period with their label, amount and surgery flag.

    Lines are shuffled once, on the order key, and callers aggregate per order
    on that same partitioning.
    """
    lines = scope.restrict(charges, "executed_at").join(labels_of(services), SERVICE_KEY, "left")
    return with_surgery_flag(lines.withColumn("_amount", line_amount()), surgeries)


def _bucket_sums(buckets: Mapping[str, str]) -> list[Column]:
    sums = [
        F.sum(F.when(F.col("label") == F.lit(label), F.col("_amount"))).alias(name)
        for name, label in buckets.items()
    ]
    return sums + [F.sum(F.when(F.col("_is_surgery"), F.col("_amount"))).alias("surgery")]


def _buckets(charges, services, surgeries, scope, buckets: Mapping[str, str], order: list[str]) -> DataFrame:
    return _bucket_totals(bucketed_lines(charges, services, surgeries, scope), scope.grain, buckets, order)


def _bucket_totals(lines: DataFrame, grain: Iterable[str], buckets: Mapping[str, str], order: list[str]) -> DataFrame:
    keys = [*grain, "admission_id", "order_no", "order_series"]
    agg = lines.groupBy(*keys).agg(*_bucket_sums(buckets))
    return agg.select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in order]
    )


def billing_buckets(charges: DataFrame, services: DataFrame, surgeries: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Overnight, hospital, anesthesia and surgery amounts per admission and order.

    Labels are compared exactly. A line labelled with a fixed bucket whose
    code is also a surgery of its order counts in both buckets; lines in no
    bucket are ignored; an empty bucket is 0.
    """
    return _buckets(charges, services, surgeries, scope, FIXED_BUCKETS,
                    ["overnight", "hospital", "anesthesia", "surgery"])


def extended_buckets(charges: DataFrame, services: DataFrame, surgeries: DataFrame, scope=ALL_TIME) -> DataFrame:
    """The four buckets plus the plan and the three tax-labelled buckets."""
    return extended_totals(bucketed_lines(charges, services, surgeries, scope), scope.grain)


def extended_totals(lines: DataFrame, grain: Iterable[str] = ()) -> DataFrame:
    """The extended buckets of lines that :func:`bucketed_lines` gave, also by the columns of ``grain``."""
    return _bucket_totals(lines, grain, {**FIXED_BUCKETS, **EXTRA_BUCKETS},
                          ["overnight", "hospital", "anesthesia", "surgery", *EXTRA_BUCKETS])


def case_bucket_lines(lines: DataFrame) -> DataFrame:
    """One row per (line, bucket) for bucketed lines with both factors present.

    A line in a fixed bucket that is also a surgery yields two rows.
    """
    tags = [F.when(F.col("label") == F.lit(label), F.lit(name)) for name, label in FIXED_BUCKETS.items()]
    tags.append(F.when(F.col("_is_surgery"), F.lit("surgery")))
    return (
        lines.filter(F.col("_amount").isNotNull())
        .withColumn("bucket", F.explode(F.filter(F.array(*tags), lambda x: x.isNotNull())))
        .withColumnRenamed("_amount", "amount")
    )


def double_bucketed_lines(charges: DataFrame, services: DataFrame, surgeries: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Lines of the period in a fixed bucket that are also surgery lines, so the
    reports count them twice."""
    lines = bucketed_lines(charges, services, surgeries, scope)
    return lines.filter(F.col("_is_surgery") & F.col("label").isin(list(FIXED_BUCKETS.values()))).select(
        "admission_id", "order_series", "order_no", "service_type", "service_code", "label",
        F.col("_amount").alias("amount"),
    )


def unbucketed_services(services: DataFrame) -> DataFrame:
    """Catalogue rows whose label is present and none of the three fixed buckets."""
    return filter_not_in(services, "label", INSURED_EXCLUDED_LABELS).select("service_type", "service_code", "label")


def attach_order_payer(charges: DataFrame, services: DataFrame, orders: DataFrame, payers: DataFrame) -> DataFrame:
    """Charge lines that have a catalogue label, an order and that order's payer.

    Inner joins: a line missing any of the three, or with a null key, drops.
    """
    return (
        charges.join(labels_of(services), SERVICE_KEY, "inner")
        .join(orders.select(*ORDER_KEY, "payer_id"), ORDER_KEY, "inner")
        .join(payers.select("payer_id", F.col("name").alias("payer_name")), "payer_id", "inner")
        .select(
            "admission_id", "patient_id", "order_series", "order_no", "service_type",
            "service_code", "quantity", "price", "label", "payer_id", "payer_name",
        )
    )


def _insured_labels(services: DataFrame) -> DataFrame:
    typed = filter_compare(labels_of(services), equal={"service_type": INSURED_SERVICE_TYPE})
    return filter_not_in(typed, "label", INSURED_EXCLUDED_LABELS)


def _insured_payers(payers: DataFrame) -> DataFrame:
    paying = filter_compare(payers, not_equal={"name": SELF_PAY_NAME})
    return paying.select("payer_id", F.col("name").alias("payer_name"))


def insured_service_lines(charges: DataFrame, services: DataFrame, orders: DataFrame, payers: DataFrame) -> DataFrame:
    """Type-S lines outside the three fixed buckets on orders of a paying plan.

    The payer tested is the order's. A null label or payer name never
    qualifies; ``'PARTICULAR '`` and ``'Particular'`` do, since text compares
    exactly.
    """
    return (
        charges.filter(F.col("service_type") == F.lit(INSURED_SERVICE_TYPE))
        .join(_insured_labels(services), SERVICE_KEY, "inner")
        .join(orders.select(*ORDER_KEY, "payer_id"), ORDER_KEY, "inner")
        .join(_insured_payers(payers), "payer_id", "inner")
        .select(
            "admission_id", "patient_id", "order_series", "order_no", "service_code", "label",
            "payer_name", line_amount().alias("amount"),
        )
    )


def insured_services(charges: DataFrame, services: DataFrame, orders: DataFrame, payers: DataFrame) -> DataFrame:
    """All-time insured-service amount per stay (patient_id, admission_id).

    Lines are summed per order and stay before meeting the order table, so
    the order join moves one row per order instead of every line.
    """
    per_order = (
        charges.filter(F.col("service_type") == F.lit(INSURED_SERVICE_TYPE))
        .join(_insured_labels(services), SERVICE_KEY, "inner")
        .groupBy(*ORDER_KEY, "admission_id", "patient_id")
        .agg(F.sum(line_amount()).alias("_amount"))
    )
    return (
        per_order.join(orders.select(*ORDER_KEY, "payer_id"), ORDER_KEY, "inner")
        .join(_insured_payers(payers).select("payer_id"), "payer_id", "inner")
        .groupBy("patient_id", "admission_id")
        .agg(F.sum("_amount").cast(MONEY_SUM).alias("insured_services"))
    )
