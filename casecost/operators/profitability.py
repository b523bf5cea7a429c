"""Profitability rules of the case profitability report.

Each rule takes the report frame and the :class:`ProfitRules` and adds or
replaces one column. They are applied in the order of :data:`RULES`; all are
native column expressions. Money stays exact (decimals); hours and ratios are
doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecost.functions.expressions import duration_hours, normalize_name, round_hours
from casecost.params import PROFIT_MONEY, ProfitRules


def _dec(value: Decimal) -> Column:
    """An exact decimal literal (never built from a float)."""
    t = value.as_tuple()
    scale = max(-t.exponent, 0)
    precision = max(len(t.digits), scale + 1)
    return F.lit(str(value)).cast(f"decimal({precision},{scale})")


def hours(df: DataFrame, rules: ProfitRules) -> DataFrame:
    """Operating-room hours of the case, from first start to last end."""
    return df.withColumn("hours", duration_hours("started_at", "ended_at"))


def rounded_hours(df: DataFrame, rules: ProfitRules) -> DataFrame:
    return df.withColumn("rounded_hours", round_hours("hours"))


def default_materials(df: DataFrame, rules: ProfitRules) -> DataFrame:
    """Materials become the default amount when they are exactly 0."""
    m = F.col("materials")
    return df.withColumn("materials", F.when(m == 0, _dec(rules.default_materials)).otherwise(m))


def hygiene_fee(df: DataFrame, rules: ProfitRules) -> DataFrame:
    """Catering and cleaning fee: the long fee from one rounded hour on, else
    the short one (also when hours are unknown)."""
    h = F.col("rounded_hours")
    return df.withColumn(
        "hygiene_fee",
        F.when(h >= F.lit(rules.hygiene_threshold_hours), _dec(rules.hygiene_fee_long))
        .otherwise(_dec(rules.hygiene_fee_short)),
    )


def revenue_tax(df: DataFrame, rules: ProfitRules) -> DataFrame:
    """Tax on overnight, hospital and surgery revenue."""
    base = F.col("overnight") + F.col("hospital") + F.col("surgery")
    return df.withColumn("tax", base * _dec(rules.revenue_tax_rate))


def net_revenue(df: DataFrame, rules: ProfitRules) -> DataFrame:
    """Overnight, hospital and surgery plus the plan and tax-labelled buckets.

    Nothing is deducted and anesthesia is not part of it.
    """
    total = (
        F.col("overnight") + F.col("hospital") + F.col("surgery") + F.col("plan_amount")
        + F.col("anesthesia_12") + F.col("tax_1433") + F.col("tax_1650")
    )
    return df.withColumn("net_revenue", total)


def total_costs(df: DataFrame, rules: ProfitRules) -> DataFrame:
    return df.withColumn("total_costs", F.col("materials") + F.col("hygiene_fee") + F.col("tax"))


def anesthesia_levy(df: DataFrame, rules: ProfitRules) -> DataFrame:
    """Anesthesia times the levy rate for the listed physicians, else 0.

    The physician name is compared after trimming and upper-casing. The levy
    is shown but enters neither costs nor gain.
    """
    names = [n for n in rules.levy_names]
    listed = normalize_name("physician").isin(names) if names else F.lit(False)
    levy = F.col("anesthesia") * _dec(rules.anesthesia_levy_rate)
    return df.withColumn("anesthesia_levy", F.when(listed, levy).otherwise(F.lit(0)))


def total_gain(df: DataFrame, rules: ProfitRules) -> DataFrame:
    return df.withColumn("total_gain", F.col("net_revenue") - F.col("total_costs"))


def revenue_per_hour(df: DataFrame, rules: ProfitRules) -> DataFrame:
    """Net revenue per rounded hour; 0 when hours are unknown or not positive."""
    h = F.col("rounded_hours")
    return df.withColumn(
        "revenue_per_hour",
        F.when(h > 0, F.col("net_revenue").cast("double") / h).otherwise(F.lit(0.0)),
    )


RULES = (
    hours, rounded_hours, default_materials, hygiene_fee, revenue_tax, net_revenue,
    total_costs, anesthesia_levy, total_gain, revenue_per_hour,
)

MONEY_COLUMNS = (
    "overnight", "hospital", "surgery", "plan_amount", "tax", "anesthesia_12", "tax_1433",
    "tax_1650", "materials", "hygiene_fee", "anesthesia", "anesthesia_levy", "total_costs",
    "net_revenue", "total_gain",
)


def apply_profit_rules(df: DataFrame, rules: ProfitRules) -> DataFrame:
    """Apply every rule in order, then publish money as ``decimal(38,11)``."""
    for rule in RULES:
        df = rule(df, rules)
    return df.withColumns({c: F.col(c).cast(PROFIT_MONEY) for c in MONEY_COLUMNS})
