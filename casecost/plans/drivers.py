"""What drives costs and gain, procedure by procedure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecost.params import ALL_TIME, PROFIT_MONEY, Period, ProfitRules
from casecost.plans.reports import case_profitability_frame
from casecost.sources.tables import SourceTables


def case_cost_drivers(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Per procedure: cases, loss-making ones, costs and gain, and which share of the costs materials, hygiene fee and tax are.

    Returns and reversals can make a share negative or larger than 1. Shares are null where costs are 0.
    """
    total = F.sum("total_costs")
    shares = {"materials_share": "materials", "hygiene_share": "hygiene_fee", "tax_share": "tax"}
    parts = [F.when(total != 0, F.sum(c).cast("double") / total.cast("double")).alias(name) for name, c in shares.items()]
    return case_profitability_frame(t, scope, rules).groupBy(*scope.grain, "procedure").agg(
        F.count("*").alias("cases"), F.count_if(F.col("total_gain") < 0).alias("loss_cases"),
        total.cast(PROFIT_MONEY).alias("total_costs"), F.sum("total_gain").cast(PROFIT_MONEY).alias("total_gain"), *parts,
    )


def _procedure_sums(t: SourceTables, period: Period, rules: ProfitRules, number: int) -> DataFrame:
    sums = {"gain": F.col("total_gain"), "revenue": F.col("net_revenue"), "materials": F.col("materials"), "other": F.col("hygiene_fee") + F.col("tax")}
    of_period = [F.sum(c).cast("decimal(27,11)").alias(f"{name}{number}") for name, c in sums.items()]
    return case_profitability_frame(t, period, rules).groupBy("procedure").agg(F.count("*").alias(f"n{number}"), *of_period)


def gain_change_drivers(t: SourceTables, base: Period, later: Period, rules: ProfitRules = ProfitRules()) -> DataFrame:
    """How total gain changed between two periods, split into effects that add up.

    More or fewer cases count at the base period's gain per case; revenue, materials and
    other costs by how much a case of the later period differs. A procedure that is new has
    only a volume effect. Amounts are rounded once, at the end.
    """
    both = _procedure_sums(t, base, rules, 0).join(_procedure_sums(t, later, rules, 1).withColumnRenamed("procedure", "p"), F.expr("procedure <=> p"), "full")
    both = both.withColumn("procedure", F.coalesce("procedure", "p")).drop("p").na.fill(0, ["n0", "n1"])
    known = {f"{c}{i}": F.coalesce(f"{c}{i}", F.lit(0)).cast("decimal(27,11)") for c in ("gain", "revenue", "materials", "other") for i in (0, 1)}
    both = both.withColumns(known | {c: F.col(c).cast("decimal(10,0)") for c in ("n0", "n1")})

    def at_base(name: str) -> Column:
        """What the later period's cases would come to at the base period's average."""
        return F.col(f"{name}0") * F.col("n1") / F.col("n0")

    gain, new = F.col("gain1") - F.col("gain0"), F.col("n0") == 0
    effects = {
        "volume_effect": F.when(new, F.col("gain1")).otherwise(F.col("gain0") * (F.col("n1") - F.col("n0")) / F.col("n0")),
        "revenue_effect": F.when(~new, F.col("revenue1") - at_base("revenue")),
        "materials_effect": F.when(~new, at_base("materials") - F.col("materials1")),
        "other_costs_effect": F.when(~new, at_base("other") - F.col("other1")),
    }
    rounded = [F.coalesce(F.round(c, 2), F.lit(0)).cast("decimal(38,2)").alias(name) for name, c in ({"gain_change": gain} | effects).items()]
    return both.select("procedure", F.col("n0").cast("long").alias("base_cases"), F.col("n1").cast("long").alias("cases"), *rounded)
