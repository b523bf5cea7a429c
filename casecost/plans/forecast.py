"""Revenue of planned surgeries, forecast from past cases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecost.operators import billing
from casecost.operators.profitability import net_revenue
from casecost.params import ALL_TIME, PROFIT_MONEY, Period, ProfitRules
from casecost.plans.reports import BUCKETS, CASE_KEY, EXTRA, attach_order_totals, case_header, zeros
from casecost.sources.tables import SourceTables
from casecost.sources.workspace import computed_once


def case_revenue(t: SourceTables, scope) -> DataFrame:
    """Cases with their net revenue, from surgeries and charges of the period alone."""
    surgeries = scope.restrict(t.surgeries, "started_at")
    buckets = billing.extended_buckets(t.charges, t.lookup("services"), surgeries, scope)
    cases = attach_order_totals(case_header(t, scope, patient=False), buckets).withColumns(zeros(BUCKETS + EXTRA))
    return net_revenue(cases, ProfitRules())


def case_revenue_forecast(t: SourceTables, cutoff: date, weight: int = 5) -> DataFrame:
    """Every case from ``cutoff`` on with the revenue forecast for it and what it billed in the end.

    The forecast is the median revenue of the procedure's cases before the cutoff, drawn towards
    the median of all cases as if by ``weight`` more of them, so a procedure seen only a few times
    stays near what cases bring in general. Medians suit revenue, which a few cases exceed by far.
    What was billed from the cutoff on has no influence; without past cases the forecast is 0.
    """
    before = Period(None, cutoff - timedelta(days=1), whole_end_day=True)
    past = computed_once(case_revenue(t, before).select("procedure", F.col("net_revenue").cast("double").alias("revenue")))
    median = F.percentile_approx("revenue", 0.5, 10_000)
    overall = F.lit(past.agg(median).first()[0] or 0.0)
    drawn = (F.count("*") * median + weight * overall) / (F.count("*") + weight)
    planned = case_revenue(t, ALL_TIME).filter(F.col("started_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    return planned.join(past.groupBy("procedure").agg(drawn.alias("usual")), "procedure", "left").select(
        *CASE_KEY, "started_at", F.coalesce("usual", overall).alias("forecast_revenue"), F.col("net_revenue").cast(PROFIT_MONEY).alias("actual_revenue")
    )
