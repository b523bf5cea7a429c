"""The case reports, each one lazy DataFrame plan over the source tables.

Each fact table is reduced to its own grain before it meets the case header:
charge lines to one row per admission and order, stock movements to one row
per stay, insured services to one row per stay. Joining before aggregating
would multiply money, so the shape is part of the result, not only of the
speed.

``scope`` is a :class:`~casecost.params.Period` or, for month-by-month runs,
:class:`~casecost.params.Months`; under ``Months`` every report gains a
``month`` column and computes all months in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecost.functions.expressions import normalize_name, zero_if_null
from casecost.operators import billing, cases, margin, materials
from casecost.operators.profitability import apply_profit_rules
from casecost.operators.relational import sort_report
from casecost.params import ALL_TIME, MONEY_SUM, MarginAssumptions, ProfitRules
from casecost.sources.tables import SourceTables

CASE_KEY = ["admission_id", "patient_id", "order_series", "order_no"]
HEADER_COLUMNS = ["patient", "payer", "procedure", "physician", "started_at", "ended_at"]
BUCKETS = ["overnight", "hospital", "anesthesia", "surgery"]
EXTRA = ["plan_amount", "anesthesia_12", "tax_1433", "tax_1650"]


def case_header(t: SourceTables, scope=ALL_TIME, patient: bool = True) -> DataFrame:
    """One labelled, timed row per surgical case started in the period, with the patient's name if wanted."""
    return cases.case_header(
        t.surgeries, t.patients if patient else None, t.lookup("payers"), t.lookup("services"), t.lookup("providers"), scope
    )


def zeros(cols: list[str]) -> dict:
    """Missing totals of the given columns as 0."""
    return {c: zero_if_null(c).cast(MONEY_SUM) for c in cols}


def attach_order_totals(header: DataFrame, buckets: DataFrame, grain: tuple[str, ...] = ()) -> DataFrame:
    """Left join of per-order bucket totals onto the cases (admission, order
    number and series; a null part never matches, so such a case keeps its row
    with no totals)."""
    return header.join(buckets, [*grain, "admission_id", "order_no", "order_series"], "left")


def attach_stay_totals(header: DataFrame, totals: DataFrame, grain: tuple[str, ...] = ()) -> DataFrame:
    """Left join of a per-stay total (admission and patient) onto the cases; it
    repeats on every case of the stay."""
    return header.join(totals, [*grain, "admission_id", "patient_id"], "left")


def _with_buckets(t: SourceTables, scope, extended: bool, patient: bool = True) -> DataFrame:
    header = case_header(t, scope, patient)
    make = billing.extended_buckets if extended else billing.billing_buckets
    buckets = make(t.charges, t.lookup("services"), t.derived.get("surgical_keys", t.surgeries), scope)
    names = BUCKETS + (EXTRA if extended else [])
    return attach_order_totals(header, buckets, scope.grain).withColumns(zeros(names))


def _stay_totals(t: SourceTables, scope, with_insured: bool) -> list[tuple[DataFrame, tuple[str, ...]]]:
    mats = materials.net_materials(t.stock_moves, t.stock_requests, t.lookup("materials"), scope).withColumn(
        "admission_id", F.col("admission_id").cast("long")
    )
    out = [(mats, tuple(scope.grain))]
    if with_insured:
        ins = t.derived.get("insured_services")
        if ins is None:
            ins = billing.insured_services(t.charges, t.lookup("services"), t.service_orders, t.lookup("payers"))
        out.append((ins, ()))
    return out


def case_bucket_billing(t: SourceTables, scope=ALL_TIME, patient: bool = True) -> DataFrame:
    """Per case: header and the four billing buckets (zero when nothing billed)."""
    df = _with_buckets(t, scope, extended=False, patient=patient)
    shown = [c for c in HEADER_COLUMNS if patient or c != "patient"]
    return df.select(*scope.grain, *CASE_KEY, *shown, *BUCKETS)


def case_billing_frame(t: SourceTables, scope=ALL_TIME) -> DataFrame:
    """Case billing with the order key kept (unsorted)."""
    df = _with_buckets(t, scope, extended=False)
    for totals, grain in _stay_totals(t, scope, with_insured=True):
        df = attach_stay_totals(df, totals, grain)
    df = df.withColumns(zeros(["materials", "insured_services"]))
    return df.select(*scope.grain, *CASE_KEY, *HEADER_COLUMNS, *BUCKETS, "materials", "insured_services")


CASE_BILLING_COLUMNS = [
    "admission_id", "patient_id", *HEADER_COLUMNS, *BUCKETS, "materials", "insured_services",
]


def case_billing(t: SourceTables, scope=ALL_TIME) -> DataFrame:
    """Per case: header, four buckets, net stay materials and insured services.

    Stay totals (materials, insured services) repeat on every case of the
    stay, so summing those columns over cases overcounts. Sorted by
    admission, nulls first, ties broken by the case key.
    """
    return sort_report(case_billing_frame(t, scope)).select(*scope.grain, *CASE_BILLING_COLUMNS)


PROFITABILITY_COLUMNS = [
    "patient_id", "patient", "payer", "procedure", "physician", "overnight", "hospital", "surgery",
    "plan_amount", "tax", "anesthesia_12", "tax_1433", "tax_1650", "materials", "hygiene_fee",
    "anesthesia", "anesthesia_levy", "total_costs", "net_revenue", "total_gain", "started_at",
    "ended_at", "hours", "rounded_hours", "revenue_per_hour",
]


def case_profitability_frame(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Case profitability with the case key kept (unsorted)."""
    df = _with_buckets(t, scope, extended=True)
    for totals, grain in _stay_totals(t, scope, with_insured=False):
        df = attach_stay_totals(df, totals, grain)
    df = df.withColumns(zeros(["materials"]))
    return apply_profit_rules(df, rules)


def case_profitability(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Per case: eight buckets, default materials, tax, costs, net revenue, gain,
    operating-room hours and revenue per hour, in the published order.

    Sorted by admission (nulls first) before the admission column is dropped.
    """
    return sort_report(case_profitability_frame(t, scope, rules)).select(*scope.grain, *PROFITABILITY_COLUMNS)


def admission_margin(t: SourceTables, scope=ALL_TIME, assumptions: MarginAssumptions = MarginAssumptions(),
                     keep_admission: bool = False) -> DataFrame:
    """Line-level margin per admission of the period under fixed cost assumptions.

    One row per combination of the admission's orders, charge lines and fee
    rows; the fixed costs repeat on every row, so rows are not additive.
    """
    expanded = margin.expand_admissions(
        t.admissions, t.patients, t.service_orders, t.charges, t.lookup("services"), t.lookup("providers"), scope
    )
    out = margin.apply_margin_rules(expanded, assumptions)
    extra = ["admission_id"] if keep_admission else []
    return out.select(*scope.grain, *extra, *margin.MARGIN_COLUMNS)


def case_billing_lines(t: SourceTables, scope=ALL_TIME) -> DataFrame:
    """Each charge line behind a case's bucket amounts, one row per (line, bucket)."""
    grain = list(scope.grain)
    lines = billing.bucketed_lines(t.charges, t.lookup("services"), t.surgeries, scope)
    tagged = billing.case_bucket_lines(lines).drop("patient_id")
    keys = case_header(t, scope, patient=False).select(*grain, *CASE_KEY)
    return tagged.join(keys, grain + ["admission_id", "order_no", "order_series"], "inner").select(
        *grain, *CASE_KEY, "service_type", "service_code", "label", "executed_at", "bucket", "amount"
    )


def unbilled_cases(t: SourceTables, scope=ALL_TIME) -> DataFrame:
    """Cases whose four buckets are all exactly zero."""
    df = case_bucket_billing(t, scope, patient=False)
    zero = F.lit(0)
    cond = (F.col("overnight") == zero) & (F.col("hospital") == zero) & (F.col("anesthesia") == zero) & (F.col("surgery") == zero)
    return df.filter(cond).select(*scope.grain, *CASE_KEY, "payer", "procedure", "started_at")


def payer_billing_summary(t: SourceTables, scope=ALL_TIME) -> DataFrame:
    """Case billing totals per payer as shown (stay totals summed per case)."""
    df = case_billing_frame(t, scope)
    sums = [F.sum(c).cast("decimal(28,7)").alias(c) for c in [*BUCKETS, "materials", "insured_services"]]
    return df.groupBy(*scope.grain, "payer").agg(F.count("*").alias("cases"), *sums)


def physician_profitability_summary(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Case profitability totals per physician as shown."""
    df = case_profitability_frame(t, scope, rules)
    money = [F.sum(c).cast("decimal(38,11)").alias(c) for c in ["net_revenue", "total_costs", "total_gain", "anesthesia_levy"]]
    return df.groupBy(*scope.grain, "physician").agg(
        F.count("*").alias("cases"), *money, F.coalesce(F.sum("rounded_hours"), F.lit(0.0)).alias("rounded_hours")
    )


def procedure_hourly_yield(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Net revenue per operating-room hour by procedure over timed cases."""
    df = case_profitability_frame(t, scope, rules)
    timed = F.col("rounded_hours") > 0
    hours = F.coalesce(F.sum(F.when(timed, F.col("rounded_hours"))), F.lit(0.0))
    timed_revenue = F.sum(F.when(timed, F.col("net_revenue"))).cast("double")
    return df.groupBy(*scope.grain, "procedure").agg(
        F.count("*").alias("cases"),
        F.count(F.when(timed, True)).alias("timed_cases"),
        hours.alias("hours"),
        F.sum("net_revenue").cast("decimal(38,11)").alias("net_revenue"),
        F.when(F.count(F.when(timed, True)) > 0, timed_revenue / hours).alias("hourly_yield"),
    )


LOSS_COLUMNS = [
    "patient_id", "patient", "payer", "procedure", "physician", "net_revenue", "materials", "tax",
    "hygiene_fee", "total_costs", "total_gain", "rounded_hours",
]


def loss_making_cases(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Cases whose total gain is negative, with the figures behind the loss."""
    df = case_profitability_frame(t, scope, rules)
    return sort_report(df.filter(F.col("total_gain") < 0)).select(*scope.grain, *LOSS_COLUMNS)


def top_cases_by_revenue_per_hour(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules(),
                                  k: int = 20) -> DataFrame:
    """The k cases with the highest revenue per hour, ranked 1..k.

    Ties are broken by the case key ascending, nulls first. Planned as a
    top-k per task and a final merge of k rows per task.
    """
    df = case_profitability_frame(t, scope, rules)
    order = [F.col("revenue_per_hour").desc()] + [F.col(c).asc_nulls_first() for c in CASE_KEY]
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(
        rank.alias("rank"), *CASE_KEY, "physician", "procedure", "net_revenue", "rounded_hours", "revenue_per_hour"
    )


def anesthesia_levy_by_physician(t: SourceTables, levy_names: DataFrame, scope=ALL_TIME,
                                 rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Anesthesia billed and the levy due per listed physician.

    ``levy_names`` is a one-column DataFrame ``name`` of normalised names,
    so the list can be as long as the provider catalogue.
    """
    df = case_bucket_billing(t, scope, patient=False).withColumn("physician", normalize_name("physician"))
    names = levy_names.select(F.col("name").alias("physician")).distinct()
    rate = F.lit(str(rules.anesthesia_levy_rate)).cast("decimal(9,8)")
    agg = df.join(names, "physician", "left_semi").groupBy(*scope.grain, "physician").agg(
        F.count("*").alias("cases"), F.sum("anesthesia").cast("decimal(34,7)").alias("anesthesia")
    )
    return agg.withColumn("levy", (F.col("anesthesia") * rate).cast("decimal(38,9)"))


def admission_margin_summary(t: SourceTables, scope=ALL_TIME,
                             assumptions: MarginAssumptions = MarginAssumptions()) -> DataFrame:
    """Per admission: margin rows, material cost and profit summed, stay hours."""
    return margin.admission_margin_summary(
        t.admissions, t.patients, t.service_orders, t.charges, t.lookup("services"), assumptions, scope
    )


def physician_payer_matrix(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Case profitability per physician and paying plan, as shown on the cases:
    cases, loss-making cases, net revenue, costs and gain."""
    df = case_profitability_frame(t, scope, rules)
    money = [F.sum(c).cast("decimal(38,11)").alias(c) for c in ["net_revenue", "total_costs", "total_gain"]]
    return df.groupBy(*scope.grain, "physician", "payer").agg(
        F.count("*").alias("cases"), F.count(F.when(F.col("total_gain") < 0, True)).alias("loss_cases"), *money
    )
