"""Ready-to-run jobs: each reads the source tables under ``source_dir`` and
returns its result as a DataFrame.

Every job takes ``(spark, source_dir)`` plus keyword parameters with
defaults. The default reporting scope is the whole history; pass a
:class:`~casecost.params.Period` to report on a window. Jobs whose output is
a stored artefact (replaced reports, per-run folders, monthly partitions, a
merged table) write it under ``output`` (default: a folder under the
session's shared work folder) and return what they wrote.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.functions.expressions import duration_hours, normalize_name, round_hours
from casecost.operators import analytics, billing, case_materials, cases, margin, materials, quality, reconciliation, returns, rooms, tariffs
from casecost.operators import missed_charges as missed
from casecost.operators.relational import filter_in, filter_not_null, preview_report
from casecost.params import ALL_TIME, ISSUE_OP, RETURN_OP, MarginAssumptions, Months, Period, ProfitRules
from casecost.plans import closing, drivers, effects, faults, forecast, history, reports
from casecost.sources import sinks
from casecost.sources.tables import SourceTables, parquet_tables, scan_table
from casecost.sources.workspace import computed_once, work_path


def _t(spark: SparkSession, source_dir: str):
    return parquet_tables(spark, source_dir)


def _tag(*parts: object) -> str:
    """A short stable name for outputs that depend on the inputs and parameters."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:12]


def _out(spark, output, *parts):
    return output or work_path(spark, *parts)


# ---------------------------------------------------------------- case reports


def case_billing(spark: SparkSession, source_dir: str, period=ALL_TIME, output: str | None = None) -> DataFrame:
    """Case billing report, written to ``output`` (replacing the last one)."""
    df = computed_once(reports.case_billing(_t(spark, source_dir), period))
    sinks.export_report(df, _out(spark, output, "reports", "case_billing"))
    return df


def case_header(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    return reports.case_header(_t(spark, source_dir), period)


def case_bucket_billing(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    return reports.case_bucket_billing(_t(spark, source_dir), period)


def case_profitability(spark: SparkSession, source_dir: str, period=ALL_TIME,
                       rules: ProfitRules = ProfitRules(), output_root: str | None = None) -> DataFrame:
    """Case profitability report, written as a new run folder ``yyyyMMdd_HHmmss``."""
    root = _out(spark, output_root, "runs", "case_profitability")
    df = computed_once(reports.case_profitability(_t(spark, source_dir), period, rules))
    sinks.export_run(df, root, sinks.fresh_run_time(spark, root))
    return df


def admission_margin(spark: SparkSession, source_dir: str, period=ALL_TIME,
                     assumptions: MarginAssumptions = MarginAssumptions(), output: str | None = None) -> DataFrame:
    """Admission margin report, written as gzip-packed CSV with a header at one fixed path.

    The report has many times the rows of its tables, and they repeat much of their text. So it
    isn't kept a second time: the rows returned are worked out from the tables again.
    """
    df = reports.admission_margin(_t(spark, source_dir), period, assumptions)
    sinks.export_report(df, _out(spark, output, "reports", "admission_margin"), "csv", compression="gzip")
    return df


def case_billing_preview(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    frame = reports.case_billing_frame(_t(spark, source_dir), period)
    return preview_report(frame, ["patient_id", "patient", "payer", "insured_services"])


def case_profitability_formatted(spark: SparkSession, source_dir: str, period=ALL_TIME,
                                 rules: ProfitRules = ProfitRules(), output: str | None = None) -> DataFrame:
    """Profitability with money as Brazilian-real text.

    The numeric report is stored as Parquet with the currency columns tagged
    in their metadata; the text rendering is stored as CSV with a header.
    """
    df = computed_once(reports.case_profitability(_t(spark, source_dir), period, rules))
    money = [c for c in reports.PROFITABILITY_COLUMNS if c not in TEXT_KEPT]
    base = _out(spark, output, "reports", "case_profitability_formatted")
    sinks.export_report(sinks.tag_currency(df, money), f"{base}/numeric")
    text = sinks.format_report(df, TEXT_KEPT)
    sinks.export_report(text, f"{base}/text", "csv")
    return text


TEXT_KEPT = ("patient_id", "patient", "payer", "procedure", "physician", "started_at", "ended_at", "hours", "rounded_hours")


def profitability_run_history(spark: SparkSession, source_dir: str, periods: list[Period] | None = None,
                              rules: ProfitRules = ProfitRules(), output_root: str | None = None) -> DataFrame:
    """Store one profitability run per period under one root, then read all runs back."""
    t = _t(spark, source_dir)
    root = _out(spark, output_root, "runs", "closed" + uuid.uuid4().hex[:12])
    for p in periods or history.yearly_periods(t.surgeries, "started_at"):
        df = reports.case_profitability(t, p, rules)
        sinks.export_run(df, root, sinks.fresh_run_time(spark, root))
    return sinks.read_run_history(spark, root, history.RUN_HISTORY_COLUMNS)


# ---------------------------------------------------------------- building blocks


def surgical_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.surgical_keys(_t(spark, source_dir).surgeries)


def charge_totals(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.charge_totals(t.charges, t.lookup("services"), period)


def billing_buckets(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.billing_buckets(t.charges, t.lookup("services"), t.surgeries, period)


def extended_buckets(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.extended_buckets(t.charges, t.lookup("services"), t.surgeries, period)


def net_materials(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return materials.net_materials(t.stock_moves, t.stock_requests, t.lookup("materials"), period)


def insured_services(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.insured_services(t.charges, t.lookup("services"), t.service_orders, t.lookup("payers"))


def case_labels(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return cases.case_labels(t.surgeries, t.patients, t.lookup("payers"), t.lookup("services"), t.lookup("providers"), period)


def case_time_span(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    return cases.case_time_span(_t(spark, source_dir).surgeries, period)


def charges_in_period(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    return period.restrict(_t(spark, source_dir).charges, "executed_at")


def complete_order_surgeries(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_not_null(_t(spark, source_dir).surgeries, ["order_no", "order_series"])


def priced_move_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_in(_t(spark, source_dir).stock_moves, "op_type", [ISSUE_OP, RETURN_OP])


def unbucketed_services(spark: SparkSession, source_dir: str) -> DataFrame:
    return billing.unbucketed_services(_t(spark, source_dir).services)


def insured_service_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.insured_service_lines(t.charges, t.lookup("services"), t.service_orders, t.lookup("payers"))


def classify_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.classify_charges(t.charges, t.lookup("services"))


def flag_surgical_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.flag_surgical_charges(t.charges, t.surgeries)


def price_stock_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return materials.price_stock_moves(t.stock_moves, t.stock_requests, t.lookup("materials"))


def attach_order_payer(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.attach_order_payer(t.charges, t.lookup("services"), t.service_orders, t.lookup("payers"))


def enrich_surgeries(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cases.enrich_surgeries(t.surgeries, t.patients, t.lookup("payers"), t.lookup("services"))


def resolve_physician(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return cases.resolve_physician(t.surgeries, t.lookup("providers"))


def expand_admissions(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return margin.expand_admissions(
        t.admissions, t.patients, t.service_orders, t.charges, t.lookup("services"), t.lookup("providers"), period
    )


def typed_table_scan(spark: SparkSession, source_dir: str, name: str = "charges") -> DataFrame:
    """One table under its declared names and types; mismatches fail the load."""
    return scan_table(spark, source_dir, name)


def surgery_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _t(spark, source_dir).surgeries
    h = duration_hours("started_at", "ended_at")
    return s.select("admission_id", "order_series", "order_no", "started_at", "ended_at",
                    h.alias("hours"), round_hours(h).alias("rounded_hours"))


def admission_ref_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return materials.admission_ref_parse(_t(spark, source_dir).stock_requests)


def signed_stock_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return materials.signed_stock_amounts(t.stock_moves, t.lookup("materials"))


def normalized_provider_names(spark: SparkSession, source_dir: str) -> DataFrame:
    p = _t(spark, source_dir).providers
    return p.select("provider_id", "short_name", normalize_name("short_name").alias("normalized_name"))


def admission_stay_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return margin.admission_stay_hours(_t(spark, source_dir).admissions)


# ---------------------------------------------------------------- data quality


def source_validation(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Load checks of all eleven tables, stored as a table beside the run's output."""
    df = quality.source_validation(_t(spark, source_dir))
    path = sinks.export_report(df, _out(spark, output, "reports", "source_validation"))
    return spark.read.parquet(path)


def charges_quarantine(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Charge lines with the first reason they cannot be billed; usable lines go
    to ``clean``, the others to ``quarantine``."""
    t = _t(spark, source_dir)
    df = quality.charges_quarantine(t.charges, t.lookup("services"), t.service_orders)
    base = _out(spark, output, "reports", "charges_quarantine")
    staged = sinks.export_report(df, f"{base}/checked")
    checked = spark.read.parquet(staged)
    sinks.export_report(checked.filter(F.col("reason").isNull()).drop("reason"), f"{base}/clean")
    sinks.export_report(checked.filter(F.col("reason").isNotNull()), f"{base}/quarantine")
    return checked


def duplicate_charge_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_charge_lines(_t(spark, source_dir).charges)


def uncatalogued_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.uncatalogued_charges(t.charges, t.lookup("services"))


def orphan_charges(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return quality.orphan_charges(t.charges, t.surgeries, period)


def orphan_stock_moves(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return materials.orphan_stock_moves(t.stock_moves, t.stock_requests, t.lookup("materials"), period)


def bad_admission_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return materials.bad_admission_refs(t.stock_requests, t.admissions)


def open_or_reversed_surgeries(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    return cases.open_or_reversed_surgeries(_t(spark, source_dir).surgeries, period)


def double_bucketed_lines(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return billing.double_bucketed_lines(t.charges, t.lookup("services"), t.surgeries, period)


# ---------------------------------------------------------------- summaries


def unbilled_cases(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    return reports.unbilled_cases(_t(spark, source_dir), period)


def payer_billing_summary(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    return reports.payer_billing_summary(_t(spark, source_dir), period)


def physician_profitability_summary(spark: SparkSession, source_dir: str, period=ALL_TIME,
                                    rules: ProfitRules = ProfitRules()) -> DataFrame:
    return reports.physician_profitability_summary(_t(spark, source_dir), period, rules)


def procedure_hourly_yield(spark: SparkSession, source_dir: str, period=ALL_TIME,
                           rules: ProfitRules = ProfitRules()) -> DataFrame:
    return reports.procedure_hourly_yield(_t(spark, source_dir), period, rules)


def loss_making_cases(spark: SparkSession, source_dir: str, period=ALL_TIME,
                      rules: ProfitRules = ProfitRules()) -> DataFrame:
    return reports.loss_making_cases(_t(spark, source_dir), period, rules)


def top_cases_by_revenue_per_hour(spark: SparkSession, source_dir: str, period=ALL_TIME,
                                  rules: ProfitRules = ProfitRules(), k: int = 20) -> DataFrame:
    return reports.top_cases_by_revenue_per_hour(_t(spark, source_dir), period, rules, k)


def case_billing_lines(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    return reports.case_billing_lines(_t(spark, source_dir), period)


def stay_materials_detail(spark: SparkSession, source_dir: str, period=ALL_TIME) -> DataFrame:
    t = _t(spark, source_dir)
    return materials.stay_materials_detail(t.stock_moves, t.stock_requests, t.lookup("materials"), period)


def material_consumption_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return materials.material_consumption_by_month(t.stock_moves, t.lookup("materials"))


def admission_margin_summary(spark: SparkSession, source_dir: str, period=ALL_TIME,
                             assumptions: MarginAssumptions = MarginAssumptions()) -> DataFrame:
    return reports.admission_margin_summary(_t(spark, source_dir), period, assumptions)


def anesthesia_levy_by_physician(spark: SparkSession, source_dir: str, period=ALL_TIME,
                                 levy_names: list[str] | None = None) -> DataFrame:
    """Anesthesia and levy per listed physician. Without a list, every
    physician of the provider catalogue is listed (by normalised short name)."""
    t = _t(spark, source_dir)
    if levy_names is None:
        names = t.providers.select(normalize_name("short_name").alias("name")).filter(F.col("name").isNotNull())
    else:
        names = spark.createDataFrame([(n,) for n in levy_names], "name string")
    return reports.anesthesia_levy_by_physician(t, names, period)


def physician_payer_matrix(spark: SparkSession, source_dir: str, period=ALL_TIME,
                           rules: ProfitRules = ProfitRules()) -> DataFrame:
    return reports.physician_payer_matrix(_t(spark, source_dir), period, rules)


def late_posting_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.late_posting_profile(t.charges, t.admissions)


def daily_billing_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.daily_billing_totals(_t(spark, source_dir).charges)


def payer_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.payer_mix_by_month(t.charges, t.service_orders, t.lookup("payers"))


def payer_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payer_month_over_month(payer_mix_by_month(spark, source_dir))


def approx_distinct_patients_by_payer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return analytics.approx_distinct_patients_by_payer_month(t.charges, t.service_orders, t.lookup("payers"))


def approx_frequent_billed_codes(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    return analytics.approx_frequent_billed_codes(_t(spark, source_dir).charges, share)


def approx_revenue_per_hour_quantiles(spark: SparkSession, source_dir: str, period=ALL_TIME,
                                      rules: ProfitRules = ProfitRules()) -> DataFrame:
    prof = reports.case_profitability_frame(_t(spark, source_dir), period, rules)
    return analytics.revenue_per_hour_quantiles(prof)


def operating_room_hours_by_physician(spark: SparkSession, source_dir: str) -> DataFrame:
    header = reports.case_header(_t(spark, source_dir), Months(), patient=False)
    return analytics.operating_room_hours_by_physician(header)


def stay_episode_chains(spark: SparkSession, source_dir: str, link_hours: int = 24) -> DataFrame:
    return analytics.stay_episode_chains(_t(spark, source_dir).admissions, link_hours)


def operating_room_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return rooms.operating_room_load(_t(spark, source_dir).surgeries)


def case_material_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return case_materials.case_material_costs(t.surgeries, t.stock_moves, t.stock_requests, t.lookup("materials"))


def missed_charges(spark: SparkSession, source_dir: str, min_share: Decimal = Decimal("0.8"), min_orders: int = 10) -> DataFrame:
    t = _t(spark, source_dir)
    return missed.missed_charges(t.surgeries, t.charges, min_share, min_orders)


def monthly_charge_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reconciliation.monthly_charge_reconciliation(t.charges, t.lookup("services"), t.surgeries)


def case_cost_drivers(spark: SparkSession, source_dir: str, period=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    return drivers.case_cost_drivers(_t(spark, source_dir), period, rules)


def gain_change_drivers(spark: SparkSession, source_dir: str, base: Period | None = None, later: Period | None = None,
                        rules: ProfitRules = ProfitRules()) -> DataFrame:
    """Effects behind the change in gain; by default from the first calendar year of the surgeries to the last."""
    t = _t(spark, source_dir)
    if base is None or later is None:
        years = history.yearly_periods(t.surgeries, "started_at") or [ALL_TIME]
        base, later = base or years[0], later or years[-1]
    return drivers.gain_change_drivers(t, base, later, rules)


def case_gain_effects(spark: SparkSession, source_dir: str, period=ALL_TIME, rules: ProfitRules = ProfitRules(), shrink: float = 10.0) -> DataFrame:
    return effects.case_gain_effects(_t(spark, source_dir), period, rules, shrink)


def case_revenue_forecast(spark: SparkSession, source_dir: str, cutoff: date = date(2025, 7, 1)) -> DataFrame:
    return forecast.case_revenue_forecast(_t(spark, source_dir), cutoff)


def report_fault_impact(spark: SparkSession, source_dir: str, period=ALL_TIME, rules: ProfitRules = ProfitRules()) -> DataFrame:
    return faults.report_fault_impact(_t(spark, source_dir), period, rules)


def underpriced_charges(spark: SparkSession, source_dir: str, min_lines: int = 10) -> DataFrame:
    t = _t(spark, source_dir)
    return tariffs.underpriced_charges(t.charges, t.service_orders, min_lines)


def returns_after_surgery(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    t = _t(spark, source_dir)
    return returns.returns_after_surgery(t.admissions, t.surgeries, t.lookup("services"), t.charges, t.stock_moves, t.stock_requests, t.lookup("materials"), days)


def physician_material_use(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    header = reports.case_header(t, patient=False)
    return case_materials.physician_material_use(header, t.stock_moves, t.stock_requests, t.lookup("materials"))


# ---------------------------------------------------------------- stored tables


def _derive_once(t: SourceTables, insured: bool = True) -> SourceTables:
    """``t`` with what every month needs from all history, computed the first time."""
    if "surgical_keys" not in t.derived:
        t.derived["surgical_keys"] = computed_once(billing.surgical_keys(t.surgeries))
    if insured and "insured_services" not in t.derived:
        lines = billing.insured_services(t.charges, t.lookup("services"), t.service_orders, t.lookup("payers"))
        t.derived["insured_services"] = computed_once(lines)
    return t


def monthly_case_billing_backfill(spark: SparkSession, source_dir: str, first: date | None = None,
                                  last: date | None = None, output: str | None = None,
                                  rerun: tuple[date, ...] = ()) -> DataFrame:
    """Case billing for every calendar month, each stored once.

    A later run computes only months not stored yet and those of ``rerun``.
    """
    t = _t(spark, source_dir)
    months = history.month_range(t.surgeries, "started_at", first, last)
    root = _out(spark, output, "backfill", "case_billing_" + _tag(source_dir.rstrip("/")))
    return history.backfill(spark, root, months,
                            lambda a, b: reports.case_billing_frame(_derive_once(t), Months(a, b)), rerun)


def monthly_profitability_backfill(spark: SparkSession, source_dir: str, first: date | None = None,
                                   last: date | None = None, rules: ProfitRules = ProfitRules(),
                                   output: str | None = None, rerun: tuple[date, ...] = ()) -> DataFrame:
    """Case profitability for every calendar month, each stored once.

    A later run computes only months not stored yet and those of ``rerun``. Other
    ``rules`` have months of their own, in another folder under ``output``.
    """
    t = _t(spark, source_dir)
    months = history.month_range(t.surgeries, "started_at", first, last)
    root = _out(spark, output, "backfill", "profitability_" + _tag(source_dir.rstrip("/"))) + "/rules_" + _tag(rules)
    cols = ["month", *reports.CASE_KEY, "physician", "procedure", "net_revenue", "total_costs",
            "total_gain", "anesthesia_levy", "rounded_hours", "revenue_per_hour"]
    return history.backfill(spark, root, months,
                            lambda a, b: reports.case_profitability_frame(_derive_once(t, insured=False), Months(a, b), rules).select(*cols), rerun)


def month_close(spark: SparkSession, source_dir: str, months: list[date] | None = None, rules: ProfitRules = ProfitRules(),
                assumptions: MarginAssumptions = MarginAssumptions(), output: str | None = None) -> DataFrame:
    """Close calendar months (by default all in which surgeries started) and return the control totals."""
    t = _t(spark, source_dir)
    if months is None:
        closed = history.month_range(t.surgeries, "started_at", None, None)
        months = closed.months() if closed else []
    root = _out(spark, output, "closed", _tag(source_dir.rstrip("/"), rules, assumptions))
    totals = closing.close_months(spark, lambda: _derive_once(t), months, root, rules, assumptions)
    if totals is None:
        return spark.createDataFrame([], "month date, report string, measure string, rows long, total decimal(38,11)")
    return totals.select(*closing.TOTAL_COLUMNS)


def case_billing_upsert(spark: SparkSession, source_dir: str, periods: list[Period] | None = None,
                        output: str | None = None) -> DataFrame:
    """Merge case billing runs, in order, into one persistent table keyed by case."""
    t = _t(spark, source_dir)
    periods = periods or history.yearly_periods(t.surgeries, "started_at")
    root = _out(spark, output, "tables", "case_billing_" + _tag(source_dir.rstrip("/")))
    return history.upsert_case_billing(spark, t, periods, root)
