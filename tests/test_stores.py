"""Stored outputs: run folders, run history, monthly backfill and merged tables."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casecost import jobs
from casecost.params import Months, Period, ProfitRules
from casecost.plans import  reports
from casecost.sources.tables import parquet_tables
from casecost.sources.workspace import streamed_version, work_root
from golden import write_golden


def test_monthly_backfill_equals_one_report_per_month(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    out = str(tmp_path / "backfill")
    df = jobs.monthly_case_billing_backfill(spark, source, date(2024, 3, 1), date(2024, 5, 1), output=out)
    t = parquet_tables(spark, source)
    for m in (date(2024, 3, 1), date(2024, 4, 1), date(2024, 5, 1)):
        end = date(m.year, m.month + 1, 1)
        period = Period(m, end, whole_end_day=False)
        # [first day, next first day) is the period ending at the next month's midnight, minus that instant
        expected = reports.case_billing_frame(t, period).filter(F.col("started_at") < F.lit(str(end)).cast("timestamp_ntz"))
        got = df.filter(F.col("month") == F.lit(m)).drop("month")
        assert got.count() == expected.count()
    assert df.columns[0] == "month"


def _numbered_months(spark, rows_of):
    """A month table made up for the test: ``rows_of[month]`` rows with the value ``rows_of["value"]``."""

    def compute(first, last):
        rows = [(m, rows_of["value"]) for m in Months(first, last).months() for _ in range(rows_of.get(m, 0))]
        return spark.createDataFrame(rows, "month date, value int")

    return compute


def test_backfill_reruns_follow_new_charges_and_rules(spark, tmp_path):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write_golden(spark, source)
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    args = (spark, source, may, june)
    before = {tuple(r) for r in jobs.monthly_case_billing_backfill(*args, output=out).collect()}
    twice = spark.read.parquet(f"{source}/charges.parquet").withColumn("price", (F.col("price") * 2).cast("decimal(14,4)"))
    twice.write.parquet(str(tmp_path / "new"))
    spark.read.parquet(str(tmp_path / "new")).select(*twice.columns).write.mode("overwrite").parquet(f"{source}/charges.parquet")
    assert {tuple(r) for r in jobs.monthly_case_billing_backfill(*args, output=out).collect()} == before
    after = {tuple(r) for r in jobs.monthly_case_billing_backfill(*args, output=out, rerun=(may,)).collect()}
    assert after != before and {r for r in after if r[0] == june} == {r for r in before if r[0] == june}
    costs = [
        [r.total_costs for r in jobs.monthly_profitability_backfill(*args, rules=ProfitRules(revenue_tax_rate=rate), output=out).orderBy("month", "admission_id", "order_no").collect()]
        for rate in (Decimal("0.16"), Decimal("0.5"))
    ]
    assert costs[0] != costs[1]
    assert jobs.monthly_case_billing_backfill(spark, source, date(1990, 1, 1), date(1990, 2, 1), output=out).count() == 0


def test_later_sessions_find_the_same_work_folder(spark, tmp_path):
    sc, before = spark.sparkContext, spark.sparkContext.getCheckpointDir()
    found = set()
    for _ in range(2):  # each session keeps its own checkpoints in a new folder below the configured one
        sc.setCheckpointDir(str(tmp_path))
        found.add(work_root(spark).removeprefix("file:"))
    sc.setCheckpointDir(before)
    assert found == {str(tmp_path)}


def test_stored_work_outlives_other_files_and_new_extracts(spark, tmp_path):
    source = tmp_path / "hospital"
    write_golden(spark, str(source))
    cases = parquet_tables(spark, str(source)).surgeries.select(F.to_date("started_at")).distinct().orderBy(F.col("to_date(started_at)")).collect()
    first, second = (Period(d, d, True) for d in (cases[0][0], cases[-1][0]))
    before = jobs.case_billing_upsert(spark, str(source), [first]).count()
    (source / "notes.txt").write_text("unrelated")
    merged = jobs.case_billing_upsert(spark, str(source), [second])
    assert 0 < before < merged.count() and {r.last_period_start for r in merged.collect()} == {first.start, second.start}
    before = streamed_version(spark, str(source), ["charges"])
    (source / "more.txt").write_text("unrelated")
    assert streamed_version(spark, str(source), ["charges"]) == before


def test_backfill_has_a_partition_for_each_month(spark, data_dir, tmp_path):
    out = tmp_path / "months"
    got = jobs.monthly_case_billing_backfill(spark, str(data_dir / "sf0.001"), date(2024, 3, 1), date(2024, 5, 1), output=str(out))
    assert {p.name for p in out.glob("*/month=*")} == {f"month={m}" for m in ("2024-03-01", "2024-04-01", "2024-05-01")}
    assert got.schema["month"].dataType.simpleString() == "date"


def test_no_surgeries_give_no_months(spark, tmp_path):
    source = str(tmp_path / "empty")
    write_golden(spark, source)
    parquet_tables(spark, source).surgeries.limit(0).write.parquet(f"{source}/none")
    shutil.move(f"{source}/surgeries.parquet", f"{source}/before")
    shutil.move(f"{source}/none", f"{source}/surgeries.parquet")
    for job in (jobs.monthly_case_billing_backfill, jobs.monthly_profitability_backfill, jobs.month_close):
        assert job(spark, source, output=str(tmp_path / job.__name__)).count() == 0


def test_margin_report_is_stored_once_and_packed(spark, data_dir, tmp_path):
    out = tmp_path / "margin"
    rows = jobs.admission_margin(spark, str(data_dir / "sf0.001"), output=str(out))
    parts = [p.name for p in out.glob("part-*")]
    assert parts and all(p.endswith(".csv.gz") for p in parts)
    stored = spark.read.option("header", True).csv(str(out))
    assert stored.columns == rows.columns and stored.count() == rows.count() > 0
