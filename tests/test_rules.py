"""Scalar rules and edge inputs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casecost.functions.expressions import brl_text, normalize_name, round_hours, duration_hours, try_int
from casecost.params import Months, Period
from casecost.schemas import SCHEMAS
from casecost.sources.tables import SchemaMismatch, conform
from casecost.plans import reports
from golden import golden_tables, rows

MAY = Period(date(2025, 5, 1), date(2025, 5, 31))


def test_hours_round_half_to_even(spark):
    start = datetime(2025, 1, 1)
    data = [(start, start + timedelta(seconds=s)) for s in (18, 19, 3581, 3582)] + [(start, start - timedelta(hours=1))]
    df = spark.createDataFrame(data, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(round_hours(duration_hours("s", "e"))).collect()]
    assert got == [0.0, 0.01, 0.99, 1.0, -1.0]


def test_typed_stay_numbers(spark):
    refs = ["010", " 10 ", "\t10", "12.5", "10.0", "", "N/A", "99999999999", "-7", "+3", None, "2147483647", "2147483648"]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    got = [r[0] for r in df.select(try_int("r")).collect()]
    assert got == [10, 10, 10, None, None, None, None, None, -7, 3, None, 2147483647, None]


def test_normalized_names(spark):
    names = [" dr levy ", "\tDR X ", "dr\tx", "ç", "", "   ", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got == ["DR LEVY", "DR X", "DR\tX", "Ç", "", "", None]


def test_money_text(spark):
    values = [Decimal("1234.5"), Decimal("-0.004"), Decimal("-273.66"), Decimal("0.005"), None, Decimal("1234567.891")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,11)")
    got = [r[0] for r in df.select(brl_text("v")).collect()]
    assert got == ["R$ 1,234.50", "R$ 0.00", "-R$ 273.66", "R$ 0.01", None, "R$ 1,234,567.89"]


def test_period_cuts_the_last_day_at_midnight(spark):
    ts = [datetime(2025, 5, 31, 0, 0), datetime(2025, 5, 31, 0, 0, 1), datetime(2025, 5, 1), datetime(2025, 4, 30, 23, 59)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    assert MAY.restrict(df, "t").count() == 2
    whole = Period(MAY.start, MAY.end, whole_end_day=True)
    assert whole.restrict(df, "t").count() == 3
    assert Months(date(2025, 5, 1), date(2025, 5, 1)).restrict(df, "t").count() == 3


def test_labels_compare_exactly(spark):
    # a label with a trailing blank is not the overnight bucket
    services = [r if r[1] != "NIGHT" else ("S", "NIGHT", "PERNOITE ", None, None) for r in rows("services")]
    t = golden_tables(spark, {"services": services})
    case = [r for r in reports.case_billing_frame(t, MAY).collect() if r["order_no"] == 100][0]
    assert case["overnight"] == 0


def test_surgery_flag_ignores_service_type(spark):
    charges = rows("charges") + [(10, 1, 1, 100, "M", "OP1", Decimal(1), Decimal(7), datetime(2025, 5, 10, 9), None)]
    t = golden_tables(spark, {"charges": charges})
    case = [r for r in reports.case_billing_frame(t, MAY).collect() if r["order_no"] == 100][0]
    assert case["surgery"] == 2007


def test_null_quantity_is_skipped(spark):
    charges = [r if r[5] != "NIGHT" else r[:6] + (None,) + r[7:] for r in rows("charges")]
    t = golden_tables(spark, {"charges": charges})
    case = [r for r in reports.case_billing_frame(t, MAY).collect() if r["order_no"] == 100][0]
    assert case["overnight"] == 0


def test_returns_beyond_issues_stay_negative(spark):
    moves = rows("stock_moves") + [(1, 1, 1, "E4", Decimal(9), datetime(2025, 5, 12, 9))]
    t = golden_tables(spark, {"stock_moves": moves})
    case = [r for r in reports.case_billing_frame(t, MAY).collect() if r["order_no"] == 100][0]
    assert case["materials"] == -25


def test_insured_services_skip_null_label_and_self_pay(spark):
    services = rows("services") + [("S", "NOLABEL", None, None, None)]
    charges = rows("charges") + [(10, 1, 1, 100, "S", "NOLABEL", Decimal(1), Decimal(5), datetime(2025, 5, 10), None)]
    payers = [("P1", "PLAN A"), ("P2", None)]
    t = golden_tables(spark, {"services": services, "charges": charges, "payers": payers})
    rows_ = reports.case_billing_frame(t, MAY).collect()
    assert {r["order_no"]: r["insured_services"] for r in rows_}[100] == 2222
    assert {r["order_no"]: r["insured_services"] for r in rows_}[200] == 0


def test_typed_scan_rejects_missing_or_lossy_columns(spark):
    good = spark.createDataFrame(rows("materials"), SCHEMAS["materials"])
    assert conform(good, SCHEMAS["materials"]).count() == 1
    with pytest.raises(SchemaMismatch):
        conform(good.drop("avg_price"), SCHEMAS["materials"])
    with pytest.raises(SchemaMismatch):
        conform(good.withColumn("avg_price", F.lit("12.5")), SCHEMAS["materials"])
    widened = good.withColumn("material_id", F.col("material_id").cast("int"))
    assert conform(widened, SCHEMAS["materials"]).schema == SCHEMAS["materials"]


def test_case_insensitive_collation_is_opt_in(spark, tmp_path):
    from casecost.sources.tables import SourceTables, with_collation

    services = [r if r[1] != "NIGHT" else ("S", "NIGHT", "pernoite ", None, None) for r in rows("services")]
    plain = golden_tables(spark, {"services": services})
    loose = SourceTables(spark, lambda n: plain.table(n), collation="UNICODE_CI_RTRIM")
    strict = [r for r in reports.case_billing_frame(plain, MAY).collect() if r["order_no"] == 100][0]
    relaxed = [r for r in reports.case_billing_frame(loose, MAY).collect() if r["order_no"] == 100][0]
    assert strict["overnight"] == 0 and relaxed["overnight"] == 600
    assert with_collation(plain.payers, "UNICODE_CI_RTRIM").filter(F.col("name") == "particular").count() == 1


def test_default_procedure_can_win_the_maximum(spark):
    # a second record of case A with a code missing from the catalogue
    surgeries = rows("surgeries") + [(10, 1, 1, 100, "S", "NOPE", "P1", 1, 3, datetime(2025, 5, 10, 8, 30), None)]
    t = golden_tables(spark, {"surgeries": surgeries})
    case = [r for r in reports.case_billing_frame(t, MAY).collect() if r["order_no"] == 100][0]
    assert case["procedure"] == "SEM PROCEDIMENTO"


def test_reversed_times(spark):
    surgeries = [r if r[3] != 200 else r[:10] + (datetime(2025, 5, 20, 7),) for r in rows("surgeries")]
    admissions = [r if r[0] != 20 else (20, 2, datetime(2025, 5, 20, 6), datetime(2025, 5, 20, 5)) for r in rows("admissions")]
    t = golden_tables(spark, {"surgeries": surgeries, "admissions": admissions})
    case = [r for r in reports.case_profitability_frame(t, MAY).collect() if r["order_no"] == 200][0]
    assert case["hours"] == -1.0 and case["hygiene_fee"] == 50 and case["revenue_per_hour"] == 0.0
    margin = [r for r in reports.admission_margin(t, MAY, keep_admission=True).collect() if r["admission_id"] == 20][0]
    assert margin["stay_hours"] == -1.0 and margin["profit_per_hour"] == pytest.approx(float(margin["profit"]) / -1.0)


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_hours_ignore_the_sessions_daylight_saving(spark, zone):
    """The times lie around and inside the hour that New York skips in spring."""
    prior = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = "values ('2025-03-09 02:30', '2025-03-09 03:30'), ('2025-03-09 01:30', '2025-03-09 02:30'), ('2025-03-09 02:10', '2025-03-09 02:40'), ('2025-03-09 02:10', null)"
        df = spark.sql(f"select cast(col1 as timestamp_ntz) a, cast(col2 as timestamp_ntz) b from ({times})")
        assert [r[0] for r in df.select(duration_hours("a", "b")).collect()] == [1.0, 1.0, 0.5, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)
