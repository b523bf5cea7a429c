"""The three reports on the hand-checked hospital of ``golden.py``."""

from datetime import date
from decimal import Decimal

import pytest

from casecost.params import Period, ProfitRules
from casecost.plans import reports
from golden import golden_tables

MAY = Period(date(2025, 5, 1), date(2025, 5, 31))


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def _by_order(rows):
    return {(r["admission_id"], r["order_no"]): r for r in rows}


def test_case_billing(tables):
    rows = _by_order(reports.case_billing_frame(tables, MAY).collect())
    assert set(rows) == {(10, 100), (10, 101), (20, 200), (30, None)}  # admission 40 starts after the end
    a, b, c, d = rows[(10, 100)], rows[(10, 101)], rows[(20, 200)], rows[(30, None)]
    assert (a["patient"], a["payer"], a["procedure"], a["physician"]) == ("Patient A", "PLAN A", "ARTROSCOPIA", " dr levy ")
    assert [a[k] for k in ("overnight", "hospital", "anesthesia", "surgery", "materials", "insured_services")] == [
        600, 1000, 500, 2000, 200, 2222]
    assert (b["procedure"], b["physician"]) == ("VALOR HOSPITAL", "DR C")
    assert [b[k] for k in ("overnight", "hospital", "anesthesia", "surgery", "materials", "insured_services")] == [
        0, 400, 0, 400, 200, 2222]
    assert (c["payer"], c["physician"]) == ("PARTICULAR", "SEM MÉDICO")
    assert [c[k] for k in ("surgery", "materials", "insured_services")] == [1500, 0, 0]
    assert (d["patient"], d["payer"], d["procedure"], d["physician"]) == (None, None, "SEM PROCEDIMENTO", "SEM MÉDICO")
    assert [d[k] for k in ("overnight", "hospital", "anesthesia", "surgery", "materials", "insured_services")] == [0] * 6
    assert str(a["started_at"]) == "2025-05-10 08:00:00" and str(a["ended_at"]) == "2025-05-10 10:30:00"


def test_case_billing_sorted_with_nulls_first(tables):
    out = reports.case_billing(tables, MAY).collect()
    assert [r["admission_id"] for r in out] == [10, 10, 20, 30]
    assert len(out[0]) == 14


def test_case_profitability(tables):
    rules = ProfitRules(levy_names=("DR LEVY",))
    rows = _by_order(reports.case_profitability_frame(tables, MAY, rules).collect())
    a, b, c, d = rows[(10, 100)], rows[(10, 101)], rows[(20, 200)], rows[(30, None)]
    assert [a[k] for k in ("plan_amount", "anesthesia_12", "tax_1433", "tax_1650")] == [100, 12, 14, 16]
    expected = {
        "A": (a, 200, 2.5, 2.5, 100, 576, 3742, 876, 60, 2866, 1496.8),
        "B": (b, 200, 0.995, 1.0, 100, 128, 800, 428, 0, 372, 800.0),
        "C": (c, Decimal("223.66"), None, None, 50, 240, 1500, Decimal("513.66"), 0, Decimal("986.34"), 0.0),
        "D": (d, Decimal("223.66"), 0.0, 0.0, 50, 0, 0, Decimal("273.66"), 0, Decimal("-273.66"), 0.0),
    }
    for case, (r, mat, hours, rh, fee, tax, net, costs, levy, gain, rph) in expected.items():
        assert r["materials"] == mat, case
        assert (r["hours"] is None) == (hours is None), case
        if hours is not None:
            assert r["hours"] == pytest.approx(hours), case
            assert r["rounded_hours"] == pytest.approx(rh), case
        assert [r["hygiene_fee"], r["tax"], r["net_revenue"], r["total_costs"], r["anesthesia_levy"], r["total_gain"]] == [
            fee, tax, net, costs, levy, gain], case
        assert r["revenue_per_hour"] == pytest.approx(rph), case


def test_case_profitability_layout(tables):
    df = reports.case_profitability(tables, MAY)
    assert df.columns == reports.PROFITABILITY_COLUMNS
    assert str(df.schema["net_revenue"].dataType) == "DecimalType(38,11)"


def test_admission_margin(tables):
    rows = reports.admission_margin(tables, MAY, keep_admission=True).collect()
    per = {}
    for r in rows:
        per.setdefault(r["admission_id"], []).append(r)
    assert {k: len(v) for k, v in per.items()} == {10: 44, 20: 1, 30: 1}
    assert sum(r["profit"] for r in per[10]) == -122288
    assert sum(r["profit"] for r in per[20]) == -5600
    assert sum(r["profit"] for r in per[30]) == -4100
    assert per[10][0]["stay_hours"] == 10
    assert per[20][0]["profit_per_hour"] is None and per[30][0]["profit_per_hour"] is None
    night = [r for r in per[10] if r["physician_fee"] == 3000 and r["material_cost"] == 600]
    assert night and all(r["profit_per_hour"] == pytest.approx(-170) for r in night)


def test_margin_summary_matches_the_rows(tables):
    summary = {r["admission_id"]: r for r in reports.admission_margin_summary(tables, MAY).collect()}
    rows = reports.admission_margin(tables, MAY, keep_admission=True).collect()
    for adm, s in summary.items():
        mine = [r for r in rows if r["admission_id"] == adm]
        assert s["rows"] == len(mine)
        assert s["profit"] == sum(r["profit"] for r in mine)
        assert s["material_cost"] == sum(r["material_cost"] for r in mine)


def test_period_with_start_after_end_is_empty(tables):
    empty = Period(date(2025, 6, 1), date(2025, 5, 1))
    df = reports.case_billing(tables, empty)
    assert df.count() == 0 and len(df.columns) == 14
