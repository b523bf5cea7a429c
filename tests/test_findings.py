"""Findings for managers (tariffs, returns, material use, faults, effects, forecasts), worked out again in plain Python."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from casecost import jobs
from casecost.operators.returns import returns_to
from casecost.plans.effects import FACTORS, gain_effects
from casecost.plans.forecast import case_revenue_forecast
from casecost.plans.reports import case_profitability_frame
from casecost.schemas import SCHEMAS
from casecost.sources.tables import frames, parquet_tables
from test_stay_totals import read, stay_number


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return str(data_dir / request.param)


def case_of(r):
    return r.admission_id, r.patient_id, r.order_series, r.order_no


@pytest.mark.parametrize("least", [10, 2])
def test_underpriced_charges(spark, source, least):
    payers = {(r.order_series, r.order_no): r.payer_id for r in read(spark, source, "service_orders")}
    groups = defaultdict(list)
    for r in read(spark, source, "charges"):
        payer = payers.get((r.order_series, r.order_no))
        if None not in (r.quantity, r.price, r.executed_at, payer):
            groups[payer, r.service_type, r.service_code, r.executed_at.year, (r.executed_at.month - 1) // 3].append(r)
    expected = Counter()
    for (payer, *_), lines in groups.items():
        tariff, n = Counter(r.price for r in lines).most_common(1)[0]
        if 2 * n > len(lines) >= least:
            expected.update((*case_of(r), r.service_type, r.service_code, r.executed_at, payer, r.quantity, r.price, tariff, r.quantity * (tariff - r.price)) for r in lines if r.price < tariff)
    assert Counter(map(tuple, jobs.underpriced_charges(spark, source, least).collect())) == expected
    assert expected or least > 2


@pytest.mark.parametrize("days", [30, 400])
def test_returns_after_surgery(spark, source, days):
    labels = {(r.service_type, r.service_code): r.label for r in read(spark, source, "services")}
    procedures = defaultdict(list)
    for r in read(spark, source, "surgeries"):
        label = labels.get((r.service_type, r.service_code))
        procedures[r.admission_id].append("SEM PROCEDIMENTO" if label is None else label)
    admissions = read(spark, source, "admissions")
    stays = {r.admission_id: r for r in admissions if r.patient_id is not None and r.discharged_at and r.discharged_at >= r.admitted_at and r.admission_id in procedures}
    billed, used = Counter(), Counter()
    for r in read(spark, source, "charges"):
        billed[r.admission_id] += (r.quantity or 0) * (r.price or 0)
    prices = {r.material_id: r.avg_price for r in read(spark, source, "materials")}
    requests = {(r.request_series, r.request_no): (stay_number(r.admission_ref), r.patient_id) for r in read(spark, source, "stock_requests")}
    for m in read(spark, source, "stock_moves"):
        used[requests.get((m.request_series, m.request_no))] += {"S2": 1, "E4": -1}.get(m.op_type, 0) * (m.quantity or 0) * (prices.get(m.material_id) or 0)
    found = defaultdict(list)
    for r in admissions:
        earlier = [s for s in stays.values() if s.patient_id == r.patient_id and s.discharged_at < r.admitted_at]
        last = max(earlier, key=lambda s: (s.discharged_at, -s.admission_id), default=None)
        if last and r.admitted_at - last.discharged_at <= timedelta(days=days):
            found[last.admission_id].append(r)
    expected = {}
    for k, s in stays.items():
        own = found[k]
        money = sum(billed[r.admission_id] for r in own), sum(used[r.admission_id, r.patient_id] for r in own)
        expected[k] = (s.patient_id, max(procedures[k]), s.discharged_at, len(own), min((r.admitted_at for r in own), default=None), *money)
    assert {r.admission_id: tuple(r)[1:] for r in jobs.returns_after_surgery(spark, source, days).collect()} == expected
    assert days == 30 or any(found.values())


def test_returns_at_the_same_moment_and_after_exactly_the_limit(spark):
    """Stays made up for the test: two that end together, an admission at that moment and one 30 days later."""
    home = datetime(2024, 5, 1, 12)
    stays = spark.createDataFrame([(8, 1, home), (7, 1, home), (9, 2, home)], "admission_id long, patient_id long, discharged_at timestamp_ntz")
    times = {1: home, 2: home + timedelta(days=30), 3: home + timedelta(days=30, microseconds=1), 4: home + timedelta(microseconds=1)}
    arrivals = spark.createDataFrame([(k, 1, at) for k, at in times.items()], "admission_id long, patient_id long, admitted_at timestamp_ntz")
    assert {(r.admission_id, r.after) for r in returns_to(stays, arrivals, 30).collect()} == {(2, 7), (4, 7)}


def test_physician_material_use(spark, source):
    header = {case_of(r): r for r in jobs.case_header(spark, source).collect()}
    stays = defaultdict(list)
    for case, r in header.items():
        stays[case[:2]].append((r.started_at, *((x is not None, x or 0) for x in case[2:]), case))
    prices = {r.material_id: r.avg_price for r in read(spark, source, "materials")}
    requests = {(r.request_series, r.request_no): (stay_number(r.admission_ref), r.patient_id) for r in read(spark, source, "stock_requests")}
    used, everybody = Counter(), Counter()
    for m in read(spark, source, "stock_moves"):
        sign, stay = {"S2": 1, "E4": -1}.get(m.op_type), requests.get((m.request_series, m.request_no))
        if sign is None or m.material_id not in prices or stay not in stays:
            continue
        cases = sorted(stays[stay])
        begun = [c[0] for c in cases if m.moved_at is not None and c[0] <= m.moved_at]
        r = header[next(c for c in cases if c[0] == (max(begun) if begun else cases[0][0]))[-1]]
        used[r.procedure, r.physician, m.material_id] += sign * (m.quantity or 0)
        everybody[r.procedure, m.material_id] += sign * (m.quantity or 0)
    done, all_done = Counter((r.procedure, r.physician) for r in header.values()), Counter(r.procedure for r in header.values())

    def shown(exact, digits):
        """Rounded half away from zero."""
        whole = int(abs(exact) * 10**digits + Fraction(1, 2))
        return Decimal(whole if exact >= 0 else -whole).scaleb(-digits)

    expected = {}
    for (procedure, physician, material), quantity in used.items():
        n, price = done[procedure, physician], prices[material]
        usual = n * Fraction(everybody[procedure, material]) / all_done[procedure]
        extra = None if price is None else shown((Fraction(quantity) - usual) * Fraction(price), 2)
        expected[procedure, physician, material] = (n, Decimal(quantity), shown(usual, 3), extra)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in jobs.physician_material_use(spark, source).collect()} == expected
    assert expected


def test_report_fault_impact(spark, source):
    """Each fault is mended in plain Python and the whole report computed again."""
    names = ["surgeries", "charges", "services", "stock_moves", "stock_requests", "materials", "payers", "patients", "providers", "service_orders"]
    stored = parquet_tables(spark, source)
    rows = {n: stored.table(n).collect() for n in names}
    upper = lambda x: x and x.strip().upper()
    mended = {
        "repeated_charges": ("charges", lambda r: list(dict.fromkeys(r))),
        "repeated_moves": ("stock_moves", lambda r: list(dict.fromkeys(r))),
        "missing_price": ("charges", lambda r: [(*x[:7], x.unit_price if x.price is None else x.price, *x[8:]) for x in r]),
        "label_spelling": ("services", lambda r: [tuple(upper(v) if c == "label" else v for c, v in x.asDict().items()) for x in r]),
        "move_spelling": ("stock_moves", lambda r: [tuple(upper(v) if c == "op_type" else v for c, v in x.asDict().items()) for x in r]),
    }
    assert SCHEMAS["charges"].names.index("price") == 7

    def report(faults):
        tables = {n: stored.table(n) for n in names}
        for name in {mended[f][0] for f in faults}:
            changed = rows[name]
            for f in faults:
                if mended[f][0] == name:
                    changed = mended[f][1](changed)
            tables[name] = spark.createDataFrame(changed, SCHEMAS[name])
        return {case_of(r): (r.net_revenue, r.materials, r.total_gain) for r in case_profitability_frame(frames(spark, tables)).collect()}

    before = report([])
    got = {r.fault: tuple(r)[1:] for r in jobs.report_fault_impact(spark, source).collect()}
    assert set(got) == {*mended, "all"}
    for fault, values in got.items():
        # Moves lose their repeats before their spelling is mended.
        after = report(list(mended) if fault == "all" else [fault])
        assert values == (sum(after[k][2] != before[k][2] for k in before), *(sum(after[k][i] - before[k][i] for k in before) for i in range(3)))


def test_fault_impact_without_cases(spark, data_dir):
    from casecost.params import Period

    rows = jobs.report_fault_impact(spark, str(data_dir / "odd"), Period(date(1990, 1, 1), date(1990, 1, 2))).collect()
    assert len(rows) == 6 and not any(any(tuple(r)[1:]) for r in rows)


def test_case_gain_effects(spark, source):
    cases = case_profitability_frame(parquet_tables(spark, source)).select(*FACTORS, "total_gain").collect()
    levels = sorted({(f, r[f]) for r in cases for f in FACTORS}, key=str)
    at = {level: i + 1 for i, level in enumerate(levels)}
    x = np.zeros((len(cases), len(levels) + 1))
    x[:, 0] = 1
    for i, r in enumerate(cases):
        x[i, [at[f, r[f]] for f in FACTORS]] = 1
    y = np.array([float(r.total_gain) for r in cases])
    penalty = np.diag([0.0] + [10.0] * len(levels))
    base, *effects = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    got = {(r.factor, r.level): tuple(r)[2:] for r in jobs.case_gain_effects(spark, source).collect()}
    assert set(got) == {*levels, ("base", None)}
    assert got["base", None] == (len(cases), pytest.approx(y.mean()), pytest.approx(base, rel=1e-5))
    for level, effect in zip(levels, effects, strict=True):
        own = y[x[:, at[level]] == 1]
        assert got[level] == (len(own), pytest.approx(own.mean()), pytest.approx(effect, rel=1e-5, abs=1e-3))


def test_gain_effects_of_few_cases(spark):
    schema = "physician string, payer string, procedure string, total_gain decimal(38,11)"
    assert gain_effects(spark.createDataFrame([], schema)).collect() == []
    rows = [("null", None, "a", Decimal(7)), (None, None, "a", Decimal(7))]
    got = {(r.factor, r.level): r.effect for r in gain_effects(spark.createDataFrame(rows, schema)).collect()}
    assert got.pop(("base", None)) == pytest.approx(7) and set(got) == {("physician", None), ("physician", "null"), ("payer", None), ("procedure", "a")}
    assert all(abs(e) < 1e-6 for e in got.values())


def test_case_revenue_forecast(spark, data_dir):
    source, cutoff = str(data_dir / "sf0.01"), datetime(2025, 7, 1)
    cases = case_profitability_frame(parquet_tables(spark, source)).collect()
    rows = jobs.case_revenue_forecast(spark, source).collect()
    assert {(*case_of(r), r.started_at, r.actual_revenue) for r in rows} == {(*case_of(r), r.started_at, r.net_revenue) for r in cases if r.started_at >= cutoff}
    usual = float(median(r.net_revenue for r in cases if r.started_at < cutoff))
    actual = [float(r.actual_revenue) for r in rows]
    assert sum(abs(r.forecast_revenue - a) for r, a in zip(rows, actual, strict=True)) < sum(abs(usual - a) for a in actual)


def test_later_charges_change_no_forecast(spark, data_dir):
    t, cutoff = parquet_tables(spark, str(data_dir / "sf0.001")), date(2025, 1, 1)
    later = F.col("executed_at") >= F.lit(cutoff).cast("timestamp_ntz")
    dearer = t.charges.withColumn("price", F.when(later, F.col("price") + 1000).otherwise(F.col("price")).cast("decimal(14,4)"))
    names = ["surgeries", "services", "payers", "providers"]
    changed = frames(spark, {n: t.table(n) for n in names} | {"charges": dearer})
    first, second = ({case_of(r): (r.forecast_revenue, r.actual_revenue) for r in case_revenue_forecast(x, cutoff).collect()} for x in (t, changed))
    assert {k: v[0] for k, v in first.items()} == {k: v[0] for k, v in second.items()} and first != second


def test_forecast_without_past_cases(spark, data_dir):
    rows = jobs.case_revenue_forecast(spark, str(data_dir / "odd"), date(2000, 1, 1)).collect()
    assert rows and all(r.forecast_revenue == 0 for r in rows)
