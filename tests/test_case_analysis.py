"""Analyses of cases, orders and lines, each worked out row by row in plain Python."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from casecost import jobs
from casecost.operators.rooms import operating_room_load
from casecost.params import Period
from test_stay_totals import read, stay_number

LABELS = {"PERNOITE", "VALOR HOSPITAL", "ANESTESISTA", "CNV", "ANEST_12%", "IMPOST_14,33%", "IMPOST_16,5%"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return str(data_dir / request.param)


def case_of(r):
    return r.admission_id, r.patient_id, r.order_series, r.order_no


def load_by_day(surgeries):
    """Day -> (peak, since, busy hours, case hours), following all cases through every moment of change."""
    spans = defaultdict(list)
    for case, start, end in surgeries:
        if end is not None and start < end:
            spans[case].append((start, end))
    changes = Counter()
    for own in spans.values():
        end = datetime.min
        for a, b in sorted(own):
            if b > end:
                changes[max(a, end)] += 1
                changes[b] -= 1
                end = b
    for t in list(changes):  # every midnight is a moment too
        changes[datetime(t.year, t.month, t.day)] += 0
        changes[datetime(t.year, t.month, t.day) + timedelta(days=1)] += 0
    for i in range((max(changes) - min(changes)).days if changes else 0):
        changes[datetime.combine(min(changes), datetime.min.time()) + timedelta(days=i)] += 0
    days, cases, moments = {}, 0, sorted(changes)
    for t, following in zip(moments, moments[1:], strict=False):
        cases += changes[t]
        if cases:
            peak, since, busy, whole = days.get(t.date(), (0, None, 0, 0))
            hours = (following - t) / timedelta(hours=1)
            days[t.date()] = (*((cases, t) if cases > peak else (peak, since)), busy + hours, whole + cases * hours)
    return days


def same_load(rows, expected):
    got = {r.day: (r.peak_cases, r.peak_at, r.busy_hours, r.case_hours) for r in rows}
    assert set(got) == set(expected)
    for day, (peak, since, *hours) in expected.items():
        assert got[day][:2] == (peak, since) and got[day][2:] == pytest.approx(hours)


def test_operating_room_load(spark, source):
    rows = [(case_of(r), r.started_at, r.ended_at) for r in read(spark, source, "surgeries")]
    same_load(jobs.operating_room_load(spark, source).collect(), load_by_day(rows))


def test_load_over_midnight_and_back_to_back(spark):
    """Records made up for the test: over midnights, touching, repeated, reversed and open."""
    at = lambda day, hour: datetime(2024, 3, day, hour)
    rows = [(1, at(1, 22), at(3, 2)), (2, at(2, 5), at(2, 6)), (3, at(2, 6), at(2, 7)), (3, at(2, 6), at(2, 7)), (4, at(5, 3), at(5, 3)), (5, at(6, 3), at(6, 1)), (6, at(7, 1), None)]
    table = spark.createDataFrame([(c, c, 1, None, a, b) for c, a, b in rows], "admission_id long, patient_id long, order_series long, order_no long, started_at timestamp_ntz, ended_at timestamp_ntz")
    got = {r.day.day: tuple(r)[1:] for r in operating_room_load(table).collect()}
    assert got == {1: (1, at(1, 22), 2.0, 2.0), 2: (2, at(2, 5), 24.0, 26.0), 3: (1, at(3, 0), 2.0, 2.0)}


def test_case_material_costs(spark, source):
    started = {}
    for r in read(spark, source, "surgeries"):
        started[case_of(r)] = min(started.get(case_of(r), r.started_at), r.started_at)
    stays = defaultdict(list)
    for case, at in started.items():
        stays[case[:2]].append((at, *((x is not None, x or 0) for x in case[2:]), case))
    prices = {r.material_id: r.avg_price for r in read(spark, source, "materials")}
    requests = {(r.request_series, r.request_no): (stay_number(r.admission_ref), r.patient_id) for r in read(spark, source, "stock_requests")}
    found = {case: [0, Decimal(0)] for case in started}
    for m in read(spark, source, "stock_moves"):
        sign, stay = {"S2": 1, "E4": -1}.get(m.op_type), requests.get((m.request_series, m.request_no))
        if sign is None or m.material_id not in prices or stay not in stays:
            continue
        cases = sorted(stays[stay])
        begun = [c[0] for c in cases if m.moved_at is not None and c[0] <= m.moved_at]
        case = next(c for c in cases if c[0] == (max(begun) if begun else cases[0][0]))[-1]
        found[case][0] += 1
        if None not in (m.quantity, prices[m.material_id]):
            found[case][1] += sign * m.quantity * prices[m.material_id]
    got = {case_of(r): (r.started_at, r.moves, r.materials) for r in jobs.case_material_costs(spark, source).collect()}
    assert got == {case: (started[case], *sums) for case, sums in found.items()}


@pytest.mark.parametrize(("share", "least"), [("0.8", 10), ("0.3", 2)])
def test_missed_charges(spark, source, share, least):
    orders, billed = defaultdict(set), defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in read(spark, source, "surgeries"):
        if None not in (r.order_series, r.order_no):
            orders[r.service_type, r.service_code].add((r.order_series, r.order_no))
    for r in read(spark, source, "charges"):
        sums = billed[(r.order_series, r.order_no), (r.service_type, r.service_code)]
        sums[0] += r.quantity or 0
        sums[1] += (r.quantity or 0) * (r.price or 0)
    services = defaultdict(dict)
    for (order, service), (quantity, amount) in billed.items():
        if quantity > 0:
            services[order][service] = amount
    expected = {}
    for procedure, own in orders.items():
        counts = Counter(s for o in own for s in services[o])
        for service, n in counts.items():
            if len(own) >= least and n >= Decimal(share) * len(own):
                usual = float(sum(services[o].get(service, 0) for o in own)) / n
                expected |= {(*procedure, *o, *service): (len(own), n, usual) for o in own if service not in services[o]}
    got = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.missed_charges(spark, source, Decimal(share), least).collect()}
    assert set(got) == set(expected) and (least > 2 or got)
    assert all(got[k][:2] == v[:2] and got[k][2] == pytest.approx(v[2]) for k, v in expected.items())


def test_monthly_charge_reconciliation(spark, source):
    labels = {(r.service_type, r.service_code): r.label for r in read(spark, source, "services")}
    months, codes = defaultdict(set), set()
    for r in read(spark, source, "surgeries"):
        if None not in (r.order_series, r.order_no):
            months[r.admission_id, r.order_series, r.order_no].add(r.started_at.date().replace(day=1))
            codes.add((r.order_series, r.order_no, r.service_code))
    lines, money = Counter(), defaultdict(Decimal)
    charges = read(spark, source, "charges")
    for r in charges:
        month = r.executed_at and r.executed_at.date().replace(day=1)
        own = months.get((r.admission_id, r.order_series, r.order_no))
        buckets = (labels.get((r.service_type, r.service_code)) in LABELS) + ((r.order_series, r.order_no, r.service_code) in codes)
        status = "undated" if month is None else "unpriced" if None in (r.quantity, r.price) else "no_case" if not own else "other_month" if month not in own else ("no_bucket", "once", "twice")[buckets]
        lines[month, status] += 1
        money[month, status] += (r.quantity or 0) * (r.price or 0)
    got = {(r.month, r.status): (r.lines, r.amount) for r in jobs.monthly_charge_reconciliation(spark, source).collect()}
    assert got == {k: (n, money[k]) for k, n in lines.items()}
    assert sum(n for n, _ in got.values()) == len(charges)


def test_cost_and_gain_drivers(spark, source):
    from casecost.plans.reports import case_profitability_frame
    from casecost.sources.tables import parquet_tables

    years = [Period(date(y, 1, 1), date(y, 12, 31), whole_end_day=True) for y in (2024, 2025)]
    sums = [defaultdict(lambda: [0] * 7) for _ in years]
    for of_year, period in zip(sums, years, strict=True):
        for r in case_profitability_frame(parquet_tables(spark, source), period).collect():
            own = (1, r.total_gain, r.net_revenue, r.materials, r.hygiene_fee + r.tax, r.total_gain < 0, r.total_costs)
            of_year[r.procedure] = [a + b for a, b in zip(of_year[r.procedure], own, strict=True)]
    costs = {r.procedure: r for r in jobs.case_cost_drivers(spark, source, years[0]).collect()}
    assert set(costs) == set(sums[0])
    for procedure, (n, gain, _, materials, _, losses, total) in sums[0].items():
        r = costs[procedure]
        assert (r.cases, r.loss_cases, r.total_gain, r.total_costs) == (n, losses, gain, total)
        assert r.materials_share == pytest.approx(float(materials / total)) and r.materials_share + r.hygiene_share + r.tax_share == pytest.approx(1)
    got = {r.procedure: tuple(r)[1:] for r in jobs.gain_change_drivers(spark, source, *years).collect()}
    assert set(got) == set(sums[0]) | set(sums[1])
    for procedure, (n0, n1, change, *effects) in got.items():
        (m0, g0, r0, m_0, f0, *_), (m1, g1, r1, m_1, f1, *_) = (s[procedure] for s in sums)
        exact = [(n1 - n0) * g0 / n0, r1 - n1 * r0 / n0, n1 * m_0 / n0 - m_1, n1 * f0 / n0 - f1] if n0 else [g1, 0, 0, 0]
        assert (n0, n1) == (m0, m1) and abs(sum(effects) - change) <= Decimal("0.03")
        assert all(abs(a - Decimal(b)) <= Decimal("0.00501") for a, b in zip((change, *effects), (g1 - g0, *exact), strict=True))
    assert all(not any(tuple(r)[3:]) for r in jobs.gain_change_drivers(spark, source, years[0], years[0]).collect())
