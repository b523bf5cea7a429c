"""Totals per stay and the reports built on them, worked out row by row in plain Python."""

from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal

import pytest

from casecost import jobs
from casecost.params import ALL_TIME, Period
from oracle import normalised

HALF_YEAR = Period(date(2024, 7, 1), date(2024, 12, 31), whole_end_day=True)
FIRST, AFTER = datetime(2024, 7, 1), datetime(2025, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return str(data_dir / request.param)


def read(spark, source, name):
    return spark.read.parquet(f"{source}/{name}.parquet").collect()


def stay_number(text):
    text = (text or "").strip(" \t\n\r\f\v")
    digits = text[1:] if text[:1] in ("+", "-") else text
    if not (digits.isascii() and digits.isdigit()) or not -(2**31) <= int(text) < 2**31:
        return None
    return int(text)


def summed(amounts):
    """Sums by key; None where no amount is known."""
    known = defaultdict(list)
    for key, amount in amounts:
        known[key] += [] if amount is None else [amount]
    return {k: sum(v, Decimal(0)) if v else None for k, v in known.items()}


@pytest.mark.parametrize("period", [ALL_TIME, HALF_YEAR], ids=["all", "half_year"])
def test_net_materials(spark, source, period):
    prices, stays = defaultdict(list), defaultdict(list)
    for r in read(spark, source, "materials"):
        prices[r.material_id].append(r.avg_price)
    for r in read(spark, source, "stock_requests"):
        stays[r.request_series, r.request_no].append((stay_number(r.admission_ref), r.patient_id))
    amounts = []
    for m in read(spark, source, "stock_moves"):
        inside = m.moved_at is not None and (period is ALL_TIME or FIRST <= m.moved_at < AFTER)
        sign = {"S2": 1, "E4": -1}.get(m.op_type)
        if not inside or sign is None or None in (m.material_id, m.request_series, m.request_no):
            continue
        for price in prices[m.material_id]:
            for stay in stays[m.request_series, m.request_no]:
                amounts.append((stay, None if None in (m.quantity, price) else sign * m.quantity * price))
    got = {(r.admission_id, r.patient_id): r.materials for r in jobs.net_materials(spark, source, period).collect()}
    assert got == summed(amounts) and got


def test_insured_services(spark, source):
    labels, plans, names = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in read(spark, source, "services"):
        labels[r.service_type, r.service_code].append(r.label)
    for r in read(spark, source, "payers"):
        names[r.payer_id].append(r.name)
    for r in read(spark, source, "service_orders"):
        plans[r.order_no, r.order_series] += names[r.payer_id] if r.payer_id is not None else []
    lines = []
    for c in read(spark, source, "charges"):
        if c.service_type != "S" or None in (c.service_code, c.order_no, c.order_series):
            continue
        amount = None if None in (c.quantity, c.price) else c.quantity * c.price
        for label in labels["S", c.service_code]:
            for plan in plans[c.order_no, c.order_series]:
                if label not in (None, "PERNOITE", "VALOR HOSPITAL", "ANESTESISTA") and plan not in (None, "PARTICULAR"):
                    lines.append((c.admission_id, c.patient_id, c.order_series, c.order_no, c.service_code, label, plan, amount))
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted((tuple(r) for r in jobs.insured_service_lines(spark, source).collect()), key=key) == sorted(lines, key=key)
    got = {(r.patient_id, r.admission_id): r.insured_services for r in jobs.insured_services(spark, source).collect()}
    assert got == summed(((x[1], x[0]), x[-1]) for x in lines)


def test_case_billing_adds_up_from_its_parts(spark, source):
    """Every case once, in order, with its order's buckets and its stay's totals."""
    buckets = {(r.admission_id, r.order_no, r.order_series): tuple(r[3:]) for r in jobs.billing_buckets(spark, source).collect()}
    materials = {(r.admission_id, r.patient_id): r.materials for r in jobs.net_materials(spark, source).collect()}
    insured = {(r.admission_id, r.patient_id): r.insured_services for r in jobs.insured_services(spark, source).collect()}
    whole = lambda key, found, default: default if None in key else found.get(key, default)
    expected = []
    for r in jobs.case_header(spark, source).collect():
        stay = (r.admission_id, r.patient_id)
        order = whole((r.admission_id, r.order_no, r.order_series), buckets, (Decimal(0),) * 4)
        totals = (whole(stay, materials, None) or Decimal(0), whole(stay, insured, None) or Decimal(0))
        expected.append((*stay, *r[4:], *order, *totals))
    got = [tuple(r) for r in jobs.case_billing(spark, source).collect()]
    assert normalised(got) == normalised(expected)
    first = [(r[0] is not None, r[0] or 0) for r in got]
    assert first == sorted(first)


@pytest.mark.parametrize("period", [ALL_TIME, HALF_YEAR], ids=["all", "half_year"])
def test_charge_totals(spark, source, period):
    labels = {(r.service_type, r.service_code): r.label for r in read(spark, source, "services")}
    amounts = []
    for r in read(spark, source, "charges"):
        if r.executed_at is not None and (period is ALL_TIME or FIRST <= r.executed_at < AFTER):
            key = r.admission_id, r.order_no, r.order_series, r.service_code, labels.get((r.service_type, r.service_code))
            amounts.append((key, None if None in (r.quantity, r.price) else r.quantity * r.price))
    got = {tuple(r)[:5]: r.amount for r in jobs.charge_totals(spark, source, period).collect()}
    assert got == summed(amounts) and got


def test_stay_materials_detail(spark, source):
    prices = {r.material_id: r.avg_price for r in read(spark, source, "materials")}
    stays = {(r.request_series, r.request_no): (stay_number(r.admission_ref), r.patient_id) for r in read(spark, source, "stock_requests")}
    sums, values = defaultdict(lambda: {"S2": Decimal(0), "E4": Decimal(0)}), []
    for m in read(spark, source, "stock_moves"):
        request = m.request_series, m.request_no
        if m.moved_at is None or m.op_type not in ("S2", "E4") or m.material_id not in prices or request not in stays:
            continue
        key, price = (*stays[request], m.material_id), prices[m.material_id]
        sums[key][m.op_type] += m.quantity or 0
        values.append((key, None if None in (m.quantity, price) else m.quantity * price * (1 if m.op_type == "S2" else -1)))
    got = {(r.admission_id, r.patient_id, r.material_id): (r.issued, r.returned, r.net_value) for r in jobs.stay_materials_detail(spark, source).collect()}
    nets = summed(values)
    assert got == {k: (q["S2"], q["E4"], nets[k]) for k, q in sums.items()}
