"""Random small tables: bucket sums equal a brute-force computation, the surgery
flag keeps the row count, and repartitioning the input changes nothing."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casecost.operators import billing
from casecost.params import Period
from casecost.schemas import SCHEMAS

PERIOD = Period(date(2025, 5, 1), date(2025, 5, 31))
SERVICES = [("S", "A", "PERNOITE", None, None), ("S", "B", "VALOR HOSPITAL", None, None),
            ("M", "A", "ANESTESISTA", None, None), ("S", "C", None, None, None), ("S", "D", "pernoite", None, None)]
LABELS = {("S", "A"): "PERNOITE", ("S", "B"): "VALOR HOSPITAL", ("M", "A"): "ANESTESISTA"}
BUCKET = {"PERNOITE": "overnight", "VALOR HOSPITAL": "hospital", "ANESTESISTA": "anesthesia"}

times = st.sampled_from([datetime(2025, 4, 30, 23), datetime(2025, 5, 1), datetime(2025, 5, 31),
                         datetime(2025, 5, 31, 0, 0, 1), None])
charge = st.tuples(
    st.sampled_from([1, 2, None]), st.just(7), st.sampled_from([1, 2]), st.sampled_from([10, 11]),
    st.sampled_from(["S", "M"]), st.sampled_from(["A", "B", "C", "D", "E"]),
    st.sampled_from([None, Decimal("-1"), Decimal("0.5"), Decimal("2")]),
    st.sampled_from([None, Decimal("10"), Decimal("3.3333")]), times, st.none(),
)
surgery = st.tuples(
    st.just(1), st.just(7), st.sampled_from([1, 2, None]), st.sampled_from([10, 11, None]),
    st.sampled_from(["S", "M"]), st.sampled_from(["A", "B", "E"]), st.none(), st.none(), st.none(),
    st.just(datetime(2025, 5, 2)), st.none(),
)


def brute_force(charges, surgeries):
    keys = {(s[3], s[2], s[5]) for s in surgeries if s[2] is not None and s[3] is not None}
    out = defaultdict(lambda: defaultdict(Decimal))
    for c in charges:
        adm, ser, no, typ, code, qty, price, at = c[0], c[2], c[3], c[4], c[5], c[6], c[7], c[8]
        if at is None or not (datetime(2025, 5, 1) <= at <= datetime(2025, 5, 31)):
            continue
        group = out[(adm, no, ser)]
        group["overnight"] += 0
        if qty is None or price is None:
            continue
        amount = qty * price
        label = LABELS.get((typ, code))
        if label:
            group[BUCKET[label]] += amount
        if (no, ser, code) in keys:
            group["surgery"] += amount
    return {k: tuple(v.get(b, Decimal(0)) for b in ("overnight", "hospital", "anesthesia", "surgery")) for k, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(charge, max_size=14), st.lists(surgery, max_size=6))
def test_buckets_match_brute_force(spark, charges, surgeries):
    c = spark.createDataFrame(charges, SCHEMAS["charges"])
    s = spark.createDataFrame(surgeries, SCHEMAS["surgeries"])
    v = spark.createDataFrame(SERVICES, SCHEMAS["services"])
    got = {
        (r["admission_id"], r["order_no"], r["order_series"]): (r["overnight"], r["hospital"], r["anesthesia"], r["surgery"])
        for r in billing.billing_buckets(c.repartition(3), v, s, PERIOD).collect()
    }
    assert got == brute_force(charges, surgeries)
    flagged = billing.flag_surgical_charges(c, s)
    assert flagged.count() == len(charges)


def _episodes_by_union_find(stays):
    """Episodes from every linked pair, joined transitively (quadratic, for tiny inputs)."""
    parent = {s[0]: s[0] for s in stays}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def end(s):
        return s[3] if s[3] is not None and s[3] >= s[2] else s[2]

    for a in stays:
        for b in stays:
            if a[0] != b[0] and a[1] is not None and a[1] == b[1]:
                if a[2] <= b[2] <= end(a) + timedelta(hours=24):
                    parent[find(a[0])] = find(b[0])
    groups = defaultdict(list)
    for s in stays:
        groups[find(s[0])].append(s)
    out = {}
    for members in groups.values():
        for s in members:
            out[s[0]] = (s[1], min(m[0] for m in members), min(m[2] for m in members),
                         max(end(m) for m in members), len(members))
    return out


stay = st.tuples(st.sampled_from([1, 2, None]), st.integers(0, 20), st.sampled_from([None, -5, 0, 3, 30, 60]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(stay, min_size=1, max_size=12))
def test_episode_chains_match_union_find(spark, drawn):
    from casecost.operators import analytics

    base = datetime(2025, 1, 1)
    stays = []
    for i, (patient, start_hours, length) in enumerate(drawn):
        start = base + timedelta(hours=start_hours * 7)
        stays.append((i + 1, patient, start, None if length is None else start + timedelta(hours=length)))
    df = spark.createDataFrame(stays, SCHEMAS["admissions"])
    got = {r["admission_id"]: (r["patient_id"], r["episode_id"], r["episode_start"], r["episode_end"], r["stays"])
           for r in analytics.stay_episode_chains(df).collect()}
    assert got == _episodes_by_union_find(stays)


def test_report_invariants_on_dirty_tables(spark, data_dir):
    from pyspark.sql import functions as F

    from casecost.params import ProfitRules
    from casecost.plans import reports
    from casecost.sources.tables import parquet_tables

    t = parquet_tables(spark, str(data_dir / "odd"))
    key = ["admission_id", "patient_id", "order_series", "order_no"]
    billing_rows = reports.case_billing_frame(t)
    assert billing_rows.count() == billing_rows.select(*key).distinct().count()
    profit = reports.case_profitability_frame(t)
    assert profit.count() == profit.select(*key).distinct().count() == billing_rows.count()
    broken = profit.filter(F.col("total_gain") + F.col("total_costs") != F.col("net_revenue"))
    assert broken.count() == 0
    # the levy is shown but never moves costs or gain
    levied = reports.case_profitability_frame(t, rules=ProfitRules(levy_names=("DR X",)))
    assert levied.select("total_gain").exceptAll(profit.select("total_gain")).count() == 0
