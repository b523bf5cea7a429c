"""Physical plans: native expressions only, no pair-producing joins, filters
pushed into the scans and only the needed columns read."""

import contextlib
import io
import re
from datetime import date

import pytest

from casecost.params import Months, Period
from casecost.plans import reports
from casecost.sources.tables import parquet_tables

MAY = Period(date(2025, 5, 1), date(2025, 5, 31))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return parquet_tables(spark, str(data_dir / "sf0.001"))


@pytest.mark.parametrize("build", [
    lambda t: reports.case_billing(t, MAY),
    lambda t: reports.case_profitability(t, MAY),
    lambda t: reports.admission_margin(t, MAY),
    lambda t: reports.case_billing_frame(t, Months()),
    lambda t: reports.admission_margin_summary(t, MAY),
], ids=["case_billing", "case_profitability", "admission_margin", "monthly_case_billing", "margin_summary"])
def test_no_python_and_no_pair_joins(tables, build):
    plan = plan_of(build(tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def _scans(plan: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"/{table}.parquet" in b]


def test_period_filters_reach_the_scans(tables):
    plan = plan_of(reports.case_billing(tables, MAY))
    charges = _scans(plan, "charges")
    assert any("GreaterThanOrEqual(executed_at,2025-05-01T00:00)" in s and "LessThanOrEqual(executed_at,2025-05-31T00:00)" in s
               for s in charges)
    assert any("GreaterThanOrEqual(started_at,2025-05-01T00:00)" in s for s in _scans(plan, "surgeries"))
    assert any("GreaterThanOrEqual(moved_at,2025-05-01T00:00)" in s for s in _scans(plan, "stock_moves"))
    # insured services read all history, but only type S lines
    assert any("EqualTo(service_type,S)" in s and "executed_at" not in s.split("PushedFilters")[1].split("\n")[0]
               for s in charges)


def test_scans_read_only_needed_columns(tables):
    plan = plan_of(reports.case_billing(tables, MAY))
    for scan in _scans(plan, "charges"):
        read = scan.split("ReadSchema: ")[1].split("\n")[0]
        assert "unit_price" not in read
    for scan in _scans(plan, "services"):
        assert "fee" not in scan.split("ReadSchema: ")[1].split("\n")[0]


def test_catalogue_lookups_are_broadcast(tables):
    plan = plan_of(reports.case_billing(tables, MAY))
    assert plan.count("BroadcastHashJoin") >= 4


@pytest.fixture()
def no_size_broadcasts(spark):
    """Plan as on a cluster: only explicitly checked lookups are broadcast."""
    prior = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prior)


def test_large_bucket_plan_shuffles_charge_lines_once(tables, no_size_broadcasts):
    from casecost.operators import billing

    plan = plan_of(billing.billing_buckets(tables.charges, tables.lookup("services"), tables.surgeries))
    physical = plan.split("\n\n")[0]
    # one exchange for charge lines, one for the per-order code sets; the
    # per-order sums reuse the join's partitioning
    assert len(re.findall(r"(?<!Broadcast)Exchange", physical)) == 2


def test_net_materials_aggregates_before_the_requisition_join(tables, no_size_broadcasts):
    from casecost.operators import materials

    plan = plan_of(materials.net_materials(tables.stock_moves, tables.stock_requests, tables.lookup("materials")))
    physical = plan.split("\n\n")[0]
    assert len(re.findall(r"(?<!Broadcast)Exchange", physical)) == 3
    assert physical.index("SortMergeJoin") < physical.rindex("HashAggregate")
