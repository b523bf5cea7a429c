"""Every query with reference SQL returns what DuckDB returns over the same files."""

import pytest

from casecost import jobs
from casecost.streaming import jobs as streaming_jobs
from oracle import LIBRARY, compare

SQL_FILES = sorted(p.relative_to(LIBRARY).as_posix() for p in LIBRARY.glob("*/*.sql"))
STREAM_AS_BATCH = {
    "streaming_order_buckets": "operators/billing_buckets.sql",
    "streaming_daily_charges": "operators/daily_billing_totals.sql",
}
CASES = [(p.split("/")[-1][:-4], p) for p in SQL_FILES] + sorted(STREAM_AS_BATCH.items())


def _job(name):
    return getattr(jobs, name, None) or getattr(streaming_jobs, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, tmp_path, folder, name, sql):
    source = str(data_dir / folder)
    kwargs = {"root": str(tmp_path / "stream")} if name.startswith("streaming_") else {}
    df = _job(name)(spark, source, **kwargs)
    problem = compare(df, source, (LIBRARY / sql).read_text(), ordered=False)
    assert problem is None, problem
