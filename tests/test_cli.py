"""The command-line runner."""

import pytest

from casecost.__main__ import available, main
from casecost.jobs import case_bucket_billing


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "case_billing" in listed and "streaming_order_buckets" in listed
    assert set(listed) == set(available())


def test_runs_a_job_for_a_period(spark, data_dir, tmp_path):
    out = str(tmp_path / "buckets")
    main(["billing_buckets", str(data_dir / "sf0.001"), "--start", "2025-01-01", "--end", "2025-06-30", "--output", out])
    written = spark.read.parquet(out)
    assert written.columns[:3] == ["admission_id", "order_no", "order_series"] and written.count() > 0


def test_levy_rules_and_storage(spark, data_dir, tmp_path):
    source, out, store = str(data_dir / "sf0.001"), str(tmp_path / "out"), str(tmp_path / "store")
    name = _billed_physician(spark, source)
    main(["case_profitability", source, "--levy-name", name, "--rule", "revenue_tax_rate=0.2", "--storage", store, "--output", out])
    levied = spark.read.parquet(out).filter("anesthesia_levy > 0")
    assert levied.count() > 0 and len(list((tmp_path / "store").iterdir())) == 1
    with pytest.raises(SystemExit):
        main(["billing_buckets", source, "--levy-name", name])
    with pytest.raises(SystemExit):
        main(["case_profitability", source, "--rule", "no_such_rule=1"])


def _billed_physician(spark, source):
    """A physician with billed anesthesia."""
    billed = case_bucket_billing(spark, source).filter("anesthesia > 0").orderBy("physician").first()
    return billed.physician.strip().upper()
