"""Streams stopped and restarted over arriving files give the batch result."""

import pytest
from pyspark.sql import functions as F

from casecost import jobs
from casecost.schemas import SCHEMAS, TABLES
from casecost.sources.tables import SchemaMismatch
from casecost.streaming import jobs as streaming_jobs
from casecost.streaming.keyed import KeyedTable, read_table_stream


def _landing(spark, data_dir, tmp_path, name, parts):
    """A source folder where ``name`` arrives as ``parts`` files, the others as they stand."""
    src = tmp_path / "src"
    full = spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
    pieces = full.withColumn("_part", F.monotonically_increasing_id() % parts)
    for other in TABLES:
        if other != name:
            spark.read.parquet(str(data_dir / "sf0.001" / f"{other}.parquet")).write.parquet(str(src / f"{other}.parquet"))
    return str(src), full, pieces


def _arrive(pieces, src, name, part):
    pieces.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(f"{src}/{name}.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_buckets_resume_without_loss_or_double_count(spark, data_dir, tmp_path):
    src, _, pieces = _landing(spark, data_dir, tmp_path, "charges", 3)
    root = str(tmp_path / "stream")
    _arrive(pieces, src, "charges", 0)
    streaming_jobs.streaming_order_buckets(spark, src, root=root)
    _arrive(pieces, src, "charges", 1)
    _arrive(pieces, src, "charges", 2)
    again = streaming_jobs.streaming_order_buckets(spark, src, root=root, max_files_per_trigger=1)
    assert _same(again, jobs.billing_buckets(spark, src))
    # a run with nothing new changes nothing
    assert _same(streaming_jobs.streaming_order_buckets(spark, src, root=root), again)


def test_dedup_drops_repeats_across_restarts(spark, data_dir, tmp_path):
    src, full, pieces = _landing(spark, data_dir, tmp_path, "charges", 2)
    root = str(tmp_path / "dedup")
    _arrive(pieces, src, "charges", 0)
    streaming_jobs.streaming_charge_dedup(spark, src, root=root)
    _arrive(pieces, src, "charges", 1)
    _arrive(pieces, src, "charges", 0)  # the first batch posted again, much later
    out = streaming_jobs.streaming_charge_dedup(spark, src, root=root)
    assert _same(out, full.distinct())


def test_net_materials_stream(spark, data_dir, tmp_path):
    src, _, pieces = _landing(spark, data_dir, tmp_path, "stock_moves", 2)
    root = str(tmp_path / "mats")
    _arrive(pieces, src, "stock_moves", 1)
    streaming_jobs.streaming_net_materials(spark, src, root=root)
    _arrive(pieces, src, "stock_moves", 0)
    out = streaming_jobs.streaming_net_materials(spark, src, root=root)
    assert _same(out, jobs.net_materials(spark, src))


def test_late_alerts_are_not_repeated(spark, data_dir, tmp_path):
    src, _, pieces = _landing(spark, data_dir, tmp_path, "charges", 2)
    root = str(tmp_path / "late")
    _arrive(pieces, src, "charges", 0)
    first = streaming_jobs.streaming_late_charge_alerts(spark, src, root=root).count()
    _arrive(pieces, src, "charges", 1)
    out = streaming_jobs.streaming_late_charge_alerts(spark, src, root=root)
    assert out.count() >= first
    expected = streaming_jobs.late_charge_stream(spark.read.parquet(f"{src}/charges.parquet"),
                                                spark.read.parquet(f"{src}/admissions.parquet"))
    assert _same(out, expected)


def test_lines_a_microsecond_apart_are_both_passed_on(spark, data_dir, tmp_path):
    """The second line is made up for the test."""
    src = str(tmp_path / "source")
    line = spark.read.parquet(str(data_dir / "sf0.001/charges.parquet")).filter("executed_at is not null").limit(1)
    line = spark.createDataFrame(line.collect(), line.schema)
    line.write.parquet(f"{src}/charges.parquet")
    later = line.withColumn("executed_at", F.expr("executed_at + interval 0.000001 second"))
    run = lambda: streaming_jobs.streaming_charge_dedup(spark, src, root=str(tmp_path / "stream")).count()
    assert run() == 1
    line.union(later).write.mode("append").parquet(f"{src}/charges.parquet")
    assert run() == 2


def test_streams_refuse_tables_without_a_declared_column(spark, data_dir, tmp_path):
    spark.read.parquet(str(data_dir / "sf0.001/charges.parquet")).drop("price").write.parquet(str(tmp_path / "charges.parquet"))
    with pytest.raises(SchemaMismatch, match="price"):
        read_table_stream(spark, str(tmp_path), "charges")
    assert read_table_stream(spark, f"file:{data_dir / 'sf0.001'}", "charges").isStreaming


def test_unfinished_writes_of_a_keyed_table_are_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.write_batch(spark.createDataFrame([(1, "a")], "k long, v string"), 0)
    (tmp_path / "epoch=000000000001-stopped").mkdir()
    (tmp_path / "_snapshots" / "through=000000000000-stopped").mkdir(parents=True)
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    table.write_batch(spark.createDataFrame([(1, "b")], "k long, v string"), 1)
    table.write_batch(spark.createDataFrame([(1, "b")], "k long, v string"), 1)
    table.compact()
    assert [tuple(r) for r in table.read().collect()] == [(1, "b")]


def test_keyed_table_compaction_keeps_the_latest_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "keyed"), ["k"])
    table.write_batch(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string"), 0)
    table.write_batch(spark.createDataFrame([(1, "a2")], "k long, v string"), 1)

    def order(r):
        return (r[0] is None, r[0] or 0)

    before = sorted((tuple(r) for r in table.read().collect()), key=order)
    table.compact()
    table.write_batch(spark.createDataFrame([(2, "b3"), (None, "n3")], "k long, v string"), 2)
    after = sorted((tuple(r) for r in table.read().collect()), key=order)
    assert before == [(1, "a2"), (2, "b"), (None, "n")]
    assert after == [(1, "a2"), (2, "b3"), (None, "n3")]


def test_case_billing_refresh_across_arrivals_equals_batch(spark, data_dir, tmp_path):
    from casecost.plans import reports
    from casecost.sources.tables import parquet_tables
    from casecost.streaming.refresh import OUTPUT_COLUMNS

    src = tmp_path / "src"
    streamed = ["surgeries", "charges", "stock_moves"]
    pieces = {}
    for name in TABLES:
        df = spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
        if name in streamed:
            pieces[name] = df.withColumn("_part", F.monotonically_increasing_id() % 3)
            # the landing folder exists before anything has arrived
            spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(src / f"{name}.parquet"))
        else:
            df.write.parquet(str(src / f"{name}.parquet"))
    root = str(tmp_path / "refresh")
    # charges first, surgeries and stock movements later and in another order
    arrivals = [[("charges", 0), ("charges", 1)], [("surgeries", 2), ("stock_moves", 0)],
                [("surgeries", 0), ("surgeries", 1), ("charges", 2)], [("stock_moves", 1), ("stock_moves", 2)]]
    for step in arrivals:
        for name, part in step:
            _arrive(pieces[name], str(src), name, part)
        out = streaming_jobs.streaming_case_billing_refresh(spark, str(src), root=root)
    expected = reports.case_billing_frame(parquet_tables(spark, str(src))).select(*OUTPUT_COLUMNS)
    assert out.count() == expected.count()
    assert _same(out, expected)
