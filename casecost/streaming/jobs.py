"""Streaming jobs: keep billing figures current as rows arrive.

Each job reads its fact table as a stream of Parquet files in arrival order,
joins the catalogue and header tables as they stand, and runs with
``trigger(availableNow=True)``: it processes everything that has arrived and
stops, and a later run resumes from its checkpoint with the new files only.
``max_files_per_trigger`` splits a large backlog into bounded micro-batches.
Aggregates keep all keys in state (no watermark), so a line posted months
late still updates its group; state lives in RocksDB. Checkpoints and
outputs sit under ``root`` (default: the session's shared work folder, one
folder per source and parameter set).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from casecost.functions.expressions import duration_days, line_amount, signed_amount, try_int
from casecost.operators import billing
from casecost.operators.materials import priced_move_types
from casecost.params import ALL_TIME, FIXED_BUCKETS, MONEY_SUM
from casecost.sources.tables import parquet_tables
from casecost.sources.workspace import streamed_version, work_path
from casecost.streaming.keyed import KeyedTable, read_table_stream, use_rocksdb_state

BUCKETS = ["overnight", "hospital", "anesthesia", "surgery"]
ORDER_GROUP = ["admission_id", "order_no", "order_series"]


#: The tables each job reads as streams, where that isn't the charges alone.
STREAMED = {"net_materials": ("stock_moves",), "case_billing": ("surgeries", "charges", "stock_moves")}


def _root(spark: SparkSession, root: str | None, job: str, source_dir: str, *parts: object) -> str:
    if root:
        return root
    tag = hashlib.sha1("|".join(map(str, [streamed_version(spark, source_dir, STREAMED.get(job, ("charges",))), *parts])).encode()).hexdigest()[:12]
    return work_path(spark, "streams", f"{job}_{tag}")


def start_keyed(agg: DataFrame, table: KeyedTable, checkpoint: str) -> StreamingQuery:
    """Start an aggregating stream that upserts changed groups into ``table``
    and stops once it has processed everything that has arrived."""
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(table.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_keyed(agg: DataFrame, table: KeyedTable, checkpoint: str) -> None:
    """Run an aggregating stream to the end of its input, upserting changed
    groups, and compact the table when many epochs have piled up."""
    start_keyed(agg, table, checkpoint).awaitTermination()
    table.compact_after()


def run_append(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Run an appending stream to the end of its input into a Parquet table.

    The file sink records committed batches, so a restarted stream neither
    repeats nor loses rows.
    """
    q = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def order_bucket_stream(charges: DataFrame, services: DataFrame, surgeries: DataFrame, period=ALL_TIME) -> DataFrame:
    """Streaming aggregate of the four buckets per admission and order."""
    lines = period.restrict(charges, "executed_at").join(billing.labels_of(services), billing.SERVICE_KEY, "left")
    flagged = lines.join(billing.surgical_codes_by_order(surgeries), billing.ORDER_KEY, "left").withColumn(
        "_is_surgery", F.coalesce(F.array_contains("_surgical_codes", F.col("service_code")), F.lit(False))
    ).withColumn("_amount", line_amount())
    sums = [F.sum(F.when(F.col("label") == F.lit(label), F.col("_amount"))).alias(name)
            for name, label in FIXED_BUCKETS.items()]
    sums.append(F.sum(F.when(F.col("_is_surgery"), F.col("_amount"))).alias("surgery"))
    return flagged.groupBy(*ORDER_GROUP).agg(*sums)


def streaming_order_buckets(spark: SparkSession, source_dir: str, period=ALL_TIME, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Billing buckets per admission and order, maintained from the charge stream."""
    use_rocksdb_state(spark)
    base = _root(spark, root, "order_buckets", source_dir, period)
    t = parquet_tables(spark, source_dir)
    charges = read_table_stream(spark, source_dir, "charges", max_files_per_trigger)
    agg = order_bucket_stream(charges, t.lookup("services"), t.surgeries, period)
    table = KeyedTable(spark, f"{base}/table", ORDER_GROUP)
    run_keyed(agg, table, f"{base}/checkpoint")
    return table.read().select(
        *ORDER_GROUP, *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in BUCKETS]
    )


def net_material_stream(moves: DataFrame, requests: DataFrame, materials: DataFrame, period=ALL_TIME) -> DataFrame:
    """Streaming aggregate of net material cost per stay."""
    priced = (
        priced_move_types(period.restrict(moves, "moved_at"))
        .join(materials.select("material_id", "avg_price"), "material_id", "inner")
        .join(requests.select("request_series", "request_no", try_int("admission_ref").alias("admission_id"),
                              "patient_id"), ["request_series", "request_no"], "inner")
    )
    return priced.groupBy("admission_id", "patient_id").agg(
        F.sum(signed_amount("op_type", "quantity", "avg_price")).alias("materials")
    )


def streaming_net_materials(spark: SparkSession, source_dir: str, period=ALL_TIME, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Net material cost per stay, maintained from the stock movement stream."""
    use_rocksdb_state(spark)
    base = _root(spark, root, "net_materials", source_dir, period)
    t = parquet_tables(spark, source_dir)
    agg = net_material_stream(read_table_stream(spark, source_dir, "stock_moves", max_files_per_trigger), t.stock_requests,
                              t.lookup("materials"), period)
    table = KeyedTable(spark, f"{base}/table", ["admission_id", "patient_id"])
    run_keyed(agg, table, f"{base}/checkpoint")
    return table.read().select("admission_id", "patient_id", F.col("materials").cast(MONEY_SUM).alias("materials"))


def daily_charge_stream(charges: DataFrame) -> DataFrame:
    return (
        charges.filter(F.col("executed_at").isNotNull())
        .groupBy(F.col("executed_at").cast("date").alias("day"), "service_type")
        .agg(
            F.count("*").alias("lines"),
            F.sum(line_amount()).alias("amount"),
            F.count(F.when(F.col("quantity") < 0, True)).alias("reversal_lines"),
        )
    )


def streaming_daily_charges(spark: SparkSession, source_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running lines and amounts per execution day and service type."""
    use_rocksdb_state(spark)
    base = _root(spark, root, "daily_charges", source_dir)
    agg = daily_charge_stream(read_table_stream(spark, source_dir, "charges", max_files_per_trigger))
    table = KeyedTable(spark, f"{base}/table", ["day", "service_type"])
    run_keyed(agg, table, f"{base}/checkpoint")
    return table.read().select(
        "day", "service_type", "lines",
        F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"), "reversal_lines",
    )


def streaming_charge_dedup(spark: SparkSession, source_dir: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct charge line passed on once; later exact repeats are dropped.

    The seen rows are kept in state across restarts, with no time bound, so
    a repeat is dropped however late it arrives.
    """
    use_rocksdb_state(spark)
    base = _root(spark, root, "charge_dedup", source_dir)
    charges = read_table_stream(spark, source_dir, "charges", max_files_per_trigger)
    run_append(first_arrivals(charges), f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's values as text, as a compact identity for exact repeats.

    Values become text one by one, which keeps every digit of a timestamp; nulls
    stay distinct from empty text.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns])), 256)


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Each distinct row the first time it arrives.

    Seen rows are remembered by their 32-byte digest rather than their full
    values, which keeps the unbounded state of an all-history deduplication
    small.
    """
    return rows.withColumn("_row_digest", row_digest(rows)).dropDuplicates(["_row_digest"]).drop("_row_digest")


LATE_AFTER_HOURS = 720


def late_charge_stream(charges: DataFrame, admissions: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Charge lines executed more than ``hours`` after their stay's discharge."""
    stays = admissions.filter(F.col("discharged_at").isNotNull()).select("admission_id", "discharged_at")
    late = F.col("executed_at") > F.col("discharged_at") + F.expr(f"INTERVAL {int(hours)} HOURS")
    days = duration_days("discharged_at", "executed_at")
    return charges.join(stays, "admission_id", "inner").filter(late).select(
        "admission_id", "order_series", "order_no", "service_code", "executed_at", "discharged_at",
        days.alias("days_late"),
    )


def streaming_late_charge_alerts(spark: SparkSession, source_dir: str, root: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts for charge lines posted more than 30 days after discharge."""
    base = _root(spark, root, "late_charges", source_dir)
    t = parquet_tables(spark, source_dir)
    alerts = late_charge_stream(read_table_stream(spark, source_dir, "charges", max_files_per_trigger), t.admissions)
    run_append(alerts, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def streaming_case_billing_refresh(spark: SparkSession, source_dir: str, period=ALL_TIME,
                                   root: str | None = None) -> DataFrame:
    from casecost.streaming.refresh import case_billing_refresh

    return case_billing_refresh(spark, source_dir, period, _root(spark, root, "case_billing", source_dir, period))
