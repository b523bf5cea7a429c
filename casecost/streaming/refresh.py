"""Keep the case billing report of a period current while surgeries, charges
and stock movements arrive.

The report cannot be one streaming query: it joins aggregates of three
streams, and a charge line's surgery flag can change when a surgery arrives
later. Each stream therefore maintains its own compact keyed aggregate:

* case headers per case (from surgeries of the period),
* surgery codes per order (from all surgeries),
* charge totals per admission, order, code and label (charges of the period),
* insured services per stay (all charges),
* net materials per stay (stock movements of the period).

The five streams run side by side. After they have caught up, only the cases touched by the groups
that changed are re-assembled from these aggregates with batch joins (they
are far smaller than the raw streams) and appended as a new epoch of the
report table keyed by case, read as the latest row per case.
Every piece is a checkpointed stream or a versioned table, so a stop at any
point resumes without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.functions.expressions import line_amount
from casecost.operators import billing, cases
from casecost.params import FIXED_BUCKETS, MONEY_SUM
from casecost.sources.workspace import completed, numbered
from casecost.sources.tables import parquet_tables
from casecost.streaming.jobs import net_material_stream, start_keyed
from casecost.streaming.keyed import KeyedTable, read_table_stream, use_rocksdb_state

CASE_KEY = ["admission_id", "patient_id", "order_series", "order_no"]
TOTALS_KEY = ["admission_id", "order_no", "order_series", "service_code", "label"]
CODE_KEY = ["order_no", "order_series", "service_code"]
OUTPUT_COLUMNS = [
    *CASE_KEY, "patient", "payer", "procedure", "physician", "started_at", "ended_at",
    "overnight", "hospital", "anesthesia", "surgery", "materials", "insured_services",
]


def _header_stream(surgeries: DataFrame, t, period) -> DataFrame:
    records = cases._labelled_records(period.restrict(surgeries, "started_at"), t.lookup("payers"),
                                      t.lookup("services"), t.lookup("providers"))
    return records.groupBy(*CASE_KEY).agg(
        F.max("_payer").alias("payer"), F.max("_procedure").alias("procedure"),
        F.max("physician").alias("physician"), F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    )


def _codes_stream(surgeries: DataFrame) -> DataFrame:
    complete = surgeries.filter(F.col("order_no").isNotNull() & F.col("order_series").isNotNull())
    return complete.groupBy(*CODE_KEY).agg(F.count("*").alias("records"))


def _totals_stream(charges: DataFrame, t, period) -> DataFrame:
    lines = period.restrict(charges, "executed_at").join(billing.labels_of(t.lookup("services")),
                                                         billing.SERVICE_KEY, "left")
    return lines.groupBy(*TOTALS_KEY).agg(F.sum(line_amount()).alias("amount"))


def _insured_stream(charges: DataFrame, t) -> DataFrame:
    lines = billing.insured_service_lines(charges, t.lookup("services"), t.service_orders, t.lookup("payers"))
    return lines.groupBy("patient_id", "admission_id").agg(F.sum("amount").alias("insured_services"))


def assemble(t, header: DataFrame, codes: DataFrame, totals: DataFrame, insured: DataFrame,
             mats: DataFrame) -> DataFrame:
    """The case billing rows from the keyed aggregates."""
    flagged = totals.join(codes.select(*CODE_KEY, F.lit(True).alias("_is_surgery")), CODE_KEY, "left")
    sums = [F.sum(F.when(F.col("label") == F.lit(label), F.col("amount"))).alias(name)
            for name, label in FIXED_BUCKETS.items()]
    sums.append(F.sum(F.when(F.col("_is_surgery"), F.col("amount"))).alias("surgery"))
    buckets = flagged.groupBy("admission_id", "order_no", "order_series").agg(*sums)
    patients = t.patients.select("patient_id", F.col("name").alias("patient"))
    out = (
        header.join(patients, "patient_id", "left")
        .join(buckets, ["admission_id", "order_no", "order_series"], "left")
        .join(mats.withColumn("admission_id", F.col("admission_id").cast("long")), ["admission_id", "patient_id"], "left")
        .join(insured, ["admission_id", "patient_id"], "left")
    )
    money = ["overnight", "hospital", "anesthesia", "surgery", "materials", "insured_services"]
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM) for c in money}).select(*OUTPUT_COLUMNS)


def _consumed(spark: SparkSession, root: str) -> tuple[int, dict[str, int]]:
    """The last refresh number and, per aggregate, the last epoch it consumed."""
    runs = completed(spark, f"{root}/_consumed", "run=")
    if not runs:
        return -1, {}
    last = max(runs)
    rows = spark.read.parquet(f"{root}/_consumed/{runs[last]}").collect()
    return last, {r["name"]: r["through"] for r in rows}


def _affected_cases(header: DataFrame, changed: dict[str, DataFrame | None]) -> DataFrame:
    """Case keys whose report row may differ after the changed groups."""
    parts = []
    if changed["header"] is not None:
        parts.append(changed["header"].select(*CASE_KEY))
    if changed["codes"] is not None:
        orders = changed["codes"].select("order_no", "order_series").distinct()
        parts.append(header.join(orders, ["order_no", "order_series"], "left_semi").select(*CASE_KEY))
    if changed["totals"] is not None:
        orders = changed["totals"].select("admission_id", "order_no", "order_series").distinct()
        parts.append(header.join(orders, ["admission_id", "order_no", "order_series"], "left_semi").select(*CASE_KEY))
    for name in ("insured", "materials"):
        if changed[name] is not None:
            stays = changed[name].select(F.col("admission_id").cast("long").alias("admission_id"), "patient_id").distinct()
            parts.append(header.join(stays, ["admission_id", "patient_id"], "left_semi").select(*CASE_KEY))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def case_billing_refresh(spark: SparkSession, source_dir: str, period, root: str) -> DataFrame:
    """Catch the five keyed aggregates up with their streams, then rewrite only
    the cases they touched, as a new epoch of the report table keyed by case.

    Which epochs of each aggregate a refresh has consumed is recorded after
    its report epoch is written; a refresh stopped in between is redone from
    the previous record, so no change is lost.
    """
    use_rocksdb_state(spark)
    t = parquet_tables(spark, source_dir)
    surgeries = read_table_stream(spark, source_dir, "surgeries")
    charges = read_table_stream(spark, source_dir, "charges")
    moves = read_table_stream(spark, source_dir, "stock_moves")
    parts = {
        "header": (_header_stream(surgeries, t, period), CASE_KEY),
        "codes": (_codes_stream(surgeries), CODE_KEY),
        "totals": (_totals_stream(charges, t, period), TOTALS_KEY),
        "insured": (_insured_stream(charges, t), ["patient_id", "admission_id"]),
        "materials": (net_material_stream(moves, t.stock_requests, t.lookup("materials"), period),
                      ["admission_id", "patient_id"]),
    }
    keyed = {name: KeyedTable(spark, f"{root}/{name}", key) for name, (_, key) in parts.items()}
    running = [start_keyed(agg, keyed[name], f"{root}/checkpoints/{name}") for name, (agg, _) in parts.items()]
    for q in running:
        q.awaitTermination()
    for table in keyed.values():
        table.compact_after()

    report = KeyedTable(spark, f"{root}/report", CASE_KEY)
    last_run, consumed = _consumed(spark, root)
    changed = {name: keyed[name].rows_after(consumed.get(name, -1)) for name in keyed}
    tables = {name: table.read() for name, table in keyed.items()}
    if tables["header"] is not None and any(v is not None for v in changed.values()):
        for name, schema in EMPTY.items():
            if tables[name] is None:
                tables[name] = spark.createDataFrame([], schema)
        affected = _affected_cases(tables["header"], changed)
        cond = [tables["header"][k].eqNullSafe(affected[k]) for k in CASE_KEY]
        header = tables["header"].join(affected, cond, "left_semi")
        # Only the touched orders' totals are summed again.
        orders = header.select("admission_id", "order_no", "order_series").distinct()
        totals = tables["totals"].join(orders, ["admission_id", "order_no", "order_series"], "left_semi")
        fresh = assemble(t, header, tables["codes"], totals, tables["insured"], tables["materials"])
        report.write_batch(fresh, report.last_epoch() + 1)
        marks = [(name, table.last_epoch()) for name, table in keyed.items()]
        spark.createDataFrame(marks, "name string, through long").write.parquet(
            numbered(f"{root}/_consumed", "run=", last_run + 1)
        )
        report.compact_after()
    current = report.read()
    if current is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in OUTPUT_COLUMNS))
    return current.select(*OUTPUT_COLUMNS)


EMPTY = {
    "codes": "order_no bigint, order_series bigint, service_code string, records bigint",
    "totals": "admission_id bigint, order_no bigint, order_series bigint, service_code string, label string, amount decimal(37,7)",
    "insured": "patient_id bigint, admission_id bigint, insured_services decimal(37,7)",
    "materials": "admission_id int, patient_id bigint, materials decimal(37,7)",
}
