"""Surgical-case operators: record lookups, physician, labels, time span, header.

A case is a distinct (admission_id, patient_id, order_series, order_no) among
operating-room records started in the period; null parts form their own case.
Per-record lookups (payer, procedure, physician) use the fixed-size catalogues
by broadcast, so records are shuffled once, for the per-case aggregate. The
patient name depends only on the case key, so patients are joined after the
aggregate, onto one row per case instead of every record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecost.functions.expressions import duration_hours, first_present
from casecost.params import ALL_TIME, NO_PHYSICIAN, NO_PROCEDURE

CASE_KEY = ["admission_id", "patient_id", "order_series", "order_no"]
SERVICE_KEY = ["service_type", "service_code"]


def enrich_surgeries(surgeries: DataFrame, patients: DataFrame, payers: DataFrame, services: DataFrame) -> DataFrame:
    """Every record with patient name, its own payer's name and procedure label."""
    return (
        surgeries.join(patients.select("patient_id", F.col("name").alias("patient_name")), "patient_id", "left")
        .join(payers.select("payer_id", F.col("name").alias("payer_name")), "payer_id", "left")
        .join(services.select(*SERVICE_KEY, F.col("label").alias("procedure_label")), SERVICE_KEY, "left")
        .select(*surgeries.columns, "patient_name", "payer_name", "procedure_label")
    )


def with_physician(surgeries: DataFrame, providers: DataFrame) -> DataFrame:
    """Adds ``physician``: requester's short name, else performer's, else the default.

    The one provider catalogue is joined in two roles. An empty short name is
    a value and is kept as is.
    """
    names = providers.select("provider_id", "short_name")
    req, perf = names.alias("_req"), names.alias("_perf")
    return (
        surgeries.alias("_s")
        .join(req, F.col("_s.requester_id") == F.col("_req.provider_id"), "left")
        .join(perf, F.col("_s.performer_id") == F.col("_perf.provider_id"), "left")
        .select(
            "_s.*",
            first_present("_req.short_name", "_perf.short_name", default=NO_PHYSICIAN).alias("physician"),
        )
    )


def resolve_physician(surgeries: DataFrame, providers: DataFrame) -> DataFrame:
    """The physician named on each operating-room record."""
    return with_physician(surgeries, providers).select(
        "admission_id", "order_series", "order_no", "requester_id", "performer_id", "physician"
    )


def _labelled_records(surgeries: DataFrame, payers: DataFrame, services: DataFrame, providers: DataFrame) -> DataFrame:
    rows = (
        surgeries.join(payers.select("payer_id", F.col("name").alias("_payer")), "payer_id", "left")
        .join(services.select(*SERVICE_KEY, F.col("label").alias("_label")), SERVICE_KEY, "left")
        .withColumn("_procedure", first_present("_label", default=NO_PROCEDURE))
    )
    return with_physician(rows, providers)


def _case_aggregate(records: DataFrame, scope, with_times: bool) -> DataFrame:
    keys = list(scope.grain) + CASE_KEY
    aggs = [
        F.max("_payer").alias("payer"),
        F.max("_procedure").alias("procedure"),
        F.max("physician").alias("physician"),
    ]
    if with_times:
        aggs += [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")]
    return records.groupBy(*keys).agg(*aggs)


def _add_patient(cases: DataFrame, patients: DataFrame) -> DataFrame:
    return cases.join(patients.select("patient_id", F.col("name").alias("patient")), "patient_id", "left")


def case_header(
    surgeries: DataFrame, patients: DataFrame | None, payers: DataFrame, services: DataFrame,
    providers: DataFrame, scope=ALL_TIME,
) -> DataFrame:
    """One labelled, timed row per surgical case started in the period.

    Without ``patients`` there is no column ``patient`` and no join for it.

    patient, payer, procedure and physician are each the string maximum
    over the case's records, taken separately, with the defaults substituted
    per record first (so ``SEM PROCEDIMENTO`` can beat a real label).
    started_at is the earliest start, ended_at the latest non-null end.
    """
    records = _labelled_records(scope.restrict(surgeries, "started_at"), payers, services, providers)
    cases = _case_aggregate(records, scope, True)
    if patients is not None:
        cases = _add_patient(cases, patients)
    named = [] if patients is None else ["patient"]
    return cases.select(
        *scope.grain, *CASE_KEY, *named, "payer", "procedure", "physician", "started_at", "ended_at"
    )


def case_labels(
    surgeries: DataFrame, patients: DataFrame, payers: DataFrame, services: DataFrame,
    providers: DataFrame, scope=ALL_TIME,
) -> DataFrame:
    """Patient, payer, procedure and physician collapsed to one value per case."""
    records = _labelled_records(scope.restrict(surgeries, "started_at"), payers, services, providers)
    cases = _add_patient(_case_aggregate(records, scope, False), patients)
    return cases.select(*scope.grain, *CASE_KEY, "patient", "payer", "procedure", "physician")


def case_time_span(surgeries: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Earliest start and latest end per case; gaps between records count as time."""
    keys = list(scope.grain) + CASE_KEY
    span = scope.restrict(surgeries, "started_at").groupBy(*keys).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at")
    )
    return span.withColumn("hours", duration_hours("started_at", "ended_at"))


def open_or_reversed_surgeries(surgeries: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Records of the period with no end (open), an end before the start
    (reversed) or an end equal to the start (zero)."""
    start, end = F.col("started_at"), F.col("ended_at")
    issue = (
        F.when(end.isNull(), F.lit("open"))
        .when(end < start, F.lit("reversed"))
        .when(end == start, F.lit("zero"))
    )
    return (
        scope.restrict(surgeries, "started_at")
        .withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select(*CASE_KEY, "service_code", "started_at", "ended_at", "issue")
    )
