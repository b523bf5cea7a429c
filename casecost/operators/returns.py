"""Surgical patients who are admitted again soon after going home."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecost.functions.expressions import clock_micros, first_present, line_amount
from casecost.operators.materials import net_materials
from casecost.params import ANY_TIME, NO_PROCEDURE

MICROS_PER_DAY = 86_400_000_000


def surgical_stays(admissions: DataFrame, surgeries: DataFrame, services: DataFrame) -> DataFrame:
    """Finished stays of known patients with an operating-room record, and their greatest procedure label."""
    labels = services.select("service_type", "service_code", "label")
    named = surgeries.join(labels, ["service_type", "service_code"], "left")
    procedures = named.groupBy("admission_id").agg(F.max(first_present("label", default=NO_PROCEDURE)).alias("procedure"))
    finished = admissions.filter("patient_id is not null and discharged_at >= admitted_at")
    return finished.select("admission_id", "patient_id", "discharged_at").join(procedures, "admission_id")


def returns_to(stays: DataFrame, admissions: DataFrame, days: int) -> DataFrame:
    """Each admission within ``days`` of its patient's last surgical discharge: ``admission_id``,
    ``patient_id``, ``admitted_at`` and the surgical stay it returns to (``after``).

    Of stays that end together, the one with the smallest number counts. Days are searched one by
    one, then across each patient's days, so a patient with very many stays is spread over tasks.
    """
    # The greatest (time, -number) is the latest discharge, of the smallest number.
    ended = F.struct(clock_micros("discharged_at").alias("at"), (-F.col("admission_id")).alias("minus_id"))
    homes = stays.select("patient_id", ended["at"].alias("at"), ended.alias("home"))
    arrivals = admissions.filter("patient_id is not null").select("patient_id", clock_micros("admitted_at").alias("at"), "admission_id", "admitted_at")
    events = homes.unionByName(arrivals, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY))

    earlier_days = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("patient_id", "day").agg(F.max("home").alias("last")).withColumn("before", F.max("last").over(earlier_days)).drop("last")
    earlier_today = Window.partitionBy("patient_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("today", F.max("home").over(earlier_today)).filter("admission_id is not null").join(before, ["patient_id", "day"])
    last = F.coalesce("today", "before")
    return found.filter(F.col("at") - last["at"] <= days * MICROS_PER_DAY).select("admission_id", "patient_id", "admitted_at", (-last["minus_id"]).alias("after"))


def returns_after_surgery(
    admissions: DataFrame, surgeries: DataFrame, services: DataFrame, charges: DataFrame,
    moves: DataFrame, requests: DataFrame, materials: DataFrame, days: int = 30,
) -> DataFrame:
    """Every surgical stay with its returns within ``days`` and what those stays billed and consumed.

    An admission counts for one surgical stay only. Charges and stock movements of any date count.
    """
    stays = surgical_stays(admissions, surgeries, services)
    billed = charges.groupBy("admission_id").agg(F.sum(line_amount()).alias("billed"))
    used = net_materials(moves, requests, materials, ANY_TIME).withColumn("admission_id", F.col("admission_id").cast("long"))
    found = returns_to(stays, admissions, days).join(billed, "admission_id", "left").join(used, ["admission_id", "patient_id"], "left")
    sums = found.groupBy(F.col("after").alias("admission_id")).agg(
        F.count("*").alias("returns"), F.min("admitted_at").alias("first_return_at"), F.sum("billed").alias("billed"), F.sum("materials").alias("used")
    )
    money = [F.coalesce(c, F.lit(0)).cast("decimal(38,7)").alias(f"return_{name}") for c, name in (("billed", "billed"), ("used", "materials"))]
    return stays.join(sums, "admission_id", "left").select(
        "admission_id", "patient_id", "procedure", "discharged_at", F.coalesce("returns", F.lit(0)).alias("returns"), "first_return_at", *money
    )
