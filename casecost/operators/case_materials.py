"""Material costs of single cases: each stock movement goes to one case of its stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecost.functions.expressions import signed_amount, try_int
from casecost.operators.cases import CASE_KEY
from casecost.operators.materials import REQUEST_KEY, priced_move_types
from casecost.params import RETURN_OP

STAY = ["admission_id", "patient_id"]


def case_turns(cases: DataFrame) -> DataFrame:
    """Every case (one row each, with its ``started_at``) and, if it takes the stay's movements from then on, ``until``
    when (null: for good) and whether it is the stay's ``first``, which takes earlier ones too.

    Of cases that start together, the one with the smallest order key takes them (``takes``).
    """
    by_order = [F.col(c).asc_nulls_first() for c in ("order_series", "order_no")]
    together = Window.partitionBy(*STAY, "started_at").orderBy(*by_order)
    in_stay = Window.partitionBy(*STAY).orderBy("started_at", *by_order)
    later = F.min("started_at").over(Window.partitionBy(*STAY).orderBy(F.col("since").asc()).rangeBetween(1, Window.unboundedFollowing))
    ranked = cases.withColumns({"takes": F.row_number().over(together) == 1, "first": F.row_number().over(in_stay) == 1, "since": F.dense_rank().over(Window.partitionBy(*STAY).orderBy("started_at"))})
    return ranked.withColumn("until", later).drop("since")


def assigned_moves(moves: DataFrame, requests: DataFrame, materials: DataFrame, turns: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Issues and returns, of any date, summed by the case they go to: the latest one of the stay that had
    started when they were made, else the first. Columns: the stay, the case's ``started_at``, ``moves``, their
    value ``net`` and the quantity ``used``. Columns of the movements named in ``by`` are kept apart.

    Movements are summed per requisition and moment before they meet requisitions and cases.
    """
    priced = priced_move_types(moves).join(materials.select("material_id", "avg_price"), "material_id")
    used = F.when(F.col("op_type") == RETURN_OP, -F.col("quantity")).otherwise(F.col("quantity"))
    made = priced.groupBy(*REQUEST_KEY, "moved_at", *by).agg(
        F.count("*").alias("n"), F.sum(signed_amount("op_type", "quantity", "avg_price")).alias("net"), F.sum(used).alias("used")
    )
    stays = requests.select(*REQUEST_KEY, try_int("admission_ref").cast("long").alias("admission_id"), "patient_id")
    sums = [F.sum(c).alias(c) for c in ("n", "net", "used")]
    made = made.join(stays, REQUEST_KEY).groupBy(*STAY, "moved_at", *by).agg(*sums)
    at = F.col("moved_at")
    begun = F.coalesce(at >= F.col("started_at"), F.lit(False)) & (F.col("until").isNull() | (at < F.col("until")))
    # The first case also takes what came before it, or at no known time.
    due = begun | (F.col("first") & F.coalesce(at < F.col("started_at"), F.lit(True)))
    return made.join(turns.filter("takes").drop("order_series", "order_no"), STAY).filter(due).groupBy(*STAY, "started_at", *by).agg(*sums).withColumnRenamed("n", "moves")


def case_material_costs(surgeries: DataFrame, moves: DataFrame, requests: DataFrame, materials: DataFrame) -> DataFrame:
    """Net material cost of every case, so that a stay's cases add up to its total instead of repeating it.

    Movements with a null factor count but have no value; stays without a case are left out.
    """
    turns = case_turns(surgeries.groupBy(*CASE_KEY).agg(F.min("started_at").alias("started_at")))
    found = assigned_moves(moves, requests, materials, turns).withColumn("takes", F.lit(True))
    return turns.join(found, [*STAY, "started_at", "takes"], "left").select(
        *CASE_KEY, "started_at", F.coalesce("moves", F.lit(0)).alias("moves"), F.coalesce("net", F.lit(0)).cast("decimal(38,7)").alias("materials")
    )


def physician_material_use(header: DataFrame, moves: DataFrame, requests: DataFrame, materials: DataFrame) -> DataFrame:
    """Per procedure, physician and material: how much was used, and what it cost beyond the procedure's usual use.

    ``header`` has one row per case with ``started_at``, ``procedure`` and ``physician``. The usual use is the
    average over everybody's cases of the procedure, also those without the material.
    """
    turns = case_turns(header.select(*CASE_KEY, "started_at", "procedure", "physician"))
    done = turns.groupBy("procedure", "physician").agg(F.count("*").cast("decimal(10,0)").alias("cases"))
    done = done.withColumn("all_cases", F.sum("cases").over(Window.partitionBy("procedure")).cast("decimal(10,0)"))

    used = assigned_moves(moves, requests, materials, turns, by=("material_id",))
    whose = turns.filter("takes").select(*STAY, "started_at", "procedure", "physician")
    used = used.join(whose, [*STAY, "started_at"]).groupBy("procedure", "physician", "material_id").agg(F.coalesce(F.sum("used"), F.lit(0)).cast("decimal(17,3)").alias("used"))
    used = used.withColumn("all_used", F.sum("used").over(Window.partitionBy("procedure", "material_id")).cast("decimal(17,3)"))

    # Both quotients are divided last and keep over ten more digits than are shown, so rounding is exact.
    usual = (F.col("cases") * F.col("all_used")).cast("decimal(27,3)") / F.col("all_cases")
    extra = (F.col("used") * F.col("all_cases") - F.col("cases") * F.col("all_used")).cast("decimal(24,3)") * F.col("avg_price")
    return used.join(done, ["procedure", "physician"]).join(materials.select("material_id", "avg_price"), "material_id").select(
        "procedure", "physician", "material_id", F.col("cases").cast("long").alias("cases"),
        F.col("used").cast("decimal(38,3)").alias("quantity"), F.round(usual, 3).cast("decimal(38,3)").alias("usual_quantity"),
        F.round(extra.cast("decimal(27,7)") / F.col("all_cases"), 2).cast("decimal(38,2)").alias("extra_cost"),
    )
