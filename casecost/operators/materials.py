"""Stock-movement operators: priced moves, net materials per stay, diagnostics.

Movements are priced with a broadcast lookup into the fixed-size material
catalogue, then summed per requisition *before* they meet the requisition
table: the requisition join and the pre-aggregation share one shuffle on the
requisition key, and only one row per requisition (and material, where
needed) crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecost.functions.expressions import signed_amount, try_int
from casecost.params import ALL_TIME, ISSUE_OP, MONEY_SUM, RETURN_OP

REQUEST_KEY = ["request_series", "request_no"]
PRICED_OPS = [ISSUE_OP, RETURN_OP]


def priced_move_types(moves: DataFrame) -> DataFrame:
    """Movements whose type is exactly an issue (S2) or a return (E4)."""
    return moves.filter(F.col("op_type").isin(PRICED_OPS))


def admission_ref_parse(requests: DataFrame) -> DataFrame:
    """Each requisition with its typed stay number read as a 32-bit integer."""
    return requests.select(*REQUEST_KEY, "admission_ref", try_int("admission_ref").alias("admission_id"))


def price_stock_moves(moves: DataFrame, requests: DataFrame, materials: DataFrame) -> DataFrame:
    """Movements tied to their requisition and material price; orphans drop out."""
    return (
        moves.join(materials.select("material_id", "avg_price"), "material_id", "inner")
        .join(requests.select(*REQUEST_KEY, "admission_ref", "patient_id"), REQUEST_KEY, "inner")
        .select(*moves.columns, "admission_ref", "patient_id", "avg_price")
    )


def signed_stock_amounts(moves: DataFrame, materials: DataFrame) -> DataFrame:
    """Every movement with its signed value at the material's average price."""
    return moves.join(materials.select("material_id", "avg_price"), "material_id", "left").select(
        *REQUEST_KEY, "material_id", "op_type", "quantity", "avg_price",
        signed_amount("op_type", "quantity", "avg_price").alias("amount"),
    )


def _priced_in_scope(moves: DataFrame, materials: DataFrame, scope) -> DataFrame:
    in_scope = priced_move_types(scope.restrict(moves, "moved_at"))
    return in_scope.join(materials.select("material_id", "avg_price"), "material_id", "inner").withColumn(
        "_signed", signed_amount("op_type", "quantity", "avg_price")
    )


def _stay_of(requests: DataFrame) -> DataFrame:
    return requests.select(*REQUEST_KEY, try_int("admission_ref").alias("admission_id"), "patient_id")


def net_materials(moves: DataFrame, requests: DataFrame, materials: DataFrame, scope=ALL_TIME,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Net material cost per stay: issues minus returns at current average price.

    The stay is the requisition's typed stay number read as an integer (null
    when unreadable) and its patient. Moves with a null factor are skipped;
    the total is null when none contributes. Negative totals are kept. Columns
    of the moves named in ``by`` give totals of their own.
    """
    grain = [*scope.grain, *by]
    per_request = (
        _priced_in_scope(moves, materials, scope)
        .groupBy(*grain, *REQUEST_KEY)
        .agg(F.sum("_signed").alias("_net"))
    )
    return (
        per_request.join(_stay_of(requests), REQUEST_KEY, "inner")
        .groupBy(*grain, "admission_id", "patient_id")
        .agg(F.sum("_net").cast(MONEY_SUM).alias("materials"))
    )


def stay_materials_detail(moves: DataFrame, requests: DataFrame, materials: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Net materials of each stay broken down by material.

    issued and returned are quantity sums (0 if none); net_value is the
    signed value, null when no move has both factors.
    """
    grain = list(scope.grain)
    qty = F.col("quantity")
    per_request = (
        _priced_in_scope(moves, materials, scope)
        .groupBy(*grain, *REQUEST_KEY, "material_id")
        .agg(
            F.sum(F.when(F.col("op_type") == ISSUE_OP, qty)).alias("_issued"),
            F.sum(F.when(F.col("op_type") == RETURN_OP, qty)).alias("_returned"),
            F.sum("_signed").alias("_net"),
        )
    )
    return (
        per_request.join(_stay_of(requests), REQUEST_KEY, "inner")
        .groupBy(*grain, "admission_id", "patient_id", "material_id")
        .agg(
            F.coalesce(F.sum("_issued"), F.lit(0)).cast("decimal(22,3)").alias("issued"),
            F.coalesce(F.sum("_returned"), F.lit(0)).cast("decimal(22,3)").alias("returned"),
            F.sum("_net").cast(MONEY_SUM).alias("net_value"),
        )
    )


def material_consumption_by_month(moves: DataFrame, materials: DataFrame) -> DataFrame:
    """Monthly issued and returned quantity and net value per material.

    Requisitions are not required; a material must be in the catalogue.
    """
    qty = F.col("quantity")
    priced = (
        priced_move_types(moves.filter(F.col("moved_at").isNotNull()))
        .join(materials.select("material_id", "avg_price"), "material_id", "inner")
        .withColumn("month", F.trunc(F.col("moved_at").cast("date"), "month"))
    )
    return priced.groupBy("month", "material_id").agg(
        F.coalesce(F.sum(F.when(F.col("op_type") == ISSUE_OP, qty)), F.lit(0)).cast("decimal(22,3)").alias("issued"),
        F.coalesce(F.sum(F.when(F.col("op_type") == RETURN_OP, qty)), F.lit(0)).cast("decimal(22,3)").alias("returned"),
        F.coalesce(F.sum(signed_amount("op_type", "quantity", "avg_price")), F.lit(0)).cast(MONEY_SUM).alias("net_value"),
    )


def orphan_stock_moves(moves: DataFrame, requests: DataFrame, materials: DataFrame, scope=ALL_TIME) -> DataFrame:
    """Issues and returns of the period that never reach a stay's material cost.

    reason is the first that applies: ``no_request``, ``no_material``,
    ``bad_admission_ref`` (the typed stay number is not an integer).
    """
    req = requests.select(*REQUEST_KEY, try_int("admission_ref").alias("_adm"), F.lit(True).alias("_has_req"))
    mat = materials.select("material_id", F.lit(True).alias("_has_mat"))
    checked = (
        priced_move_types(scope.restrict(moves, "moved_at"))
        .join(mat, "material_id", "left")
        .join(req, REQUEST_KEY, "left")
    )
    reason = (
        F.when(F.col("_has_req").isNull(), F.lit("no_request"))
        .when(F.col("_has_mat").isNull(), F.lit("no_material"))
        .when(F.col("_adm").isNull(), F.lit("bad_admission_ref"))
    )
    return (
        checked.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*moves.columns, "reason")
    )


def bad_admission_refs(requests: DataFrame, admissions: DataFrame) -> DataFrame:
    """Requisitions whose typed stay number is unreadable or names no stay."""
    # Unreadable numbers match nothing; the second key spreads them over all tasks.
    spread = F.when(F.col("_adm").isNull(), F.xxhash64(*REQUEST_KEY)).otherwise(0)
    parsed = requests.withColumn("_adm", try_int("admission_ref").cast("long")).withColumn("_spread", spread)
    known = admissions.select(F.col("admission_id").alias("_adm"), F.lit(True).alias("_known")).distinct()
    reason = (
        F.when(F.col("_adm").isNull(), F.lit("unparseable"))
        .when(F.col("_known").isNull(), F.lit("unknown_admission"))
    )
    return (
        parsed.join(known.withColumn("_spread", F.lit(0).cast("long")), ["_adm", "_spread"], "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*REQUEST_KEY, "admission_ref", "patient_id", "reason")
    )
