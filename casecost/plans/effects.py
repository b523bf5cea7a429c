"""What physician, payer and procedure each add to a case's gain."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecost.params import ALL_TIME, ProfitRules
from casecost.plans.reports import case_profitability_frame
from casecost.sources.tables import SourceTables
from casecost.sources.workspace import computed_once

FACTORS = ["physician", "payer", "procedure"]
COLUMNS = "factor string, level string, cases long, mean_gain double, effect double"


def gain_effects(cases: DataFrame, shrink: float = 10.0) -> DataFrame:
    """Splits ``total_gain`` into a base and one effect for each physician, payer and procedure.

    Effects are fitted together by least squares, each drawn towards 0 as if by ``shrink`` average
    cases, so a level with few cases has a small one. A null is a level of its own. Equal
    combinations of levels are averaged first; their number follows the catalogues, not the cases.
    """
    if shrink <= 0:
        raise ValueError("shrink must be above 0")
    spark = cases.sparkSession
    combined = computed_once(cases.groupBy(*FACTORS).agg(F.count("*").alias("cases"), F.sum("total_gain").cast("decimal(38,11)").alias("gain")))
    n, total = combined.agg(F.sum("cases"), F.sum("gain").cast("double")).first()
    if not n:
        return spark.createDataFrame([], COLUMNS)
    mean = total / n
    # A mark before each level keeps null apart from every text.
    marked = combined.withColumns({f"{c}_level": F.coalesce(F.concat(F.lit("="), c), F.lit("null")) for c in FACTORS})
    marked = marked.withColumn("above_mean", F.col("gain").cast("double") / F.col("cases") - mean).withColumn("base", F.lit(1.0))
    flags = [f"{c}_flags" for c in FACTORS]
    indexer = StringIndexer(inputCols=[f"{c}_level" for c in FACTORS], outputCols=[f"{c}_index" for c in FACTORS])
    encoder = OneHotEncoder(inputCols=indexer.getOutputCols(), outputCols=flags, dropLast=False)
    assembler = VectorAssembler(inputCols=["base", *flags], outputCol="features")
    prepared = Pipeline(stages=[indexer, encoder, assembler]).fit(marked)
    levels = [(factor, level) for factor, known in zip(FACTORS, prepared.stages[0].labelsArray, strict=True) for level in known]
    # Each level's own average cases: they draw its effect towards 0 and leave the base alone.
    average = spark.createDataFrame([(Vectors.sparse(len(levels) + 1, [i + 1], [1.0]), shrink, 0.0) for i in range(len(levels))], ["features", "weight", "above_mean"])
    observed = prepared.transform(marked).select("features", F.col("cases").cast("double").alias("weight"), "above_mean")
    fit = LinearRegression(labelCol="above_mean", weightCol="weight", fitIntercept=False, tol=1e-12, maxIter=1000)
    base, *found = fit.fit(observed.unionByName(average)).coefficients.toArray().tolist()
    effects = spark.createDataFrame([(*level, effect) for level, effect in zip(levels, found, strict=True)], "factor string, mark string, effect double")
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(f"{c}_level").alias("mark"), F.col(c).alias("level")) for c in FACTORS]))
    means = marked.select(each.alias("at"), "cases", "gain").groupBy("at").agg(F.sum("cases").alias("cases"), F.sum("gain").cast("double").alias("gain"))
    shown = means.select("at.*", "cases", (F.col("gain") / F.col("cases")).alias("mean_gain")).join(effects, ["factor", "mark"]).drop("mark")
    return shown.unionByName(spark.createDataFrame([("base", None, n, mean, mean + base)], COLUMNS))


def case_gain_effects(t: SourceTables, scope=ALL_TIME, rules: ProfitRules = ProfitRules(), shrink: float = 10.0) -> DataFrame:
    """:func:`gain_effects` of the profitability report's cases."""
    return gain_effects(case_profitability_frame(t, scope, rules), shrink)
