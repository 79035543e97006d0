"""Statistical models on the curated store.

* A linear model of the overall score, fitted by ordinary least squares from
  sufficient statistics: one aggregation computes the cross-products of the
  design matrix, and only that 4 x 4 system is solved.
* A logistic classifier of scores reaching 600, trained with Spark ML and
  scored on a held-out share of the rows; the model is saved for reuse.
* Score profiles found by k-means (Spark ML) and described by size and state.
* A Poisson bootstrap of the private-minus-public gap per state, over rows
  counted by state, school type and score, so its work is bounded by the
  number of different scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import CURATED_SCORES, HAS_INTERNET, INCOME_NOT_ANSWERED_ORDINAL, NO_INTERNET, PRIVATE, PUBLIC
from ..session import work_dir

LINEAR_TERMS = ("intercept", "renda_ordem", "escola_privada", "internet_sim")


def linear_model_rows(published: DataFrame) -> DataFrame:
    """Training rows of the linear model, with its design columns."""
    rows = published.where(
        (F.col("faixa_renda_ordem") < F.lit(INCOME_NOT_ANSWERED_ORDINAL))
        & F.col("tipo_escola").isin(PUBLIC, PRIVATE)
        & F.col("internet").isin(HAS_INTERNET, NO_INTERNET)
    )
    return rows.select(
        F.lit(1.0).alias("x0"),
        F.col("faixa_renda_ordem").cast("double").alias("x1"),
        (F.col("tipo_escola") == F.lit(PRIVATE)).cast("double").alias("x2"),
        (F.col("internet") == F.lit(HAS_INTERNET)).cast("double").alias("x3"),
        F.col("media_geral").alias("y"),
    )


def _solve(stats: dict[str, float], n: int) -> list[float]:
    size = len(LINEAR_TERMS)
    if n == 0:
        return [float("nan")] * size
    xtx = np.array([[stats[f"xx_{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
    xty = np.array([stats[f"xy_{i}"] for i in range(size)])
    return [float(b) for b in np.linalg.lstsq(xtx, xty, rcond=None)[0]]


def score_linear_model(published: DataFrame) -> DataFrame:
    """OLS coefficients of the overall score on income order, private school and internet.

    The normal equations X'X b = X'y are built by a single aggregation (a
    partial aggregate in every task); only the resulting 4 x 4 system, a
    fixed-size row whatever the data size, is solved on the driver.
    """
    rows = linear_model_rows(published)
    xs = ["x0", "x1", "x2", "x3"]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            aggs.append(F.sum(F.col(xs[i]) * F.col(xs[j])).alias(f"xx_{i}_{j}"))
    for i in range(len(xs)):
        aggs.append(F.sum(F.col(xs[i]) * F.col("y")).alias(f"xy_{i}"))
    stats = rows.agg(*aggs).na.fill(0.0).first().asDict()
    n = int(stats["n"])
    beta = _solve(stats, n)
    return published.sparkSession.createDataFrame(
        [(term, b, n) for term, b in zip(LINEAR_TERMS, beta)], "term string, coeficiente double, n bigint"
    )


# --- classification -----------------------------------------------------------

CLASSIFIER_CATEGORIES = ("uf", "tipo_escola", "internet", "escolaridade_pai", "escolaridade_mae")


def _saved(model, loader, path: str):
    """``model`` written to ``path`` (which must not exist yet) and loaded back.

    The loaded model carries no training summary, so scoring with it never
    ships the training session to the executors, and the model stays on
    shared storage for later scoring.
    """
    model.write().save(path)
    return loader.load(path)


def high_score_classifier(
    published: DataFrame,
    threshold: float = 600.0,
    test_fraction: float = 0.2,
    seed: int = 42,
    max_iter: int = 30,
    model_path: str | None = None,
) -> DataFrame:
    """Train a logistic classifier of ``media_geral >= threshold`` and report held-out quality.

    Features: one-hot state, school type, internet and parents' schooling,
    plus the income band order. Returns one row per metric: training and
    test rows, accuracy, the majority-class accuracy to beat, and the area
    under the ROC curve on the held-out rows.
    """
    data = published.select(
        *[F.coalesce(F.col(c), F.lit("(null)")).alias(c) for c in CLASSIFIER_CATEGORIES],
        F.col("faixa_renda_ordem").cast("double").alias("renda_ordem"),
        (F.col("media_geral") >= F.lit(float(threshold))).cast("double").alias("label"),
    )
    train, test = data.randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
    indexed = [f"{c}_idx" for c in CLASSIFIER_CATEGORIES]
    encoded = [f"{c}_vec" for c in CLASSIFIER_CATEGORIES]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=list(CLASSIFIER_CATEGORIES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, "renda_ordem"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter),
        ]
    )
    path = model_path or work_dir(published.sparkSession, "score_classifier")
    model = _saved(pipeline.fit(train), PipelineModel, path)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    quality = scored.agg(
        F.count(F.lit(1)).alias("rows_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("_positive_share"),
    )
    rows_train = train.count()
    metrics = quality.select(
        F.lit(rows_train).cast("bigint").alias("rows_train"),
        "rows_test",
        "accuracy",
        F.greatest(F.col("_positive_share"), F.lit(1.0) - F.col("_positive_share")).alias("majority_baseline"),
        F.lit(float(auc)).alias("auc"),
    )
    return metrics.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"))
                    for name in ("rows_train", "rows_test", "accuracy", "majority_baseline", "auc")
                ]
            )
        ).alias("m")
    ).select("m.metric", "m.value")


# --- clustering -----------------------------------------------------------------

# Training keeps the rows in memory and reads a task's whole share in every iteration.
ROWS_PER_TASK = 1_000_000


def spread_rows(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` in enough partitions that each has about ``rows_per_task`` at most; unchanged if they are already."""
    needed = -(-rows.count() // rows_per_task)
    return rows.repartition(needed) if rows.rdd.getNumPartitions() < needed else rows


PROFILE_CENTER_NAMES = ("centro_cn", "centro_ch", "centro_lc", "centro_mt", "centro_redacao")


def kmeans_score_profiles(
    published: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20, model_path: str | None = None
) -> DataFrame:
    """Candidate profiles from k-means on the five test scores.

    Profiles are numbered by the mean of their centre, lowest first. One row
    per (profile, state): the profile's size and centre, the state's count in
    the profile and its share of the profile.
    """
    rows = published.select("uf", *CURATED_SCORES)
    assembler = VectorAssembler(inputCols=list(CURATED_SCORES), outputCol="features")
    features, training = assembler.transform(rows), assembler.transform(spread_rows(rows.select(*CURATED_SCORES)))
    fitted = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(training)
    path = model_path or work_dir(published.sparkSession, "score_profiles")
    model = _saved(fitted, KMeansModel, path)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centers)), key=lambda i: (sum(centers[i]) / len(centers[i]), i))
    spark = published.sparkSession
    center_rows = spark.createDataFrame(
        [(cluster, rank, *centers[cluster]) for rank, cluster in enumerate(order)],
        "cluster int, perfil int, " + ", ".join(f"{n} double" for n in PROFILE_CENTER_NAMES),
    )
    assigned = model.transform(features).groupBy("cluster", "uf").agg(F.count(F.lit(1)).alias("candidatos"))
    sizes = assigned.groupBy("cluster").agg(F.sum("candidatos").alias("tamanho_perfil"))
    joined = assigned.join(sizes, "cluster").join(center_rows, "cluster")
    return joined.select(
        "perfil",
        "tamanho_perfil",
        *PROFILE_CENTER_NAMES,
        "uf",
        "candidatos",
        (F.col("candidatos") / F.col("tamanho_perfil")).alias("share"),
    )


# --- bootstrap ------------------------------------------------------------------

def bootstrap_school_gap(
    published: DataFrame, replicates: int = 100, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Private-minus-public mean gap per state with a bootstrap confidence interval.

    Rows are first counted per state, school type and score. A replicate weighs
    every row by a Poisson(1) draw; the rows of a cell together then weigh one
    Poisson(count) draw, so each cell is drawn once, however many rows it holds.
    Draws depend on seed and cell alone and repeat on any cluster. Replicate 0 is
    the full sample; the interval comes from the percentiles of the other gaps.
    """
    cells = (
        published.where(F.col("uf").isNotNull() & F.col("tipo_escola").isin(PUBLIC, PRIVATE))
        .groupBy("uf", (F.col("tipo_escola") == F.lit(PRIVATE)).alias("privada"), "media_geral")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    @F.pandas_udf("array<bigint>")
    def draws(keys: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([np.random.default_rng([seed, key % 2**64]).poisson(n, replicates) for key, n in zip(keys, counts)], dtype=object)

    drawn = draws(F.xxhash64("uf", "privada", "media_geral"), F.col("n"))
    weighted = cells.select("uf", "privada", "media_geral", F.posexplode(F.concat(F.array("n"), drawn)).alias("replica", "w"))
    private, public = F.col("privada"), ~F.col("privada")
    per_replica = weighted.groupBy("uf", "replica").agg(
        F.sum(F.when(private, F.col("w") * F.col("media_geral"))).alias("sp"),
        F.sum(F.when(private, F.col("w"))).alias("wp"),
        F.sum(F.when(public, F.col("w") * F.col("media_geral"))).alias("sq"),
        F.sum(F.when(public, F.col("w"))).alias("wq"),
    )
    gap = F.when((F.col("wp") > 0) & (F.col("wq") > 0), F.col("sp") / F.col("wp") - F.col("sq") / F.col("wq"))
    gaps = per_replica.withColumn("gap", gap)
    low, high = (1.0 - confidence) / 2.0, 1.0 - (1.0 - confidence) / 2.0
    return gaps.groupBy("uf").agg(
        F.coalesce(F.max(F.when(F.col("replica") == 0, F.col("wp"))), F.lit(0)).alias("n_privada"),
        F.coalesce(F.max(F.when(F.col("replica") == 0, F.col("wq"))), F.lit(0)).alias("n_publica"),
        F.max(F.when(F.col("replica") == 0, F.col("gap"))).alias("gap"),
        F.percentile(F.when(F.col("replica") > 0, F.col("gap")), F.lit(low)).alias("ic_inferior"),
        F.percentile(F.when(F.col("replica") > 0, F.col("gap")), F.lit(high)).alias("ic_superior"),
        F.count_if((F.col("replica") > 0) & F.col("gap").isNotNull()).alias("replicas"),
    )
