"""Model jobs and the per-state dashboard over the curated store of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.codes import DEFAULT_STATE
from ..plans import dashboard, models
from ..sources.tables import published


def score_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS coefficients of the overall score on income, private school and internet."""
    return models.score_linear_model(published(spark, data_dir))


def high_score_classifier(spark: SparkSession, data_dir: str, threshold: float = 600.0, seed: int = 42) -> DataFrame:
    """Held-out quality of a classifier of overall scores reaching ``threshold``."""
    return models.high_score_classifier(published(spark, data_dir), threshold=threshold, seed=seed)


def kmeans_score_profiles(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Score profiles by k-means, with size, centre and state mix."""
    return models.kmeans_score_profiles(published(spark, data_dir), k=k, seed=seed)


def bootstrap_school_gap(spark: SparkSession, data_dir: str, replicates: int = 100, seed: int = 42) -> DataFrame:
    """Private-minus-public gap per state with a bootstrap confidence interval."""
    return models.bootstrap_school_gap(published(spark, data_dir), replicates=replicates, seed=seed)


def state_dashboard(spark: SparkSession, data_dir: str, uf: str = DEFAULT_STATE) -> DataFrame:
    """Every report of one state in one long-form result."""
    return dashboard.state_dashboard(published(spark, data_dir), uf)
