"""Queries that run inference with the registered models and evaluate them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from flybyte.dates import shift
from flybyte.ml import evaluation, nodes, promotion, scoring, segments
from flybyte.ml.promotion import PromotionPolicy
from flybyte.operators.predictions import tag_source
from flybyte.plans.lifecycle import ingest_and_score_day
from flybyte.plans.scoring import (
    roll_back,
    score_day,
    score_unscored_approaches,
    score_range,
)
from flybyte.queries import RUN_DATE
from flybyte.schema import APPROACH_KEY, IDENTITY_COLUMNS, PREDICTED, PREDICTION_COLUMNS
from flybyte.sources.tables import InputTables
from flybyte.store.feature_store import INFERENCE_VIEW
from flybyte.store.workspace import Workspace

RESCORE_FROM = shift(RUN_DATE, -90)
ROLLBACK_VERSION = "7"


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full feature history with the champion model."""
    workspace = Workspace(spark, data_dir)
    return scoring.score(
        workspace.store.read_view(INFERENCE_VIEW), workspace.registry.load_champion()
    )


def novelty_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each approach by whether its object was discovered after the champion's training cutoff."""
    workspace = Workspace(spark, data_dir)
    return tag_source(
        workspace.tables.history.select(*IDENTITY_COLUMNS),
        workspace.registry.champion_cutoff(),
    )


def daily_scoring_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score the run date's approaches, store the predictions and return them with their features."""
    workspace = Workspace(spark, data_dir)
    return score_day(workspace.store, workspace.registry, run_date).scored


def range_scoring_job(
    spark: SparkSession,
    data_dir: str,
    start: date | str = RESCORE_FROM,
    end: date | str = RUN_DATE,
) -> DataFrame:
    """Rescore an inclusive date range with the champion and return the full predictions table."""
    workspace = Workspace(spark, data_dir)
    score_range(workspace.store, workspace.registry, start, end)
    return workspace.store.predictions.read()


def score_missed_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the approaches that have no prediction, then store and return the new predictions."""
    workspace = Workspace(spark, data_dir)
    return score_unscored_approaches(workspace.store, workspace.registry).scored.select(
        *PREDICTION_COLUMNS
    )


def daily_ingest_and_score(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest and score one day of the landed feed, then store and return the predictions."""
    workspace = Workspace(spark, data_dir)
    tables = workspace.tables
    result = ingest_and_score_day(
        workspace.store, workspace.registry, tables.feed, tables.lookups, run_date
    )
    return result.scored.select(*PREDICTION_COLUMNS)


def model_rollback_job(
    spark: SparkSession, data_dir: str, version: str = ROLLBACK_VERSION
) -> DataFrame:
    """Roll back to an earlier model version and return all predictions with the action taken on each."""
    workspace = Workspace(spark, data_dir)
    affected_df = roll_back(workspace.store, workspace.registry, version).affected
    return (
        workspace.store.predictions.read()
        .join(affected_df, list(APPROACH_KEY), "left")
        .select(
            *PREDICTION_COLUMNS,
            coalesce("action", lit("kept")).alias("action"),
            coalesce("old_version", "model_version").alias("old_version"),
            coalesce("old_class", PREDICTED).alias("old_class"),
        )
    )


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the champion's margin for every approach."""
    workspace = Workspace(spark, data_dir)
    return scoring.explain(
        workspace.store.read_view(INFERENCE_VIEW), workspace.registry.load_champion()
    )


def rescore_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored predictions whose class would change if rescored with the champion."""
    workspace = Workspace(spark, data_dir)
    return scoring.find_changed_predictions(
        workspace.store.predictions.read(),
        workspace.store.history.read(),
        workspace.registry.load_champion(),
    )


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of the champion and the latest challenger over the full history."""
    workspace = Workspace(spark, data_dir)
    models = workspace.registry.load(
        [workspace.registry.require_champion(), workspace.registry.newest_challenger()]
    )
    return scoring.shadow_comparison(workspace.store.history.read(), *models)


def champion_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's nine classification metrics against each object's current label."""
    workspace = Workspace(spark, data_dir)
    champion = workspace.registry.load_champion()
    metrics_df = evaluation.evaluate(workspace.store.latest.read(), champion.ensemble)
    return metrics_df.select(lit(champion.record.version).alias("model_version"), "*")


def champion_weak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments (quartile bins of one or two features) by the champion's excess errors."""
    workspace = Workspace(spark, data_dir)
    return segments.rank_weak_segments(
        scoring.score(workspace.store.latest.read(), workspace.registry.load_champion())
    )


def champion_gate(
    spark: SparkSession, data_dir: str, policy: PromotionPolicy = PromotionPolicy()
) -> DataFrame:
    """Evaluate all registered models on the same objects and flag those eligible for promotion."""
    workspace = Workspace(spark, data_dir)
    model_groups = workspace.registry.load_in_groups()
    champion = workspace.registry.champion()
    objects_df = workspace.store.latest.read()
    return promotion.evaluate_promotion(
        objects_df, model_groups, champion and champion.version, policy
    )


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the champion's ROC AUC over all objects after each boosting round."""
    workspace = Workspace(spark, data_dir)
    champion = workspace.registry.load_champion()
    return evaluation.validation_curve(workspace.store.latest.read(), champion.ensemble)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the champion's ROC AUC when each feature is permuted."""
    workspace = Workspace(spark, data_dir)
    champion = workspace.registry.load_champion()
    return evaluation.permutation_importance(
        workspace.store.latest.read(), champion.ensemble
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain-based feature importance for each registered model."""
    return nodes.feature_importance(
        InputTables(spark, data_dir).nodes, ["model_version"]
    )
