"""Queries that build dataset splits and train models on them."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flybyte.dates import last_sunday, shift
from flybyte.ml import studies, training
from flybyte.ml.nodes import group_nodes_by_tree
from flybyte.ml.promotion import PromotionPolicy
from flybyte.ml.scoring import with_scores
from flybyte.ml.splits import SPLIT, SplitFractions, filter_by_cutoff
from flybyte.ml.training import BoostingParams
from flybyte.operators.history import latest_per_object
from flybyte.plans.lifecycle import cold_start
from flybyte.plans.provisional import score_provisionally
from flybyte.plans.scoring import score_discoveries
from flybyte.plans.training import (
    backtest_retraining,
    train_model,
    tune_model,
    write_training_sets,
)
from flybyte.queries import CUTOFF, RUN_DATE
from flybyte.schema import (
    APPROACH_KEY,
    FIRST_OBSERVED,
    LABEL,
    OBJECT_ID,
    PREDICTED,
    PREDICTION_COLUMNS,
    PROBABILITY,
)
from flybyte.sources.scratch import new_scratch_path
from flybyte.sources.tables import InputTables
from flybyte.store.registry import ModelRegistry
from flybyte.store.workspace import Workspace

# A regularized alternative to the production model, with a larger training split.
EXPORT_PARAMS = BoostingParams(
    n_estimators=100,
    max_depth=4,
    learning_rate=0.1,
    row_share=0.8,
    feature_share=0.5,
    min_node_weight=5,
)
EXPORT_SHARES = SplitFractions(validation=0.15, test=0.15)


def training_split(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Write the train, validation and test sets and return each object's split assignment."""
    splits_df = write_training_sets(Workspace(spark, data_dir).store, cutoff)
    return splits_df.select(*APPROACH_KEY, FIRST_OBSERVED, _label(), SPLIT)


def class_weight(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute the minority (hazardous) class weight over objects first observed by the cutoff."""
    labels_df = InputTables(spark, data_dir).history.select(
        *APPROACH_KEY, FIRST_OBSERVED, LABEL
    )
    return training.class_weight(filter_by_cutoff(latest_per_object(labels_df), cutoff))


def training_job(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    params: BoostingParams = BoostingParams(),
    policy: PromotionPolicy = PromotionPolicy(),
) -> DataFrame:
    """Train, evaluate and register a new model version, and report whether it is promoted to champion."""
    workspace = Workspace(spark, data_dir)
    return train_model(
        workspace.store, workspace.registry, cutoff, params, policy
    ).summary


def boosted_trees_train(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train and save a model, then reload it and score all three splits."""
    workspace = Workspace(spark, data_dir)
    result = train_model(workspace.store, workspace.registry, cutoff, params)
    (loaded_model,) = workspace.registry.load([result.verdict.record])
    scored_df = with_scores(result.sets, loaded_model.ensemble)
    return scored_df.select(OBJECT_ID, _label(), SPLIT, PROBABILITY, PREDICTED)


def retrain_and_score_new(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train and force-promote a model, then store its predictions for objects discovered after the cutoff."""
    workspace = Workspace(spark, data_dir)
    train_model(
        workspace.store, workspace.registry, cutoff, params, PromotionPolicy(force=True)
    )
    return score_discoveries(workspace.store, workspace.registry, cutoff).scored.select(
        *PREDICTION_COLUMNS
    )


def train_and_export_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    params: BoostingParams = EXPORT_PARAMS,
    split_fractions: SplitFractions = EXPORT_SHARES,
) -> DataFrame:
    """Train and register a model without promoting it, and return each saved tree with scoring metadata."""
    workspace = Workspace(spark, data_dir)
    result = train_model(
        workspace.store,
        workspace.registry,
        cutoff,
        params,
        PromotionPolicy(automatic=False),
        split_fractions,
    )
    record = result.verdict.record
    summary_columns = (
        "model_version",
        "n_eligible",
        "n_train",
        "train_positives",
        "class_weight",
    )
    metadata_df = result.summary.select(
        *summary_columns, lit(record.base_margin).alias("base_margin")
    )
    trees_df = group_nodes_by_tree(workspace.registry.nodes([record])).join(
        metadata_df, "model_version"
    )
    return trees_df.select("tree_index", *metadata_df.columns, "nodes")


def provisional_scoring_job(
    spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Score approaches that are too incomplete to store, using a model trained with missing values."""
    workspace = Workspace(spark, data_dir)
    return score_provisionally(
        workspace.store, workspace.tables.parsed, params
    ).verdicts


def cross_validation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return an out-of-fold hazard score for every object first observed by the cutoff."""
    scored_df = studies.cross_validate(_load_eligible_objects(spark, data_dir, cutoff))
    return scored_df.select(OBJECT_ID, _label(), "fold", PROBABILITY, PREDICTED)


def hyperparameter_search(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return validation ROC AUC for six depth and learning rate pairs, and test ROC AUC for the best."""
    workspace = Workspace(spark, data_dir)
    return tune_model(workspace.store, workspace.registry, cutoff)


def feature_group_ablation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Measure the performance gain from adding the orbital and derived features to the raw ones."""
    return studies.ablate_feature_sets(_load_eligible_objects(spark, data_dir, cutoff))


def feature_elimination(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return validation ROC AUC as the least important features are eliminated, three at a time."""
    return studies.eliminate_features(_load_eligible_objects(spark, data_dir, cutoff))


def weekly_retraining_backtest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, n_weeks: int = 5
) -> DataFrame:
    """Backtest retraining and promotion over the last `n_weeks` Sundays, starting without a champion."""
    sundays = [
        shift(last_sunday(run_date), -7 * weeks_ago) for weeks_ago in range(n_weeks)
    ]
    empty_registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    return backtest_retraining(
        Workspace(spark, data_dir).store, empty_registry, sundays
    )


def cold_start_lifecycle(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train and monitor an initial model from landed responses alone, and return per-stage metrics."""
    workspace = Workspace(spark, data_dir)
    store = workspace.blank_store()
    registry = ModelRegistry(spark, workspace.root)
    tables = workspace.tables
    return cold_start(
        store, registry, tables.catalog, tables.feed, tables.lookups, run_date, params
    )


def _load_eligible_objects(
    spark: SparkSession, data_dir: str, cutoff: date
) -> DataFrame:
    return filter_by_cutoff(Workspace(spark, data_dir).store.latest.read(), cutoff)


def _label() -> Column:
    return col(LABEL).alias("label")
