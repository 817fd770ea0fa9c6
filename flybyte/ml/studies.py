"""Cross-validation, hyperparameter search and feature selection studies.

Each study takes one feature row per object and does not modify the model registry.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flybyte.ml.evaluation import evaluate, compute_roc_aucs
from flybyte.ml.nodes import feature_importance
from flybyte.ml.scoring import with_scores
from flybyte.ml.splits import TEST, TRAIN, VALIDATION, part, with_fold, with_split
from flybyte.ml.training import BoostingParams, FittedModel, fit, run_concurrently
from flybyte.schema import (
    DERIVED_FEATURES,
    MODEL_FEATURES,
    ORBITAL_FEATURES,
    RAW_FEATURES,
)
from flybyte.sources.scratch import materialize, create_small_df

# Studies fit many models, so use fewer trees with a higher learning rate.
STUDY_PARAMS = BoostingParams(n_estimators=20, learning_rate=0.2)

FEATURE_SETS = {
    "raw": RAW_FEATURES,
    "raw_orbital": (*RAW_FEATURES, *ORBITAL_FEATURES),
    "raw_derived": (*RAW_FEATURES, *DERIVED_FEATURES),
    "all": MODEL_FEATURES,
}


@dataclass(frozen=True)
class SearchResult:
    """Grid search results: one row per candidate, plus the best model and its test metrics."""

    candidates: DataFrame
    winner: FittedModel
    test_metrics: Mapping[str, float | None]


def cross_validate(
    df: DataFrame, n_folds: int = 5, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Assign each object a `fold` and score it with a model fitted on the other folds."""
    folds_df = materialize(with_fold(df, n_folds))

    def score_fold(fold: int) -> DataFrame:
        model = fit(folds_df.filter(col("fold") != fold), params)
        return with_scores(folds_df.filter(col("fold") == fold), model.ensemble)

    return reduce(
        DataFrame.union, run_concurrently(df.sparkSession, score_fold, range(n_folds))
    )


def search_parameters(
    df: DataFrame,
    depths: Sequence[int] = (2, 3, 4),
    learning_rates: Sequence[float] = (0.05, 0.2),
    params: BoostingParams = STUDY_PARAMS,
) -> SearchResult:
    """Grid-search tree depth and learning rate by validation ROC AUC.

    Ties go to the lower depth, then the lower rate. Only the best model is evaluated on the test split.
    """
    spark = df.sparkSession
    split_df = materialize(with_split(df))
    grid = [
        replace(params, max_depth=depth, learning_rate=rate)
        for depth, rate in product(sorted(depths), sorted(learning_rates))
    ]
    models = run_concurrently(spark, partial(fit, part(split_df, TRAIN)), grid)
    results = list(
        zip(models, _roc_aucs_on_split(split_df, VALIDATION, models), strict=True)
    )
    best_model, _ = max(
        results, key=lambda result: -1 if result[1] is None else result[1]
    )
    test_metrics = evaluate(part(split_df, TEST), best_model.ensemble).first().asDict()
    n_eligible = split_df.count()

    def build_row(model: FittedModel, auc: float | None) -> tuple:
        hyperparams = (
            model.params.max_depth,
            model.params.learning_rate,
            model.params.n_estimators,
        )
        is_best = model is best_model
        return (
            *hyperparams,
            n_eligible,
            auc,
            is_best,
            test_metrics["roc_auc"] if is_best else None,
        )

    candidates_df = create_small_df(
        spark,
        [build_row(*result) for result in results],
        "max_depth int, learning_rate double, n_trees int, n_eligible bigint, "
        "validation_auc double, is_best boolean, test_auc double",
    )
    return SearchResult(candidates_df, best_model, test_metrics)


def ablate_feature_sets(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    params: BoostingParams = STUDY_PARAMS,
) -> DataFrame:
    """Fit a model on each named feature set and report its test ROC AUC."""
    spark = df.sparkSession
    split_df = materialize(with_split(df))
    models = run_concurrently(
        spark, partial(fit, part(split_df, TRAIN), params), feature_sets.values()
    )
    n_eligible = split_df.count()
    rows = [
        (name, len(feature_sets[name]), n_eligible, auc)
        for name, auc in zip(
            feature_sets, _roc_aucs_on_split(split_df, TEST, models), strict=True
        )
    ]
    return create_small_df(
        spark,
        rows,
        "feature_set string, n_features int, n_eligible bigint, test_auc double",
    )


def eliminate_features(
    df: DataFrame, step: int = 3, params: BoostingParams = STUDY_PARAMS
) -> DataFrame:
    """Run recursive feature elimination, dropping the `step` features with the lowest total gain per round."""
    if step < 1:
        raise ValueError("each refit must drop at least one feature")
    split_df = materialize(with_split(df))
    models, rankings = [], []
    remaining = list(MODEL_FEATURES)
    while remaining:
        models.append(fit(part(split_df, TRAIN), params, remaining))
        rankings.append(_rank_features_by_gain(models[-1]))
        remaining = rankings[-1][:-step]
    results = zip(
        rankings, _roc_aucs_on_split(split_df, VALIDATION, models), strict=True
    )
    return create_small_df(
        df.sparkSession,
        [
            (index, len(ranking), ranking, auc)
            for index, (ranking, auc) in enumerate(results)
        ],
        "round_index int, n_features int, features array<string>, validation_auc double",
    )


def _rank_features_by_gain(model: FittedModel) -> list[str]:
    gains = dict(
        feature_importance(model.nodes).select("feature", "total_gain").collect()
    )
    return sorted(
        model.ensemble.features, key=lambda name: (-gains.get(name, 0.0), name)
    )


def _roc_aucs_on_split(
    df: DataFrame, split: str, models: Sequence[FittedModel]
) -> list[float | None]:
    return compute_roc_aucs(part(df, split), [model.ensemble for model in models])
