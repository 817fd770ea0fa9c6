"""Train the class-weighted gradient-boosted tree classifier."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    when,
)

from flybyte.errors import MissingClassError
from flybyte.functions.trees import Ensemble
from flybyte.functions.values import nan_to_null
from flybyte.ml.boosting import SplitCandidates, SplitSearch, fit_boosted_trees
from flybyte.ml.export import build_node_table
from flybyte.ml.nodes import build_ensemble
from flybyte.ml.splits import SEED
from flybyte.ml.thresholds import sample_rows, get_sample_fraction, thresholds
from flybyte.schema import LABEL, MODEL_FEATURES, OBJECT_ID
from flybyte.sources.scratch import materialize

_ROWS_FOR_ONE_TASK = 4_000
_MAX_ROWS_PER_TASK = 1_000_000
# Fill values for the two copies of a feature with nulls: one below and one above any real value.
_MISSING_SENTINELS = (-1e300, 1e300)
# Up to this row count, training time is dominated by job startup overhead, which is lower in MLlib.
_MAX_MLLIB_ROWS = 50_000

# A feature name and its fill value, which is None if the feature has no nulls.
_Input = tuple[str, float | None]


@dataclass(frozen=True)
class BoostingParams:
    """Classifier hyperparameters. The defaults match the production model.

    Each tree trains on a new random `row_share` fraction of the rows, and each node considers a random
    `feature_share` fraction of the features (a feature with nulls counts twice). A split requires at least
    `min_node_weight` of training weight in each child and a gain of `min_gain` per unit of weight.
    """

    n_estimators: int = 300
    max_depth: int = 3
    learning_rate: float = 0.05
    seed: int = SEED
    max_bins: int = 256
    row_share: float = 1.0
    feature_share: float = 1.0
    min_node_weight: float = 0.0
    min_gain: float = 0.0


@dataclass(frozen=True)
class ClassBalance:
    """Row counts of the negative and positive classes. Both must be non-zero."""

    n_negative: int
    n_positive: int

    def __post_init__(self) -> None:
        class_counts = {
            "positive (hazardous)": self.n_positive,
            "negative (safe)": self.n_negative,
        }
        if missing := [name for name, count in class_counts.items() if not count]:
            raise MissingClassError(
                f"the training rows hold no {' and no '.join(missing)} example"
            )

    @property
    def ratio(self) -> float:
        """The ratio of negative to positive rows."""
        return self.n_negative / self.n_positive

    @property
    def weight(self) -> float:
        """The positive class weight, sqrt(ratio). The full ratio would trade too much precision for recall."""
        return math.sqrt(self.ratio)

    @property
    def total_weight(self) -> float:
        """The sum of all row weights."""
        return self.n_negative + self.weight * self.n_positive


@dataclass(frozen=True)
class FittedModel:
    """A trained model: its scoring ensemble, node table, hyperparameters and training class balance."""

    ensemble: Ensemble
    nodes: DataFrame
    params: BoostingParams
    balance: ClassBalance


def class_weight(rows: DataFrame) -> DataFrame:
    """Return a single row with the class counts, their ratio and the positive class weight."""
    counts_df = materialize(rows.agg(*_class_sizes()))
    balance = ClassBalance(*counts_df.first())
    return counts_df.withColumns(
        {"class_ratio": lit(balance.ratio), "class_weight": lit(balance.weight)}
    )


def fit(
    train: DataFrame,
    params: BoostingParams = BoostingParams(),
    features: Sequence[str] = MODEL_FEATURES,
) -> FittedModel:
    """Fit a model on all rows of `train`. The result is independent of the cluster and of row order.

    Each node learns a default branch for missing values. MLlib rejects nulls, so a feature with nulls is
    passed twice, filled with a low and a high sentinel, and the copy a node splits on determines the branch.
    Exported trees reference the original feature. If a feature had no nulls in training, missing values go
    to the child with the larger cover.

    Large tables use the `boosting` module, which builds the same trees faster, unless `params` requires
    MLlib's row or feature subsampling.
    """
    feature_cols = (
        nan_to_null(col(name).cast("double")).alias(name) for name in features
    )
    typed_df = train.select(OBJECT_ID, LABEL, *feature_cols)
    null_checks = array(*(bool_or(isnull(name)) for name in features))
    *class_counts, null_flags = typed_df.agg(*_class_sizes(), null_checks).first()
    balance = ClassBalance(*class_counts)
    # MLlib samples split candidates and rows per partition, so partitioning and order must be deterministic.
    rows = materialize(
        typed_df.repartition(
            _task_count(sum(class_counts)), OBJECT_ID
        ).sortWithinPartitions(*typed_df.columns)
    )
    inputs = [
        (name, fill_value)
        for name, has_nulls in zip(features, null_flags, strict=True)
        for fill_value in (_MISSING_SENTINELS if has_nulls else [None])
    ]
    use_binned = (
        sum(class_counts) > _MAX_MLLIB_ROWS
        and params.row_share == params.feature_share == 1
    )
    nodes = (_fit_binned if use_binned else _fit_mllib)(rows, inputs, params, balance)
    ensemble = build_ensemble(nodes.to_pylist(), features, base_margin=0.0)
    return FittedModel(
        ensemble, train.sparkSession.createDataFrame(nodes), params, balance
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 6,
) -> list[Result]:
    """Run independent fits in a thread pool, since a single fit leaves the cluster idle between stages."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def _fit_mllib(
    rows: DataFrame,
    inputs: Sequence[_Input],
    params: BoostingParams,
    balance: ClassBalance,
) -> pa.Table:
    filled_cols = (coalesce(name, lit(fill_value)) for name, fill_value in inputs)
    train_df = rows.select(
        array_to_vector(array(*filled_cols)).alias("features"),
        col(LABEL).alias("label"),
        when(col(LABEL) == 1, balance.weight).otherwise(1.0).alias("weight"),
    )
    model = _classifier(params, balance).fit(train_df)
    return build_node_table(rows.sparkSession, model, *zip(*inputs, strict=True))


def _fit_binned(
    rows: DataFrame,
    inputs: Sequence[_Input],
    params: BoostingParams,
    balance: ClassBalance,
) -> pa.Table:
    # copy() transfers the parameters to the JVM, where MLlib rejects out-of-range values.
    _classifier(params, balance).copy()
    train_df = rows.drop(OBJECT_ID)
    n_rows = balance.n_negative + balance.n_positive
    if train_df.count() != n_rows:
        raise ValueError("every training row needs a label of 0 or 1")
    fraction = get_sample_fraction(n_rows, params.max_bins)
    sample = sample_rows(train_df, fraction, params.seed)
    weights = np.where(sample[LABEL].to_numpy() == 1, balance.weight, 1.0)

    def find_candidates(name: str, fill_value: float | None) -> SplitCandidates:
        values = (
            sample[name] if fill_value is None else sample[name].fill_null(fill_value)
        ).to_numpy()
        split_thresholds = thresholds(
            values, weights, fraction * balance.total_weight, params.max_bins
        )
        return SplitCandidates(name, fill_value, split_thresholds)

    limits = params.min_node_weight, params.min_gain
    search = SplitSearch(
        [find_candidates(*spec) for spec in inputs], n_rows, balance.weight, *limits
    )
    return fit_boosted_trees(
        train_df, search, params.n_estimators, params.max_depth, params.learning_rate
    )


def _class_sizes() -> list[Column]:
    label = col(LABEL)
    return [
        count_if(label == 0).alias("n_negative"),
        count_if(label == 1).alias("n_positive"),
    ]


def _task_count(n_rows: int) -> int:
    """Derive the number of partitions from the row count alone.

    Boosting runs hundreds of stages, so partitions grow in size as well as number to limit task overhead.
    """
    return math.ceil(
        max(math.sqrt(n_rows / _ROWS_FOR_ONE_TASK), n_rows / _MAX_ROWS_PER_TASK)
    )


def _classifier(params: BoostingParams, balance: ClassBalance) -> GBTClassifier:
    min_weight_fraction = params.min_node_weight / balance.total_weight
    can_split = min_weight_fraction < 0.5
    return GBTClassifier(
        weightCol="weight",
        maxIter=params.n_estimators,
        maxDepth=params.max_depth if can_split else 0,
        stepSize=params.learning_rate,
        maxBins=params.max_bins,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=(
            "all" if params.feature_share == 1 else str(params.feature_share)
        ),
        minWeightFractionPerNode=min_weight_fraction if can_split else 0.0,
        minInfoGain=params.min_gain,
        seed=params.seed,
    )
