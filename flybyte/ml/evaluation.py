"""Model evaluation: classification metrics, validation curves and permutation feature importance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from flybyte.functions.trees import Ensemble, margins, staged_margins, permuted_margins
from flybyte.ml.scoring import require_features, with_scores
from flybyte.ml.splits import SEED
from flybyte.operators.metrics import (
    METRIC_COLUMNS,
    classification_metrics,
    roc_auc_per_position,
)
from flybyte.schema import LABEL, OBJECT_ID
from flybyte.sources.scratch import materialize, create_small_df

_ROWS_PER_SHUFFLE_CYCLE = 1_000


def evaluate(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Return one row with the model's nine classification metrics on labelled data."""
    return classification_metrics(with_scores(df, ensemble)).select(*METRIC_COLUMNS)


def compute_roc_aucs(
    df: DataFrame, ensembles: Sequence[Ensemble]
) -> list[float | None]:
    """Compute each model's ROC AUC on the same labelled data, scoring all models in one pass."""
    aucs = _roc_auc_by_position(df, margins(ensembles))
    return [aucs.get(position) for position in range(len(ensembles))]


def validation_curve(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Compute the ROC AUC on labelled data after each boosting iteration."""
    require_features(df, ensemble.features)
    labelled = materialize(df.select(LABEL, *ensemble.features))
    aucs = roc_auc_per_position(labelled, staged_margins(ensemble))
    stages = df.sparkSession.range(len(ensemble.trees), numPartitions=1).toDF(
        "position"
    )
    return stages.join(aucs, "position", "left").select(
        (col("position") + 1).cast("int").alias("n_trees"),
        zeroifnull(col("n_positive") + col("n_negative")).alias("n_evaluated"),
        "roc_auc",
    )


def permutation_importance(
    objects: DataFrame, ensemble: Ensemble, seed: int = SEED
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature's values are permuted across objects."""
    require_features(objects, ensemble.features)
    features = list(ensemble.features)
    permuted = _with_permuted_features(
        materialize(objects.select(OBJECT_ID, LABEL, *features)), features, seed
    )
    aucs = _roc_auc_by_position(
        permuted,
        permuted_margins(ensemble, {name: f"donor.{name}" for name in features}),
    )

    def build_row(position: int, feature: str) -> tuple:
        is_used = any(feature in tree.splits_on for tree in ensemble.trees)
        return feature, is_used, aucs.get(0), aucs.get(position)

    rows = [
        build_row(position, feature)
        for position, feature in enumerate(features, start=1)
    ]
    schema = "feature string, is_used boolean, baseline_auc double, shuffled_auc double"
    auc_drop = when(
        col("is_used"), col("baseline_auc") - col("shuffled_auc")
    ).otherwise(0.0)
    return create_small_df(objects.sparkSession, rows, schema).withColumn(
        "auc_drop", auc_drop
    )


def _roc_auc_by_position(df: DataFrame, scores: Column) -> dict[int, float | None]:
    return dict(
        roc_auc_per_position(df, scores).select("position", "roc_auc").collect()
    )


def _with_permuted_features(
    objects: DataFrame, features: list[str], seed: int
) -> DataFrame:
    """Add a `donor` struct with the features of another random object, using each object exactly once.

    Objects are hashed into small buckets, and feature values are cyclically shifted by one row in each bucket.
    """
    n_buckets = max(1, objects.count() // _ROWS_PER_SHUFFLE_CYCLE)
    id_hash = xxhash64(lit(seed), OBJECT_ID)
    window = Window.partitionBy(pmod(id_hash, n_buckets)).orderBy(id_hash, OBJECT_ID)
    values = struct(*features)
    return objects.withColumn(
        "donor", coalesce(lead(values).over(window), first(values).over(window))
    )
