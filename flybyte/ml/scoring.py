"""Score feature rows with saved models. Scoring does not require a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, exp, lit

from flybyte.functions.shapley import shap_values, expected_margin
from flybyte.functions.trees import Ensemble, margin, margins
from flybyte.operators.predictions import tag_source
from flybyte.schema import APPROACH_KEY, LABEL, OBJECT_ID, PREDICTED, PROBABILITY
from flybyte.store.registry import Model

DECISION_THRESHOLD = 0.5


def sigmoid(log_odds: Column) -> Column:
    """Convert a margin (log-odds) to a probability."""
    return 1 / (1 + exp(-log_odds))


def predict_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds the decision threshold, otherwise 0."""
    return (probability > DECISION_THRESHOLD).cast("int")


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    """Raise ValueError if any of the model's feature columns is missing."""
    if missing_cols := [name for name in features if name not in df.columns]:
        raise ValueError(
            f"the input lacks the model features {', '.join(missing_cols)}"
        )


def with_scores(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add predicted class and probability columns. Rows with missing values are also scored."""
    require_features(df, ensemble.features)
    input_cols = [name for name in df.columns if name not in (PREDICTED, PROBABILITY)]
    scored_df = df.withColumn(PROBABILITY, sigmoid(margin(ensemble)))
    return scored_df.select(
        *input_cols, predict_class(col(PROBABILITY)).alias(PREDICTED), PROBABILITY
    )


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add a registered model's predicted class, probability and version."""
    return with_scores(df, model.ensemble).withColumn(
        "model_version", lit(model.record.version)
    )


def predict(df: DataFrame, model: Model) -> DataFrame:
    """Score each row and tag it by whether its object was known at the model's training cutoff."""
    return tag_source(score(df, model), model.record.training_cutoff)


def explain(df: DataFrame, model: Model) -> DataFrame:
    """Decompose each approach's `margin` into `expected_margin` plus a `contrib_` SHAP value per feature."""
    ensemble = model.ensemble
    require_features(df, ensemble.features)
    return df.withColumn("shares", shap_values(ensemble)).select(
        *APPROACH_KEY,
        lit(model.record.version).alias("model_version"),
        margin(ensemble).alias("margin"),
        lit(expected_margin(ensemble)).alias("expected_margin"),
        *(
            col("shares")[i].alias(f"contrib_{name}")
            for i, name in enumerate(ensemble.features)
        ),
    )


def find_changed_predictions(
    predictions_df: DataFrame, features_df: DataFrame, model: Model
) -> DataFrame:
    """Return the stored predictions whose class changes under `model`, with old and new values."""
    stored_df = predictions_df.select(*APPROACH_KEY, *_prediction_columns("old"))
    rescored_df = score(features_df, model).select(
        *APPROACH_KEY, *_prediction_columns("new")
    )
    return stored_df.join(rescored_df, list(APPROACH_KEY)).filter(
        ~col("old_class").eqNullSafe(col("new_class"))
    )


def shadow_comparison(df: DataFrame, champion: Model, challenger: Model) -> DataFrame:
    """Cross-tabulate the champion's and challenger's predicted classes and the label on the same rows."""
    roles = ("champion", "challenger")
    group_cols = [*(f"{role}_class" for role in roles), "label"]
    return (
        df.withColumn("margins", margins([champion.ensemble, challenger.ensemble]))
        .withColumns({role: sigmoid(col("margins")[i]) for i, role in enumerate(roles)})
        .withColumns({f"{role}_class": predict_class(col(role)) for role in roles})
        .withColumnRenamed(LABEL, "label")
        .groupBy(*group_cols)
        .agg(
            lit(challenger.record.version).alias("challenger_version"),
            count("*").alias("n_rows"),
            count_distinct(OBJECT_ID).alias("n_objects"),
            *(avg(role).alias(f"{role}_mean") for role in roles),
        )
    )


def _prediction_columns(prefix: str) -> list[Column]:
    source_cols = {
        "version": "model_version",
        "probability": PROBABILITY,
        "class": PREDICTED,
    }
    return [
        col(column).alias(f"{prefix}_{name}") for name, column in source_cols.items()
    ]
