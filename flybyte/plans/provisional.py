"""Provisional scoring job for approaches whose latest measurements are too incomplete to store.

The champion is never trained on rows with a missing magnitude or orbit. This job therefore trains a separate
model on the latest row of every approach, complete or not, learning a default branch for nulls at each split.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flybyte.ml.evaluation import evaluate
from flybyte.ml.scoring import with_scores
from flybyte.ml.splits import SPLIT, TRAIN, SplitFractions, part, with_split
from flybyte.ml.training import BoostingParams, fit
from flybyte.operators.features import REQUIRED_COLUMNS
from flybyte.operators.history import latest_measurements
from flybyte.operators.quality import count_nulls
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    DATE,
    DOUBLE,
    INT,
    LABEL,
    LONG,
    MODEL_FEATURES,
    STRING,
    struct_type,
)
from flybyte.store.feature_store import FeatureStore
from flybyte.store.keyed_table import Batch, TableSpec
from flybyte.store.registry import ModelRecord, ModelRegistry

PROVISIONAL_VERDICTS = TableSpec(
    name="provisional_verdicts",
    version=1,
    schema=struct_type(
        asteroid_id=STRING,
        close_approach_date=DATE,
        ingest_seq=LONG,
        label=INT,
        n_missing=INT,
        split=STRING,
        hazard_probability=DOUBLE,
        predicted_hazardous=INT,
    ),
    key=APPROACH_KEY,
    event_time=APPROACH_DATE,
)


@dataclass(frozen=True)
class ProvisionalResult:
    """The updated provisional predictions table and the model record, with metrics on held-out incomplete rows."""

    verdicts: DataFrame
    record: ModelRecord


def get_provisional_registry(store: FeatureStore) -> ModelRegistry:
    """Return the provisional registry, kept separate so its models can't become a challenger or the champion."""
    return ModelRegistry(store.spark, (store.root / "provisional").path)


def score_provisionally(
    store: FeatureStore,
    parsed: DataFrame,
    params: BoostingParams = BoostingParams(),
    shares: SplitFractions = SplitFractions(),
) -> ProvisionalResult:
    """Train and register a model, then use the saved model to score approaches whose latest row is incomplete.

    Predictions are overwritten for the dates in the parsed log, so an approach's provisional prediction
    is removed once its data is complete.
    """
    latest_batch = Batch.of(
        with_split(latest_measurements(parsed), shares), PROVISIONAL_VERDICTS
    )
    incomplete_df = latest_batch.rows.filter(count_nulls(REQUIRED_COLUMNS) > 0)
    model = fit(part(latest_batch.rows, TRAIN), params)
    metrics = (
        evaluate(incomplete_df.filter(col(SPLIT) != TRAIN), model.ensemble)
        .first()
        .asDict()
    )
    registry = get_provisional_registry(store)
    record = registry.register(
        model.nodes, model.ensemble, asdict(params), metrics, training_cutoff=None
    )

    scored_df = with_scores(
        incomplete_df, registry.load_version(record.version).ensemble
    )
    predictions_table = store.table(PROVISIONAL_VERDICTS)
    extra_columns = {"label": col(LABEL), "n_missing": count_nulls(MODEL_FEATURES)}
    predictions_table.replace_around(latest_batch, scored_df.withColumns(extra_columns))
    return ProvisionalResult(predictions_table.read(), record)
