"""Streaming query that tracks weekly feature drift against a fixed baseline.

Each feature is binned on 200 baseline quantiles, and the streaming state is one count per week and bin.
Each quantile value has its own bin, so any other bin holds at most about 0.5% of the baseline. The binned
Kolmogorov-Smirnov (KS) statistic is therefore within that margin of the exact value for any input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, date_from_unix_date, explode, lit, transform
from pyspark.sql.streaming import StreamingQuery

from flybyte.functions.cells import CutPoints
from flybyte.functions.values import utc_date, week_start
from flybyte.operators.calendar import WEEK
from flybyte.operators.distributions import (
    ks_from_histograms,
    bucketize_values,
    with_feature_names,
)
from flybyte.operators.features import build_feature_rows
from flybyte.operators.sketches import (
    evenly_spaced_probabilities,
    compute_quantile_sketches,
)
from flybyte.schema import DATE, DOUBLE, INT, LONG, MODEL_FEATURES, STRING, struct_type
from flybyte.sources.scratch import materialize
from flybyte.store.feature_store import FeatureStore
from flybyte.store.keyed_table import Batch, TableSpec
from flybyte.streaming.runner import start, make_upsert_handler

WEEKLY_DRIFT_SPEC = TableSpec(
    name="weekly_drift",
    version=1,
    schema=struct_type(
        week_start=DATE, feature=STRING, n_baseline=LONG, n_current=LONG, ks_stat=DOUBLE
    ),
    key=(WEEK, "feature"),
    event_time=WEEK,
)
WEEKLY_BINS_SPEC = TableSpec(
    name="weekly_drift_cells",
    version=1,
    schema=struct_type(week_start=DATE, feature=INT, cell=INT, weight=LONG),
    key=(WEEK, "feature", "cell"),
    event_time=WEEK,
)

_BASELINE_RUN_KIND = "drift_stream_baseline"
_N_BIN_EDGES = 200


def stream_drift(
    store: FeatureStore, parsed_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each landing week's KS statistics against the baseline into the `WEEKLY_DRIFT_SPEC` table.

    The baseline is computed from the latest-per-object table on first start and reused across restarts.
    """
    bin_edges, baseline_df = _get_or_create_baseline(store)
    features_df = build_feature_rows(parsed_df).withColumn(
        WEEK, week_start(utc_date("landed_at"))
    )
    bins_table = store.table(WEEKLY_BINS_SPEC)

    def compute_drift(updated_counts_df: DataFrame) -> DataFrame:
        """Upsert a micro-batch's bin counts and return KS statistics for the affected weeks."""
        batch = Batch.of(updated_counts_df, WEEKLY_BINS_SPEC)
        bins_table.upsert(batch)
        current_df = bins_table.read_around(batch)
        weeks = transform(lit(batch.days).cast("array<int>"), date_from_unix_date)
        weekly_baseline_df = baseline_df.select(
            "*", explode(weeks).alias(WEEK), lit(False).alias("is_current")
        )
        histograms_df = weekly_baseline_df.unionByName(
            current_df.withColumn("is_current", lit(True))
        )
        ks_df = ks_from_histograms(histograms_df, [WEEK, "feature"], "cell")
        return with_feature_names(ks_df, MODEL_FEATURES)

    upsert = make_upsert_handler(store.table(WEEKLY_DRIFT_SPEC), compute_drift)
    return start(
        store,
        "drift",
        _count_by_bin(features_df, bin_edges, [WEEK]),
        upsert,
        interval,
        "update",
    )


def _get_or_create_baseline(store: FeatureStore) -> tuple[CutPoints, DataFrame]:
    if "cells" not in store.runs.runs(_BASELINE_RUN_KIND):
        latest_df = materialize(store.latest.read().select(*MODEL_FEATURES))
        sketches_df = compute_quantile_sketches(
            latest_df,
            (),
            MODEL_FEATURES,
            evenly_spaced_probabilities(_N_BIN_EDGES),
            2_000,
        )
        bin_edges = _to_bin_edges(
            store.runs.write(_BASELINE_RUN_KIND, "cuts", sketches_df)
        )
        return bin_edges, store.runs.write(
            _BASELINE_RUN_KIND, "cells", _count_by_bin(latest_df, bin_edges, ())
        )
    return _to_bin_edges(store.runs.read(_BASELINE_RUN_KIND, "cuts")), store.runs.read(
        _BASELINE_RUN_KIND, "cells"
    )


def _to_bin_edges(sketches_df: DataFrame) -> CutPoints:
    quantiles = dict(sketches_df.select("feature", "quantiles").collect())
    return {feature: quantiles.get(feature, []) for feature in MODEL_FEATURES}


def _count_by_bin(
    df: DataFrame, bin_edges: CutPoints, group_cols: Sequence[str]
) -> DataFrame:
    grouped = bucketize_values(df, group_cols, bin_edges).groupBy(
        *group_cols, "feature", "cell"
    )
    return grouped.agg(count("*").alias("weight"))
