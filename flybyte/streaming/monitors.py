"""Streaming queries for data quality metrics and prediction profiles over one-week sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, explode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from flybyte.dates import MONITOR_DAYS
from flybyte.functions.values import days_around, utc_date, replace_nan_with_null
from flybyte.operators.predictions import prediction_profile
from flybyte.operators.quality import count_nulls, with_health
from flybyte.schema import (
    APPROACH_DATE,
    BOOLEAN,
    DATE,
    DOUBLE,
    FLAT_COLUMNS,
    INT,
    LONG,
    struct_type,
)
from flybyte.store.feature_store import FeatureStore
from flybyte.store.keyed_table import Batch, TableSpec
from flybyte.streaming.runner import start, make_upsert_handler

WINDOW = ("window_start", "window_end")

_LANDING_DATE = "landed_on"

LANDED_ROWS_SPEC = TableSpec(
    "landed_rows",
    1,
    struct_type(landed_on=DATE, ingest_seq=LONG, n_nulls=INT),
    (_LANDING_DATE, "ingest_seq"),
    _LANDING_DATE,
)
LANDED_DAYS_SPEC = TableSpec(
    "landed_days",
    1,
    struct_type(landed_on=DATE, n_rows=LONG, n_nulls=LONG),
    (_LANDING_DATE,),
    _LANDING_DATE,
)


def _make_window_table_spec(name: str, **metric_types: DataType) -> TableSpec:
    schema = struct_type(window_start=DATE, window_end=DATE, **metric_types)
    return TableSpec(name, 1, schema, key=("window_start",), event_time="window_start")


QUALITY_WINDOWS_SPEC = _make_window_table_spec(
    "quality_windows", n_rows=LONG, n_nulls=LONG, null_ratio=DOUBLE, is_healthy=BOOLEAN
)
PROFILE_WINDOWS_SPEC = _make_window_table_spec(
    "profile_windows",
    n_predictions=LONG,
    mean_proba=DOUBLE,
    std_proba=DOUBLE,
    pct_hazardous=DOUBLE,
)


def stream_quality(
    store: FeatureStore, parsed_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert row and null counts per one-week landing date window into the `QUALITY_WINDOWS_SPEC` table.

    Late rows are never dropped, and redelivered rows count once. Duplicates share a landing time, so rows
    are deduplicated in a table organized by landing date, and only the dates in a micro-batch are recounted.
    """
    seen_table, daily_table, windows_table = map(
        store.table, (LANDED_ROWS_SPEC, LANDED_DAYS_SPEC, QUALITY_WINDOWS_SPEC)
    )

    def update_quality_metrics(batch_df: DataFrame, _: int) -> None:
        batch = Batch.of(batch_df, LANDED_ROWS_SPEC)
        if not seen_table.upsert(batch):
            return
        aggs = count("*").alias("n_rows"), F.sum("n_nulls").alias("n_nulls")
        daily_batch = Batch.of(
            seen_table.read_around(batch).groupBy(_LANDING_DATE).agg(*aggs),
            LANDED_DAYS_SPEC,
        )
        daily_table.upsert(daily_batch)
        window_counts_df = (
            _assign_sliding_windows(daily_table.read(), _LANDING_DATE)
            .join(
                _assign_sliding_windows(daily_batch.rows, _LANDING_DATE),
                "window_start",
                "left_semi",
            )
            .groupBy(*WINDOW)
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_nulls").alias("n_nulls"))
        )
        windows_table.upsert(with_health(window_counts_df, len(FLAT_COLUMNS)))

    null_counts_df = replace_nan_with_null(parsed_df).select(
        utc_date("landed_at").alias(_LANDING_DATE),
        "ingest_seq",
        count_nulls(FLAT_COLUMNS).alias("n_nulls"),
    )
    return start(store, "quality", null_counts_df, update_quality_metrics, interval)


def stream_profile(
    store: FeatureStore, predictions_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the prediction profile per one-week approach date window into the `PROFILE_WINDOWS_SPEC` table."""
    profiles_df = prediction_profile(
        _assign_sliding_windows(predictions_df, APPROACH_DATE), WINDOW
    )
    upsert = make_upsert_handler(store.table(PROFILE_WINDOWS_SPEC), lambda df: df)
    return start(store, "profile", profiles_df, upsert, interval, "update")


def _assign_sliding_windows(rows: DataFrame, date_col: str) -> DataFrame:
    window_starts = explode(days_around(date_col, 1 - MONITOR_DAYS, 0))
    return rows.withColumn("window_start", window_starts).withColumn(
        "window_end", date_add("window_start", MONITOR_DAYS)
    )
