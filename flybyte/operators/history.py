"""Latest-record selection and change detection for approaches and objects."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, struct, when

from flybyte.operators.features import (
    enforce_types,
    filter_storable_rows,
    with_derived_features,
)
from flybyte.operators.keyed import keep_last
from flybyte.operators.ordered import with_previous
from flybyte.schema import (
    APPROACH_DATE,
    APPROACH_KEY,
    FEATURE_COLUMNS,
    FLAT_COLUMNS,
    LABEL,
    OBJECT_ID,
)


def latest_per_object(df: DataFrame) -> DataFrame:
    """Return the row with the latest approach date for each object."""
    return keep_last(df, [OBJECT_ID], [APPROACH_DATE])


def latest_features(history_df: DataFrame) -> DataFrame:
    """Return each object's latest feature row. Features are derived after the shuffle to reduce its size."""
    return with_derived_features(latest_per_object(history_df.select(*FLAT_COLUMNS)))


def latest_per_approach(parsed_df: DataFrame) -> DataFrame:
    """Return the feature row for the latest storable version of each approach in the parsed log."""
    versions_df = filter_storable_rows(parsed_df.select("ingest_seq", *FLAT_COLUMNS))
    return with_derived_features(keep_last(versions_df, APPROACH_KEY, ["ingest_seq"]))


def latest_measurements(parsed_df: DataFrame) -> DataFrame:
    """Return the features for the latest version of each approach in the parsed log, even if not storable."""
    versions_df = enforce_types(parsed_df.select("ingest_seq", *FLAT_COLUMNS)).dropna(
        subset=APPROACH_KEY
    )
    return with_derived_features(keep_last(versions_df, APPROACH_KEY, ["ingest_seq"]))


def history_as_of(parsed_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the feature rows that landed strictly before `as_of`, with version counts."""
    if as_of.tzinfo is None:
        raise ValueError("the moment needs a time zone")
    versions_df = filter_storable_rows(
        parsed_df.filter(col("landed_at") < as_of).drop("landed_at")
    )
    snapshot_df = keep_last(
        versions_df,
        APPROACH_KEY,
        ["ingest_seq"],
        n_versions=count_distinct("ingest_seq"),
    )
    return with_derived_features(snapshot_df).select(
        *FEATURE_COLUMNS, "ingest_seq", "n_versions"
    )


def change_report(parsed_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Dry-run an upsert of the parsed log, classifying each approach as insert, update or unchanged."""
    value_columns = [name for name in FLAT_COLUMNS if name not in APPROACH_KEY]
    stored = col("stored")
    change_flags = {name: ~col(name).eqNullSafe(stored[name]) for name in value_columns}
    n_changed = when(
        stored.isNotNull(), sum(flag.cast("int") for flag in change_flags.values())
    )
    action = (
        when(stored.isNull(), "insert")
        .when(col("n_changed") > 0, "update")
        .otherwise("unchanged")
    )
    stored_df = history_df.select(*APPROACH_KEY, struct(*value_columns).alias("stored"))
    return (
        latest_per_approach(parsed_df)
        .join(stored_df, list(APPROACH_KEY), "left")
        .withColumn("n_changed", n_changed)
        .select(
            *APPROACH_KEY,
            "ingest_seq",
            action.alias("action"),
            "n_changed",
            when(stored.isNotNull(), change_flags[LABEL]).alias("label_changed"),
        )
    )


def label_revisions(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed rows whose label differs from the same object's previous row."""
    labels_df = (
        parsed_df.filter(col(OBJECT_ID).isNotNull())
        .select(OBJECT_ID, "ingest_seq", "landed_at", col(LABEL).alias("label"))
        .distinct()
    )
    label_version = struct("ingest_seq", "label")
    return (
        with_previous(labels_df, [OBJECT_ID], ["ingest_seq"], label_version, "previous")
        .filter(col("label") != col("previous.label"))
        .select(
            OBJECT_ID,
            "ingest_seq",
            col("previous.ingest_seq").alias("previous_seq"),
            "landed_at",
            col("previous.label").alias("old_label"),
            col("label").alias("new_label"),
        )
    )
