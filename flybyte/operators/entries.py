"""Flatten response entries into rows and report the malformed ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    posexplode_outer,
    rank,
    to_json,
)

from flybyte.functions.objects import (
    OBJECT_SCHEMA,
    validation_error,
    first_approach,
    flat_columns,
)
from flybyte.schema import FLAT_COLUMNS, OBJECT_ID

ENTRY = "entry"
WELL_FORMED = "is_well_formed"


def with_flat_columns(
    entries_df: DataFrame,
    approach_column: str | None = None,
    fallback_date: Column | None = None,
) -> DataFrame:
    """Replace the `entry` struct with an `is_well_formed` flag and the 18 flat columns.

    Uses the approach in `approach_column` if given, otherwise the object's first approach.
    """
    entry = col(ENTRY)
    approach = col(approach_column) if approach_column else first_approach(entry)
    flat_exprs = flat_columns(
        entry, approach, lit(None) if fallback_date is None else fallback_date
    )
    return entries_df.select(
        *(name for name in entries_df.columns if name not in (ENTRY, approach_column)),
        validation_error(entry, approach).isNull().alias(WELL_FORMED),
        *(flat_exprs[name].alias(name) for name in FLAT_COLUMNS),
    )


def explode_approaches(
    entries_df: DataFrame, position_column: str, fallback_date: Column | None = None
) -> DataFrame:
    """Return one flat row per approach, indexed by `position_column`. Objects with no approaches are kept."""
    entry = col(ENTRY)
    approaches = entry["close_approach_data"]
    # Trim the array to one element to avoid copying all of it into every exploded row.
    trimmed_entry = entry.withField("close_approach_data", F.slice(approaches, 1, 1))
    exploded_df = (
        entries_df.withColumns({ENTRY: trimmed_entry, "listed": approaches})
        .select("*", posexplode_outer("listed").alias(position_column, "approach"))
        .drop("listed")
    )
    return with_flat_columns(exploded_df, "approach", fallback_date)


def filter_well_formed(flat_df: DataFrame) -> DataFrame:
    """Filter the output of `with_flat_columns` to well-formed rows and drop the flag."""
    return flat_df.filter(WELL_FORMED).drop(WELL_FORMED)


def keep_latest_responses(flat_df: DataFrame, request_key: str) -> DataFrame:
    """Return the distinct well-formed rows of the latest response for each `request_key` value.

    Every response must have at least one row, even if malformed. Spark also applies the rank limit before
    the shuffle, so each task emits only one response's rows per request, however often it was repeated.
    """
    response_rank = rank().over(
        Window.partitionBy(request_key).orderBy(desc("response_id"))
    )
    return filter_well_formed(
        flat_df.withColumn("_age", response_rank).filter(col("_age") == 1).drop("_age")
    ).distinct()


def rejected_entries(raw_entries_df: DataFrame) -> DataFrame:
    """Return the distinct malformed entries with their id, rejection reason and JSON.

    `entry` must still be a variant. As in `parse_responses`, a generator prevents it from being cast twice.
    """
    typed_entry = col("typed")
    return (
        raw_entries_df.withColumn(
            "typed", explode(array(col(ENTRY).try_cast(OBJECT_SCHEMA)))
        )
        .withColumns(
            {
                OBJECT_ID: typed_entry["id"],
                "reason": validation_error(typed_entry, first_approach(typed_entry)),
            }
        )
        .filter(col("reason").isNotNull())
        .withColumn("object_json", to_json(ENTRY))
        .drop(ENTRY, "typed")
        .distinct()
    )
