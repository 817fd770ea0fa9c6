"""Running totals and lagged values over groups that are too large for one task.

A plain window sorts each group in a single task. Here the rows are first range-partitioned into
slices of similar size. One window runs within each slice, and a second propagates a one-row
summary across slices. The result is exact regardless of the partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    inline,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from flybyte.sources.scratch import materialize

SLICE = "_slice"


def sliced(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add a slice ID that increases with `order` within each group.

    Spark resamples the boundaries on each evaluation, so materialize the result before reusing it.
    """
    return rows.repartitionByRange(*by, *order).withColumn(SLICE, spark_partition_id())


def preceding_rows_window(
    by: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_totals(
    rows: DataFrame, order: Column, counts: Sequence[str]
) -> DataFrame:
    """Add `<count>_before` (the sum over preceding rows) and `<count>_overall` for each count column."""
    sliced_df = materialize(sliced(rows, (), [order]))
    slice_totals_df = sliced_df.groupBy(SLICE).agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    # One row per shuffle partition, regardless of input size.
    offsets_df = slice_totals_df.select(
        SLICE,
        *(
            F.sum(name).over(preceding_rows_window((), [SLICE])).alias(f"{name}_before")
            for name in counts
        ),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"{name}_overall")
            for name in counts
        ),
    )
    slice_window = preceding_rows_window([SLICE], [order])
    running_totals = {
        f"{name}_before": zeroifnull(f"{name}_before")
        + zeroifnull(F.sum(name).over(slice_window))
        for name in counts
    }
    return (
        sliced_df.join(broadcast(offsets_df), SLICE)
        .withColumns(running_totals)
        .drop(SLICE)
    )


def with_previous(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the last non-null `value` in the group's preceding rows. Keys must be non-null."""
    sliced_df = materialize(sliced(rows, by, order)).withColumn("_value", value)
    has_value = col("_value").isNotNull()
    # Only a slice's first group can start in an earlier slice, and only its last value can carry forward.
    # That leaves at most two rows per shuffle partition, regardless of the number of groups.
    sort_key = struct(*by, *order)
    typed_null = when(lit(False), col("_value"))
    first_row = min_by(struct(*by, SLICE, typed_null.alias("_value")), sort_key)
    last_non_null_row = max_by(struct(*by, SLICE, "_value"), when(has_value, sort_key))
    carry_forward_df = (
        sliced_df.groupBy(SLICE)
        .agg(array_compact(array(first_row, last_non_null_row)).alias("edges"))
        .select(inline("edges"))
        .withColumn(
            "_carried", _last_value(preceding_rows_window(by, [SLICE, has_value]))
        )
        .filter(~has_value)
        .drop("_value")
    )
    previous_in_slice = _last_value(preceding_rows_window([*by, SLICE], order))
    return (
        sliced_df.withColumn(name, previous_in_slice)
        .join(broadcast(carry_forward_df), [*by, SLICE], "left")
        .select(*rows.columns, coalesce(name, "_carried").alias(name))
    )


def _last_value(window: WindowSpec) -> Column:
    return last("_value", ignorenulls=True).over(window)
