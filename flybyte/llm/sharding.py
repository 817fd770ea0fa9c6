"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. Rows are assigned in ring order, each to the first node
clockwise whose shard has spare capacity. A node therefore receives one contiguous range of rows, and the
ranges depend only on the row counts between nodes. They are computed from that small table of counts,
and each row is then joined to its range by rank. Everything uses built-in Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from flybyte.llm.corpus import document_id, unpack_result, utf8_text
from flybyte.operators.ordered import SLICE, preceding_rows_window, sliced
from flybyte.sources.scratch import materialize

VIRTUAL_NODES = 128

# Every broadcast and single-task stage here has at most 4 * MAX_NODES rows, or one row per task.
MAX_NODES = 1 << 17

_RING_BITS = 62


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    key: Column | None = None,
) -> DataFrame:
    """Add `shard` (0 to `n_shards` - 1) and `slot`, a contiguous zero-based row index within the shard.

    No shard gets more than 1 + `slack` times the mean row count, rounded up; with zero slack, counts differ
    by at most one. More slack lets more rows stay on their nearest node, so fewer are reassigned when rows
    or shards are added. `key` is hashed to get a row's ring position. It defaults to `doc_id`, falling back
    to the text when the id is null; otherwise the text is irrelevant, even if null, long or duplicated.

    Every row gets a unique slot, including duplicates. Rows with equal keys are ordered by a hash of all
    their columns and spread over as many tasks as their count requires. The rows are shuffled once and
    checkpointed once. An empty corpus returns no rows.
    """
    n_nodes = n_shards * virtual_nodes
    if min(n_shards, virtual_nodes) < 1 or n_nodes > MAX_NODES or slack < 0:
        raise ValueError(
            f"the ring takes 1 to {MAX_NODES} nodes in all, and slack can't be negative"
        )
    key = coalesce(document_id(), xxhash64(utf8_text())) if key is None else key
    rows = docs.select(struct("*").alias("row"), _ring_position(key).alias("position"))
    bin_bits = _RING_BITS - n_nodes.bit_length() + 1
    ring = _build_ring_ranges(docs.sparkSession, n_shards, virtual_nodes, bin_bits)
    range_counts = materialize(
        ring.join(
            _join_ring_ranges(rows, ring, bin_bits).groupBy("last").count(),
            "last",
            "left",
        ).withColumns(
            {
                "reached": zeroifnull(F.sum("count").over(Window.orderBy("last"))),
                "total": zeroifnull(F.sum("count").over(Window.partitionBy())),
            }
        )
    )
    n_rows = range_counts.first().total
    stride = n_rows // n_nodes + 1
    rank_ranges = _assign_rank_ranges(
        range_counts, n_shards, room=n_rows + int(n_rows * slack)
    ).withColumn(
        "stretch",
        explode(
            sequence(
                _integer_divide("first_rank", stride),
                _integer_divide("last_rank", stride),
            )
        ),
    )
    ranked = _rank_by_ring_position(rows)
    rank = col("rank")
    same_bin = _integer_divide("rank", stride) == col("stretch")
    in_range = same_bin & rank.between(col("first_rank"), col("last_rank"))
    result = struct(
        "shard", (col("first_slot") + rank - col("first_rank")).alias("slot")
    )
    return unpack_result(
        ranked.join(broadcast(rank_ranges), in_range).select(
            "row", result.alias("result")
        )
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to a new Parquet directory, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def _ring_position(*columns: Column) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - _RING_BITS)


def _rank_by_ring_position(rows: DataFrame) -> DataFrame:
    """Return each `row` with its `rank` on the ring. The input partition id breaks ties between duplicates."""
    row_hash = xxhash64(to_json("row"))
    partition_id = spark_partition_id()
    keyed = rows.select("row", struct("position", row_hash, partition_id).alias("turn"))
    ordered = sliced(keyed, (), ["turn"]).sortWithinPartitions("turn")
    # Generated ids are consecutive within a partition, so a per-slice offset turns them into global ranks.
    slices = materialize(
        ordered.select("row", SLICE, monotonically_increasing_id().alias("number"))
    )
    slice_stats = slices.groupBy(SLICE).agg(
        count("*").alias("n_rows"), F.min("number").alias("first")
    )
    n_preceding = zeroifnull(F.sum("n_rows").over(preceding_rows_window((), [SLICE])))
    offsets = slice_stats.select(SLICE, (n_preceding - col("first")).alias("shift"))
    return slices.join(broadcast(offsets), SLICE).selectExpr(
        "row", "number + shift as rank"
    )


def _integer_divide(column: str, divisor: int) -> Column:
    return expr(f"{column} div {divisor}")


def _build_ring_ranges(
    spark: SparkSession, n_shards: int, virtual_nodes: int, bin_bits: int
) -> DataFrame:
    """Split the ring at every node and fixed-width bin boundary.

    Each range covers positions `first` to `last`, and has a `shard` if it ends at a node.
    """
    shard = (col("id") % n_shards).cast("int")
    nodes = spark.range(n_shards * virtual_nodes, numPartitions=1).select(
        _ring_position(shard, _integer_divide("id", n_shards)).alias("last"),
        shard.alias("shard"),
    )
    bin_ends = spark.range(1 << _RING_BITS - bin_bits, numPartitions=1).select(
        shiftleft(col("id") + 1, bin_bits) - 1, lit(None)
    )
    boundaries = (
        nodes.union(bin_ends)
        .coalesce(1)
        .groupBy("last")
        .agg(F.min("shard").alias("shard"))
    )
    return boundaries.withColumn(
        "first", lag("last", default=-1).over(Window.orderBy("last")) + 1
    )


def _join_ring_ranges(rows: DataFrame, ring: DataFrame, bin_bits: int) -> DataFrame:
    same_bin = shiftright("position", bin_bits) == shiftright("last", bin_bits)
    return rows.join(
        broadcast(ring), same_bin & col("position").between(col("first"), col("last"))
    )


def _assign_rank_ranges(range_counts: DataFrame, n_shards: int, room: int) -> DataFrame:
    """Return each node's assigned range, `first_rank` to `last_rank`, with its `shard` and `first_slot`."""
    # Rows that overflow the end of the ring wrap around for a second pass, in which all rows are eligible.
    nodes = range_counts.filter(col("shard").isNotNull()).select(
        posexplode(array("reached", "total")).alias("lap", "arrived"), "last", "shard"
    )
    sorted_nodes = sort_array(collect_list(struct("lap", "last", "shard", "arrived")))
    end_ranks = nodes.agg(sorted_nodes.alias("tour")).select(
        posexplode(_shard_end_ranks(col("tour"), n_shards, room)).alias(
            "shard", "closing"
        )
    )
    order_by = ["lap", "last"]
    return (
        nodes.join(broadcast(end_ranks), "shard")
        .withColumn("last_rank", least("arrived", "closing") - 1)
        .withColumn(
            "first_rank",
            zeroifnull(
                F.max("last_rank").over(preceding_rows_window((), order_by)) + 1
            ),
        )
        .withColumn("taken", col("last_rank") - col("first_rank") + 1)
        .filter(col("taken") > 0)
        .withColumn(
            "first_slot",
            zeroifnull(F.sum("taken").over(preceding_rows_window(["shard"], order_by))),
        )
        .select("shard", "first_rank", "last_rank", "first_slot")
    )


def _shard_end_ranks(sorted_nodes: Column, n_shards: int, room: int) -> Column:
    """Traverse the ring and return each shard's exclusive end rank, given a total capacity of `room` rows."""

    def assign_rows(state: Column, node: Column) -> Column:
        shards, shard_id = state["shards"], node["shard"]
        n_assigned = least(node["arrived"] - state["placed"], shards[shard_id]["room"])
        end_rank = state["placed"] + n_assigned
        shard_state = struct(
            (shards[shard_id]["room"] - n_assigned).alias("room"),
            end_rank.alias("closing"),
        )
        other_shards = F.slice(shards, 1, shard_id), F.slice(
            shards, shard_id + 2, n_shards
        )
        updated = concat(other_shards[0], array(shard_state), other_shards[1])
        return when(
            n_assigned > 0, struct(end_rank.alias("placed"), updated.alias("shards"))
        ).otherwise(state)

    zero = lit(0).cast("long")
    capacity, extra = divmod(room, n_shards)
    empty_shards = transform(
        sequence(lit(0), lit(n_shards - 1)),
        lambda shard_id: struct(
            ((shard_id < extra).cast("long") + capacity).alias("room"),
            zero.alias("closing"),
        ),
    )
    initial_state = struct(zero.alias("placed"), empty_shards.alias("shards"))
    return aggregate(sorted_nodes, initial_state, assign_rows)["shards"]["closing"]
