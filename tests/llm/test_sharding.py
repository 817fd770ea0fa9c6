import re
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from flybyte.llm.queries import read_table, shard_assignment
from flybyte.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    get_physical_plan,
    with_conflicting_columns,
)


def make_documents_df(spark, n_rows: int):
    return spark.range(n_rows).select(
        col("id").alias("doc_id"), lit("the same text").alias("text")
    )


def collect_shard_assignments(sharded_df) -> dict:
    return {row.doc_id: (row.shard, row.slot) for row in sharded_df.collect()}


def assign_shards_sequentially(
    spark, n_rows: int, n_shards: int, virtual_nodes: int, slack: float
) -> dict:
    """Assign rows one at a time to the next shard clockwise on the hash ring that has capacity."""
    range_df = spark.range(n_shards * virtual_nodes)
    node_ids_df = range_df.selectExpr(f"int(id % {n_shards}) s", f"id div {n_shards} v")
    ring = sorted(
        node_ids_df.select(shiftrightunsigned(xxhash64("s", "v"), 2), "s").collect()
    )
    capacity, remainder = divmod(n_rows + int(n_rows * slack), n_shards)
    loads, assignments = [0] * n_shards, {}
    positions_df = spark.range(n_rows).select(
        shiftrightunsigned(xxhash64("id"), 2), "id"
    )
    for position, doc_id in sorted(positions_df.collect()):
        start = bisect_left(ring, (position,))
        shard = next(
            shard
            for _, shard in ring[start:] + ring
            if loads[shard] < capacity + (shard < remainder)
        )
        assignments[doc_id] = shard, loads[shard]
        loads[shard] += 1
    return assignments


def assert_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    assert max(counts.values()) - min(counts[shard] for shard in range(n_shards)) <= 1
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("n_rows", "n_shards", "nodes", "slack"),
    [(1_003, 7, 5, 0), (900, 9, 1, 0.2), (3, 8, 4, 0), (20, 1, 1, 0)],
)
def test_assignment_matches_sequential_reference(spark, n_rows, n_shards, nodes, slack):
    actual = collect_shard_assignments(
        assign_shards(make_documents_df(spark, n_rows), n_shards, slack, nodes)
    )
    assert actual == assign_shards_sequentially(spark, n_rows, n_shards, nodes, slack)


@pytest.mark.parametrize(("slack", "most_moved"), [(0, 0.12), (0.3, 0.06)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        collect_shard_assignments(
            assign_shards(make_documents_df(spark, 20_000), n_shards, slack)
        )
        for n_shards in (20, 21)
    )
    assert sum(
        before[doc_id][0] != after[doc_id][0] for doc_id in before
    ) < most_moved * len(before)


def test_assigns_slots_to_edge_case_rows_without_python_udfs(spark):
    docs_df = with_conflicting_columns(
        corpus(spark, EDGE_CASE_DOCUMENTS), "shard", "slot"
    )
    sharded_df = assign_shards(docs_df, 3)
    assert sharded_df.columns == docs_df.columns
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(sharded_df)
    )
    rows = sharded_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert_balanced_and_contiguous(rows, 3)
    assert assign_shards(corpus(spark, []), 3).collect() == []


@pytest.mark.usefixtures("many_partitions")
def test_skewed_duplicates_are_ranked_across_multiple_tasks(spark):
    ids_df = spark.range(8_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, id, null) as doc_id"
    )
    sharded_df = assign_shards(ids_df.withColumn("text", lit("the same text")), 5)
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert len(rows) == 8_000
    assert_balanced_and_contiguous(rows, 5)
    assert max(Counter(row.task for row in rows if row.doc_id is None).values()) < 3_000


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, 100), 4), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(25))


def test_query_returns_metadata_for_every_document(spark, small_data):
    rows = shard_assignment(spark, small_data).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, small_data, "documents").collect()
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert_balanced_and_contiguous(rows, 40)
