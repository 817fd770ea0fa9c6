"""Regression tests for the physical plan properties that the jobs need in order to scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, nullif, when

from flybyte.operators import catalog, feed, orbits
from flybyte.operators.bloom import BloomFilter
from flybyte.operators.keyed import (
    find_hot_keys,
    keep_last,
    skew_aware_join,
    prefilter_by_keys,
)
from flybyte.operators.ordered import SLICE, sliced
from flybyte.queries import features, models, performance, reports, responses
from flybyte.sources.scratch import get_checkpoint_folder


@pytest.mark.parametrize(
    ("query", "n_tables"),
    [
        (responses.feed_flatten, 1),
        (responses.lookup_flatten, 1),
        (responses.catalog_first_copies, 1),
        (responses.ingest_summary, 1),
        (responses.orbit_gap_repair, 1),
        (responses.orbital_enrich, 2),
        (responses.response_health, 3),
    ],
)
def test_response_bodies_are_parsed_once_in_jvm(
    spark, tiny_data, plan, query, n_tables
):
    plan_text = plan(query(spark, tiny_data))
    assert plan_text.count("parseJson") == n_tables
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (orbits.latest_orbits, "lookup_responses"),
        (orbits.flatten_lookups, "lookup_responses"),
        (catalog.deduplicate_catalog, "catalog_responses"),
        (feed.flatten_feed, "feed_responses"),
    ],
)
def test_no_json_is_aggregated_sorted_or_shuffled(
    spark, tiny_data, configure, operator, table
):
    def iter_wide_input_schemas(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        for child in children:
            if re.search("Aggregate|Sort|Exchange", node.nodeName()):
                yield child.schema().catalogString()
            yield from iter_wide_input_schemas(child)

    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = operator(spark.read.parquet(f"{tiny_data}/{table}.parquet"))
    schemas = " ".join(
        iter_wide_input_schemas(result_df._jdf.queryExecution().executedPlan())
    )
    assert "asteroid_id" in schemas
    assert not re.search("body|document|variant", schemas)


def test_predicate_pushdown_and_column_pruning_apply_to_both_scans(
    spark, tiny_data, plan
):
    scans = re.findall(
        r"PushedFilters: .*", plan(performance.lagged_performance(spark, tiny_data))
    )
    assert len(scans) == 2
    for scan in scans:
        assert "GreaterThanOrEqual(close_approach_date,2025-05-24)" in scan
        assert "name:string" not in scan


def test_view_read_pushes_down_date_bounds(spark, tiny_data, plan):
    view_df = features.view_batch_read(spark, tiny_data)
    assert "LessThanOrEqual(close_approach_date,2025-06-29)" in plan(view_df)


def test_scoring_uses_one_arrow_eval_and_no_shuffle(spark, tiny_data, plan):
    plan_text = plan(models.batch_score(spark, tiny_data))
    assert plan_text.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan_text


def test_top_hazards_are_limited_before_shuffle(spark, tiny_data, plan):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan(reports.daily_top_hazards(spark, tiny_data)),
    )


def test_skew_aware_join_splits_skewed_partition(spark, plan, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8kb",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8kb",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    latest_df = keep_last(df.withColumnRenamed("id", "version"), ["key"], ["version"])
    joined_df = skew_aware_join(df, latest_df, "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)


def test_find_hot_keys_returns_only_high_frequency_keys(spark):
    key = when(col("id") % 5 > 0, col("id") % 5_000).otherwise(0)
    assert find_hot_keys(spark.range(50_000).withColumn("key", key), "key") == [0]


@pytest.mark.parametrize(("n_keys", "n_kept"), [(10, 10), (1_000_000, 200)])
def test_prefilter_broadcasts_only_small_key_sets(spark, plan, n_keys, n_kept):
    filtered_df = prefilter_by_keys(spark.range(-100, 100), spark.range(n_keys))
    assert filtered_df.count() == n_kept
    assert ("Broadcast" in plan(filtered_df)) == (n_keys == 10)


@pytest.mark.parametrize(
    ("max_blocks", "most_others"), [(10_000, 5), (200, 1_500), (1, 90_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_blocks, most_others
):
    df = spark.range(100_000).select(
        nullif("id", lit(0)).cast("string").alias("key"), "id"
    )
    bloom = BloomFilter.of(df.filter("id % 10 = 0").select("key"), 10_000, max_blocks)
    n_true_pos, n_false_pos = (
        bloom.passing(df)
        .selectExpr("count_if(id % 10 = 0)", "count_if(id % 10 > 0)")
        .first()
    )
    assert (n_true_pos, bloom.failing(df).count()) == (10_000, 90_000 - n_false_pos)
    assert n_false_pos <= most_others
    assert bloom.blocks.count() <= max_blocks


@pytest.mark.usefixtures("many_partitions")
def test_large_group_is_distributed_evenly_across_slices(spark):
    df = spark.range(40_000).withColumn("key", lit("hot"))
    sizes = [
        row["count"]
        for row in sliced(df, ["key"], ["id"]).groupBy(SLICE).count().collect()
    ]
    assert len(sizes) == 8
    assert max(sizes) < 8_000


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
