import math
import random
import sys
from itertools import combinations
from statistics import correlation

import pytest
from pyspark.sql.functions import array, col, cos, sin, when

from flybyte.operators.bins import MAX_CUTS, bin_counts, bin_values
from flybyte.operators.correlation import rank_correlations
from flybyte.queries.monitoring import feature_correlation
from flybyte.sources.tables import HISTORY
from tests.builders import NAN, day, flat_row, append_input_file, table, values

EXTREMES = [
    -math.inf,
    -5e-324,
    -0.0,
    0.0,
    5e-324,
    1.0,
    math.nextafter(1, 2),
    sys.float_info.max,
    math.inf,
]


def brute_force(rows, columns):
    def average_ranks(column):
        non_missing = [value for value in column if value not in (None, NAN)]
        ranks = {
            x: sum(value < x for value in non_missing) + (non_missing.count(x) + 1) / 2
            for x in non_missing
        }
        return [ranks.get(value) for value in column]

    ranked = {
        name: average_ranks([row[i] for row in rows])
        for i, name in enumerate(columns, 1)
    }
    for a, b in combinations(columns, 2):
        complete_pairs = [
            pair for pair in zip(ranked[a], ranked[b], strict=True) if None not in pair
        ]
        samples = [[pair[i] for pair in complete_pairs] for i in (0, 1)]
        is_defined = all(len(set(sample)) > 1 for sample in samples)
        yield a, b, len(complete_pairs), (
            pytest.approx(correlation(*samples), abs=1e-12) if is_defined else None
        )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_rows", [0, 1, 400])
def test_rank_correlations_match_brute_force(n_rows):
    rng = random.Random(n_rows)
    rows = [
        (
            n or None,
            rng.choice([0.5, rng.random(), round(rng.random(), 2)]),
            rng.choice([None, NAN, *EXTREMES]),
            EXTREMES[n // 2] if n < 2 * len(EXTREMES) else rng.uniform(-2, 2),
            None,
        )
        for n in range(n_rows)
    ]
    actual = rank_correlations(
        table(rows, "id int, a double, b double, c double, d double"), "id", "abcd"
    )
    assert values(actual) == list(brute_force(rows, "abcd"))


def test_feature_correlation_deduplicates_objects_including_null_ids(spark, tmp_path):
    orbits_by_id = {"a": (0.1, 0.3), "b": (0.2, 0.1), None: (0.3, 0.2)}
    latest = [
        flat_row(asteroid_id, moid_au=moid, eccentricity=ecc)
        for asteroid_id, (moid, ecc) in orbits_by_id.items()
    ]
    append_input_file(
        tmp_path,
        HISTORY,
        *latest,
        *latest,
        flat_row("a", day(-1)),
        flat_row(None, day(-1)),
    )
    correlations_df = feature_correlation(spark, str(tmp_path))
    actual = correlations_df.filter(
        "feature_a = 'moid_au' AND feature_b = 'eccentricity'"
    )
    assert values(actual, "n_objects", "rank_correlation") == [(3, pytest.approx(-0.5))]


def test_rank_join_does_not_shuffle_values(spark, plan, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).withColumns({"a": sin("id"), "b": cos("id")})
    assert "hashpartitioning(_hash" not in plan(rank_correlations(df, "id", "ab"))


@pytest.mark.parametrize("frequent", [0.25, math.inf])
def test_bin_count_is_bounded_and_only_single_value_bins_are_large(spark, frequent):
    skewed_col = when(col("id") % 5 == 0, frequent).otherwise(sin("id"))
    bins = bin_counts(
        bin_values(spark.range(500_000).select(array(skewed_col).alias("values")), 1)
    ).collect()
    assert len(bins) <= 2 * MAX_CUTS + 2
    large_bins = [
        (row["least"], row["greatest"], row["count"])
        for row in bins
        if row["count"] > 10_000
    ]
    assert large_bins == [(frequent, frequent, 100_000)]
