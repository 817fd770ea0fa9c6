import math
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations_with_replacement

import pytest
from pyspark.sql.functions import lit, sin

from flybyte.ml.segments import rank_weak_segments
from flybyte.operators import ordered
from flybyte.schema import LABEL, PREDICTED
from tests.builders import NAN, table, values

FEATURES = ("smooth", "tied", "rare", "absent")
INPUT_SCHEMA = (
    f"{', '.join(f'{name} double' for name in FEATURES)}, {PREDICTED} int, {LABEL} int"
)


def brute_force(rows):
    def get_quartile(row, i):
        observed = [
            other[i] for other in rows if other[i] is not None and other[i] is not NAN
        ]
        return (
            0
            if row[i] in (None, NAN)
            else 1 + 4 * sum(value < row[i] for value in observed) // len(observed)
        )

    errors = defaultdict(list)
    for row in rows:
        quartiles = [(name, get_quartile(row, i)) for i, name in enumerate(FEATURES)]
        for a, b in combinations_with_replacement(quartiles, 2):
            errors[*a, *b].append(row[-2] - row[-1])
    rates = {
        key: Fraction(sum(map(abs, residuals)), len(residuals))
        for key, residuals in errors.items()
    }
    excess = {
        key: len(errors[key]) * (rates[key] - rates["absent", 0, "absent", 0])
        for key in errors
    }
    return [
        (
            *key,
            len(residuals),
            residuals.count(1),
            residuals.count(-1),
            float(rates[key]),
            float(excess[key]),
        )
        + (1 + sum(other > excess[key] for other in excess.values()),)
        for key, residuals in sorted(errors.items())
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_rows", [0, 1, 203])
def test_segments_match_brute_force(n_rows):
    rng = random.Random(n_rows)
    tied_values = [None, NAN, -0.0, 0.0, 0.0, 0.0, 1.0]
    rows = [
        (
            rng.random(),
            rng.choice(tied_values),
            n / 2 if n < 3 else None,
            None,
            *rng.choices([0, 1], k=2),
        )
        for n in range(n_rows)
    ]
    assert values(
        rank_weak_segments(table(rows, INPUT_SCHEMA), FEATURES)
    ) == brute_force(rows)


@pytest.mark.usefixtures("many_partitions")
def test_segments_include_duplicate_rows_and_infinite_values():
    rng = random.Random(0)
    extreme_values = [-math.inf, -1e308, None, 1e308, math.inf]
    rows = [
        (
            rng.gauss(),
            rng.choice(extreme_values),
            float(n % 40),
            None,
            *rng.choices([0, 1], k=2),
        )
        for n in range(150)
    ] * 2
    assert values(
        rank_weak_segments(table(rows, INPUT_SCHEMA), FEATURES)
    ) == brute_force(rows)


def test_exact_quartiles_are_computed_without_full_sort(spark, monkeypatch):
    sorted_row_counts = []
    original_sliced = ordered.sliced

    def sliced_spy(rows, by, order):
        sorted_row_counts.append(rows.count())
        return original_sliced(rows, by, order)

    monkeypatch.setattr(ordered, "sliced", sliced_spy)
    scored_df = spark.range(20_000).withColumns(
        {"smooth": sin("id"), PREDICTED: lit(1), LABEL: lit(0)}
    )
    segments_df = rank_weak_segments(scored_df, ["smooth"])
    assert values(segments_df, "band_a", "n_objects") == [
        (quartile, 5_000) for quartile in (1, 2, 3, 4)
    ]
    assert sum(sorted_row_counts) < 1_000
