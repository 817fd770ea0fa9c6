import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flybyte.functions.kolmogorov import p_value
from tests.brute_force import two_sample_p_value

HUGE_SAMPLE_SIZE = 10**12


@pytest.mark.parametrize(
    ("n", "m", "statistic", "expected"),
    [
        (5, 5, 0, 1),
        (5, 5, 1, 2 / 252),
        (3, 3, 1, 2 / 20),
        (4, 4, 0.5, 54 / 70),
        (2, 8, 1, 2 / 45),
    ],
)
def test_p_value_matches_hand_computed_cases(n, m, statistic, expected):
    assert p_value(n, m, statistic) == pytest.approx(expected)


@settings(database=None, derandomize=True, deadline=None, max_examples=300)
@given(st.integers(2, 60), st.integers(2, 60), st.floats(0, 1))
def test_small_samples_match_exact_counting(n, m, raw_statistic):
    statistic = math.ceil(raw_statistic * n * m) / (n * m)
    assert p_value(n, m, statistic) == pytest.approx(
        two_sample_p_value(n, m, statistic), abs=1e-10
    )


@pytest.mark.parametrize("steps", [1, 30, 192, 500])
def test_largest_exact_samples_match_reflection_formula(steps):
    n = 10_000

    def path_probability(offset):
        return math.prod((n - k) / (n + k + 1) for k in range(offset))

    term_indices = range(1, 1_000 // steps + 1)
    expected = 2 * sum(
        (-1) ** (k - 1) * path_probability(k * steps) for k in term_indices
    )
    assert p_value(n, n, steps / n) == pytest.approx(expected, abs=1e-9)


def test_p_value_is_exact_for_highly_unequal_sample_sizes():
    assert p_value(10_000, 7, 0.5) == pytest.approx(
        two_sample_p_value(7, 10_000, 0.5), abs=1e-10
    )


@pytest.mark.parametrize(
    ("size", "statistic", "expected"),
    [
        (2, 0.25, 1),
        (2, 0.4, 1 - 2 * 0.3**2),
        (2, 0.9, 2 * 0.1**2),
        (3, 1, 0),
        (10, 0.274, 0.3715203845),
    ],
)
def test_large_samples_use_one_sample_distribution(size, statistic, expected):
    assert p_value(HUGE_SAMPLE_SIZE, size, statistic) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("size", [20, 500, 2_000, 2_001, 50_000])
def test_one_sample_p_value_is_twice_one_sided_value_in_far_tail(size):
    statistic = 1.36 / math.sqrt(size)

    def term(j):
        log_binomial = (
            math.lgamma(size + 1) - math.lgamma(j + 1) - math.lgamma(size - j + 1)
        )
        prob_below = statistic + j / size
        return math.exp(
            log_binomial
            + (size - j) * math.log(1 - prob_below)
            + (j - 1) * math.log(prob_below)
        )

    one_sided = statistic * sum(map(term, range(math.ceil(size * (1 - statistic)))))
    assert p_value(HUGE_SAMPLE_SIZE, size, statistic) == pytest.approx(
        2 * one_sided, abs=2e-5
    )


@pytest.mark.parametrize("scaled", [0.1, 0.3, 0.5, 0.7, 1.0, 2.0, 3.5])
def test_p_value_is_continuous_at_switch_to_asymptotic_series(scaled):
    exact, asymptotic = (
        p_value(HUGE_SAMPLE_SIZE, size, scaled / math.sqrt(size))
        for size in (2_000, 2_001)
    )
    assert asymptotic == pytest.approx(exact, abs=2e-5)
