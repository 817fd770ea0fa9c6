import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flybyte.llm import minhash
from flybyte.llm.minhash import minhash_groups
from flybyte.llm.minmax_signatures import MinMaxScheme
from flybyte.llm.queries import jaccard_groups, read_table
from flybyte.llm.shingles import build_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    huge_text,
    random_text,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(documents, width, threshold_percent):
    shingle_sets = [get_shingles(text, width) for _, text in documents]
    labels = list(range(len(shingle_sets)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b) if labels[a] != labels[b] else 0
        if overlap and 100 * overlap >= threshold_percent * (
            len(set_a) + len(set_b) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = defaultdict(list)
    for label, (doc_id, _) in zip(labels, documents, strict=True):
        ids_by_label[label] += [doc_id] * (doc_id is not None)
    component_ids = [min(ids_by_label[label], default=None) for label in labels]
    return Counter(
        (
            doc_id,
            len(shingles),
            component_id,
            doc_id is not None and doc_id == component_id,
        )
        for (doc_id, _), shingles, component_id in zip(
            documents, shingle_sets, component_ids, strict=True
        )
    )


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of candidate pairs sent to exact set comparison in each round."""
    counts, original_confirm = [], minhash._confirmed

    def count_and_confirm(pairs, *args):
        counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(minhash, "_confirmed", count_and_confirm)
    return counts


@settings(deadline=None)
@given(
    st.lists(st.text("abAÉé \t\n\x0b\x1c\x85\x00", max_size=40), min_size=1),
    st.integers(1, 30),
)
def test_shingle_set_sizes_and_overlaps_match_python_sets(texts, width):
    actual = build_shingle_sets(pa.array(texts, pa.binary()), width)
    expected = [get_shingles(text, width) for text in texts]
    left, right = np.indices((len(texts), len(texts))).reshape(2, -1)
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    assert actual.overlaps(left, right).tolist() == [
        len(set_a & set_b) for set_a in expected for set_b in expected
    ]
    last_only = build_shingle_sets(pa.array(texts[-1:], pa.binary()), width)
    assert set(last_only.hashes) == set(actual.hashes[actual.offsets[-2] :])


def test_minmax_similarity_estimate_is_unbiased_with_reduced_variance():
    scheme, n_trials = MinMaxScheme(85), 4_000
    unions = np.random.default_rng(1).integers(0, 2**64, (n_trials, 4), np.uint64)
    offsets = 3 * np.arange(n_trials + 1)
    left, right = (
        scheme.signatures(subset.ravel(), offsets)
        for subset in (unions[:, :3], unions[:, 1:])
    )
    estimates = (left == right).mean(axis=1)
    assert left.shape[1] == 2 * scheme.n_permutations
    assert (left[:, : scheme.n_permutations] < left[:, scheme.n_permutations :]).all()
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / scheme.n_values


def test_band_size_scales_with_threshold_and_too_low_threshold_raises():
    assert [MinMaxScheme(percent).band_values for percent in (50, 80, 85, 100)] == [
        2,
        5,
        6,
        192,
    ]
    with pytest.raises(ValueError, match="more permutations"):
        MinMaxScheme(2)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("crowd_size", [4, 1_000])
def test_groups_match_brute_force_near_threshold(spark, monkeypatch, crowd_size):
    monkeypatch.setattr(minhash, "_CELL_SIDE", 20)
    monkeypatch.setattr(minhash, "_SHINGLES_PER_CELL", 50_000)
    texts = [
        apply_random_edits(random_text(1, 120), 2 + seed % 2, seed)
        for seed in range(150)
    ]
    chain = [random_text(2, 100)]
    for seed in range(200, 230):
        chain.append(apply_random_edits(chain[-1], 2, seed))
    texts += chain
    random.Random(0).shuffle(texts)
    documents = list(enumerate(texts))
    expected = brute_force(documents, 3, 85)
    assert 20 < len({row[2] for row in expected}) < 140
    assert (
        collect_row_counts(
            minhash_groups(corpus(spark, documents), 3, MinMaxScheme(85), crowd_size)
        )
        == expected
    )


def test_links_pair_at_threshold_but_not_below(spark):
    words_a = random_text(3, 20).split()
    words_b = random_text(4, 19).split()
    documents = list(
        enumerate(map(" ".join, (words_a, words_a[:17], words_b, words_b[:16])))
    )
    groups = minhash_groups(corpus(spark, documents), 1, MinMaxScheme(85))
    assert [row.component_id for row in sorted(groups.collect())] == [0, 0, 2, 3]


def test_near_duplicates_and_boilerplate_require_few_comparisons(spark, compared_pairs):
    variants = [apply_random_edits(random_text(5, 200), 1, seed) for seed in range(400)]
    templated = [
        f"{random_text(6, 160)} {random_text(seed, 30)}" for seed in range(1_000, 1_400)
    ]
    documents = list(
        enumerate(
            variants
            + templated
            + variants[:1] * 400
            + [apply_random_edits(templated[-1], 1, 7)]
        )
    )
    groups = minhash_groups(corpus(spark, documents), 3, MinMaxScheme(85))
    assert collect_row_counts(groups) == brute_force(documents, 3, 85)
    assert sum(compared_pairs) < 8 * 800


def test_skewed_pivot_pairs_are_distributed_across_bounded_cells(spark):
    n_pairs = 100_000
    shingles_per_pair = minhash._SHINGLES_PER_CELL // 100
    pivot = n_pairs // 2
    pair_exprs = f"least(id, {pivot}) as left", f"greatest(id, {pivot}) as right"
    grid_df = minhash._assign_grid_cells(
        spark.range(n_pairs).selectExpr(*pair_exprs, f"{shingles_per_pair} as sizes")
    )
    pairs_per_cell = [n for _, n in grid_df.groupBy("cell").count().collect()]
    assert sum(pairs_per_cell) == n_pairs
    assert max(pairs_per_cell) * shingles_per_pair < 1.5 * minhash._SHINGLES_PER_CELL


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (5, random_text(901, 20).upper()),
        (None, random_text(8, 9)),
        (6, "two  words"),
    ]
    docs = with_conflicting_columns(
        corpus(spark, documents), "size", "node", "kept", "signed"
    )
    assert collect_row_counts(minhash_groups(docs)) == brute_force(documents, 5, 80)
    assert minhash_groups(docs.limit(0)).collect() == []


def test_huge_text_is_not_truncated(spark):
    documents = [
        (1, huge_text()),
        (2, f"{huge_text()} and a little more"),
        (3, huge_text()[:2_000_000]),
    ]
    assert collect_row_counts(minhash_groups(corpus(spark, documents))) == brute_force(
        documents, 5, 80
    )


def test_query_matches_brute_force(spark, small_data):
    documents = (
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    assert collect_row_counts(jaccard_groups(spark, small_data)) == brute_force(
        documents, 3, 85
    )
