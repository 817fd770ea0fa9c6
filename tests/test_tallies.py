"""Tests for computing ROC AUC after each tree, with memory usage independent of tree and row counts."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from flybyte.functions.tallies import pack_score_counts
from flybyte.functions.trees import Ensemble, Split, Tree, margin, staged_margins
from flybyte.ml.evaluation import validation_curve
from flybyte.operators.metrics import roc_auc_per_position
from flybyte.schema import LABEL
from tests.brute_force import pairwise_auc
from tests.builders import table, values


def make_stump_ensemble(n_trees):
    splits = (
        Split("x", (n * 0.37 + 0.5) % 1, 0, 1, n % 2, 0.5) for n in range(n_trees)
    )
    trees = (
        Tree(split, (-0.1, 0.3 + split.threshold), frozenset("x")) for split in splits
    )
    return Ensemble(-1.0, tuple(trees), ("x",))


def measure_tally_peak_bytes(n_trees, n_batches):
    """Return the peak memory, in bytes, used to count scores over batches of 10,000 rows."""
    batch = pa.record_batch(
        {"label": np.arange(10_000) % 2, "x": np.linspace(0, 1, 10_000)}
    )
    count_batches = pack_score_counts(
        staged_margins(make_stump_ensemble(n_trees)).compute, None, [batch] * n_batches
    )
    tracemalloc.start()
    try:
        n_scores = sum(
            count_batch["counts"].flatten().sum().as_py()
            for count_batch in count_batches
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_scores == n_trees * n_batches * len(batch)
    return peak


def test_score_counting_memory_does_not_scale_with_tree_count():
    assert measure_tally_peak_bytes(300, 5) < 2 * measure_tally_peak_bytes(3, 5)


def test_score_counting_memory_does_not_scale_with_row_count():
    assert (
        measure_tally_peak_bytes(3, 400)
        < 1.2 * measure_tally_peak_bytes(3, 100)
        < 32 << 20
    )


def test_validation_curve_is_exact_across_slice_sizes_without_materializing_margins(
    plan,
):
    samples = [
        (int(n % 3 == 0 or n > 150), n / 200 if n % 7 else None) for n in range(200)
    ]
    df = table([*samples, (None, 0.5)], f"{LABEL} int, x double")
    model = make_stump_ensemble(4)
    staged_models = (model._replace(trees=model.trees[:n]) for n in (1, 2, 3, 4))
    labelled_df = df.dropna(subset=LABEL)
    aucs = [
        pairwise_auc(labelled_df.select(LABEL, margin(staged_model)).collect())
        for staged_model in staged_models
    ]

    curve_df = validation_curve(df, model)
    assert "ArrowEvalPython" not in plan(curve_df)
    assert values(curve_df) == [
        (n, 200, pytest.approx(auc, abs=1e-12)) for n, auc in enumerate(aucs, 1)
    ]
    sliced_auc_df = roc_auc_per_position(df, staged_margins(model), rows_per_slice=30)
    assert dict(values(sliced_auc_df, "position", "roc_auc")) == pytest.approx(
        dict(enumerate(aucs)), abs=1e-12
    )
