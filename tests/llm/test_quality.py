import json
import random
import re
import zlib
from collections import Counter
from dataclasses import asdict
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, struct

from flybyte.llm import ordinal
from flybyte.llm.ordinal import OrdinalModel, fit_ordinal
from flybyte.llm.quality import fit_quality_model, score_document_quality, keep_selected
from flybyte.llm.queries import quality_grades, read_ratings, read_table
from flybyte.llm.text_features import N_FEATURES, SparseRows, extract_text_features
from flybyte.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)

GRADE_BY_WORD = {"dreadful": 1, "mediocre": 2, "decent": 4, "superb": 5}


def make_ratings_df(spark, rows):
    return create_small_df(spark, list(rows), "doc_id long, grade double")


def graded_texts(ids: range) -> list[tuple[int, str, int]]:
    """Generate synthetic (doc_id, text, grade) rows in which a single word determines the grade."""
    filler = random_text(0, 60).split()
    words = [list(GRADE_BY_WORD)[doc_id % 4] for doc_id in ids]
    return [
        (
            doc_id,
            " ".join([*random.Random(doc_id).sample(filler, 20), word]),
            GRADE_BY_WORD[word],
        )
        for doc_id, word in zip(ids, words, strict=True)
    ]


def reference_features(text: bytes) -> Counter:
    patterns = [
        rb"[a-z\x80-\xff]",
        b"[A-Z]",
        b"[0-9]",
        b"[ \t\r]",
        b"\n",
        b"[.,;:'\"()-]",
        b"[!?]",
    ]
    byte_classes = {
        ord(byte): i
        for i, pattern in enumerate(patterns, 1)
        for byte in re.findall(pattern, text)
    }
    bigram_counts = Counter(
        8 * byte_classes.get(a, 0) + byte_classes.get(b, 0) for a, b in pairwise(text)
    )
    features = Counter(
        {
            column: 8 * (n / bigram_counts.total()) ** 0.5
            for column, n in bigram_counts.items()
        }
    )
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.lower())
    for lag in (1, 2, 3):
        features[63 + lag] = (
            8 * sum(map(bytes.__eq__, words, words[lag:])) / max(len(words), 1)
        )

    def hash_feature(token: bytes, seed: int) -> int:
        return 67 + zlib.crc32(token, seed) % (N_FEATURES - 67)

    features.update({hash_feature(word, 0) for word in words})
    for seed, prefix_len in enumerate((4, 5, 6), 1):
        max_counts = Counter()
        for passage in batched(words, 1_024):
            max_counts |= Counter(
                hash_feature(word[:prefix_len], seed)
                for word in passage
                if len(word) >= prefix_len
            )
        repeat_rates = {
            column: (n - 1) / min(len(words), 1_024) for column, n in max_counts.items()
        }
        features.update(
            {
                column: 1 + 4 * rate / (rate + 0.01)
                for column, rate in repeat_rates.items()
            }
        )
    return +features


def test_features_match_reference_implementation():
    texts = [(text or "").encode() for _, text in EDGE_CASE_DOCUMENTS] + [
        b"No! No, no? 12 a b a b a"
    ]
    actual = [Counter() for _ in texts]
    for row, column, value in zip(
        *extract_text_features(pa.array(texts, pa.binary())), strict=True
    ):
        actual[row][column] += value
    assert actual == [pytest.approx(dict(reference_features(text))) for text in texts]


def test_fit_converges_to_dense_gradient_descent_optimum_over_many_rounds(monkeypatch):
    monkeypatch.setattr(ordinal, "_NEW_FEATURES_PER_ROUND", 1)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(400, 50)) * (rng.random((400, 50)) < 0.3)
    grades = np.digitize(matrix @ rng.normal(size=50) + rng.logistic(size=400), [-1, 1])

    def loss(params: np.ndarray) -> float:
        tail_probs = 1 / (
            1 + np.exp([-np.inf, *params[:2], np.inf] - (matrix @ params[2:])[:, None])
        )
        return (
            -np.log(-np.diff(tail_probs)[range(400), grades]).sum()
            + 0.005 * params[2:] @ params[2:]
        )

    optimum, penalties, rate = np.array(
        [(-1, 0, 0.003), (1, 0, 0.003), *[(0, 1, 0.02)] * 50]
    ).T
    for _ in range(300):
        optimum -= (
            rate
            * (
                np.array([loss(optimum + delta) for delta in 1e-6 * np.eye(52)])
                - loss(optimum)
            )
            / 1e-6
        )
        optimum = np.sign(optimum) * (np.abs(optimum) - rate * penalties).clip(0)

    features = SparseRows(*np.nonzero(matrix), matrix[matrix != 0])
    fitted = fit_ordinal(features, grades, penalty=1.0)
    params = np.array(
        [*fitted.thresholds, *np.bincount(fitted.features, fitted.weights, 50)]
    )
    assert len(fitted.features) > 35
    assert params == pytest.approx(optimum, abs=0.02)
    assert fitted.scores(features, 400) == pytest.approx(matrix @ params[2:])


@pytest.fixture(scope="module")
def rated(spark):
    rows = graded_texts(range(400))
    return corpus(spark, (row[:2] for row in rows)), make_ratings_df(
        spark, (row[::2] for row in rows)
    )


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality_model(*rated)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    matrix = (rng.random((20_000, 30)) < 0.3).astype(float)
    latent = 2 * matrix[:, 3] - 1.5 * matrix[:, 7] + rng.logistic(size=len(matrix))
    rows, columns = np.nonzero(matrix)
    grades = np.digitize(latent, [-1, 0.5, 2])
    fitted = fit_ordinal(
        SparseRows(rows, columns, matrix[rows, columns]), grades, penalty=1.0
    )
    weights = np.zeros(30)
    weights[fitted.features] = fitted.weights
    assert fitted.thresholds == pytest.approx([-1, 0.5, 2], abs=0.15)
    assert weights == pytest.approx(2 * np.eye(30)[3] - 1.5 * np.eye(30)[7], abs=0.1)


def test_predicts_grade_and_selection_for_unseen_texts(spark, model):
    rows = graded_texts(range(1_000, 1_100))
    restored_model = OrdinalModel(**json.loads(json.dumps(asdict(model))))
    docs = corpus(spark, (row[:2] for row in rows))
    scored_rows = sorted(
        score_document_quality(docs, restored_model, min_grade=3).collect()
    )
    assert model.grades == [1, 2, 4, 5]
    assert model.thresholds == sorted(model.thresholds)
    assert [row.expected_grade for row in scored_rows] == pytest.approx(
        [row[2] for row in rows], abs=0.3
    )
    assert [row.selected for row in scored_rows] == [row[2] >= 3 for row in rows]


def test_bounded_sample_ignores_partitioning_and_edge_case_ratings(spark, rated):
    docs, ratings = rated
    noise = make_ratings_df(
        spark, [(None, 1), (1, None), (2, float("nan")), (0, 5), (7_000, 9)]
    )
    baseline = fit_quality_model(docs, ratings, max_examples=100)
    assert (
        fit_quality_model(
            docs.union(docs).repartition(5), ratings.union(noise), max_examples=100
        )
        == baseline
    )
    assert len(fit_quality_model(docs, ratings, max_cells=1).grades) == 1


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark, model):
    long_texts = [
        (1, f"{EDGE_CASE_DOCUMENTS[-1][1]} {word}") for word in ("dreadful", "superb")
    ]
    docs = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_DOCUMENTS, *long_texts]), "selected"
    )
    scored_df = score_document_quality(docs, model, min_grade=1)
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = scored_df.collect()
    assert [row.selected for row in rows] == [
        bool(text) for _, text in (*EDGE_CASE_DOCUMENTS, *long_texts)
    ]
    assert rows[-2].expected_grade + 2 < rows[-1].expected_grade
    assert (
        keep_selected(docs, model, min_grade=1).collect()
        == docs.filter("text != ''").collect()
    )


@pytest.mark.parametrize("known", [[], [(1, 3)]])
def test_all_texts_pass_with_fewer_than_two_grades(spark, known, caplog):
    docs = corpus(spark, [(1, "some text"), (2, None)])
    fallback_model = fit_quality_model(docs, make_ratings_df(spark, known))
    assert [row.doc_id for row in keep_selected(docs, fallback_model).collect()] == [1]
    assert score_document_quality(corpus(spark, []), fallback_model).collect() == []
    assert "every text will pass" in caplog.text


def test_distinguishes_repeated_word_prefix_from_isolated_mention(spark):
    filler = random_text(0, 400).split()

    def make_text(seed: int, n_mentions: int) -> str:
        """Generate synthetic text with `n_mentions` distinct words that share a prefix."""
        mentions = (
            f"grumbl{suffix}" for suffix in random_text(seed, n_mentions).split()
        )
        return " ".join(
            [*random.Random(seed).sample(filler, 100 - n_mentions), *mentions]
        )

    docs = corpus(
        spark,
        ((doc_id, make_text(doc_id, 1 if doc_id % 2 else 6)) for doc_id in range(200)),
    )
    fitted = fit_quality_model(
        docs, make_ratings_df(spark, ((doc_id, doc_id % 2) for doc_id in range(200)))
    )
    sparse_mentions = " ".join(
        f"{make_text(seed, 1)} {random_text(seed, 2_000)}" for seed in range(300, 330)
    )
    dense_mentions = f"{random_text(400, 60_000)} {make_text(401, 30)}"
    unseen_docs = corpus(
        spark,
        enumerate(
            [make_text(500, 1), make_text(501, 6), sparse_mentions, dense_mentions]
        ),
    )
    assert sorted(
        row.doc_id for row in keep_selected(unseen_docs, fitted).collect()
    ) == [0, 2]


def test_features_are_independent_of_other_texts_in_batch():
    def get_row_features(texts: list[bytes], row: int) -> list[tuple]:
        entries = zip(*extract_text_features(pa.array(texts, pa.binary())), strict=True)
        return sorted(entry[1:] for entry in entries if entry[0] == row)

    texts = [(text or "").encode() for _, text in EDGE_CASE_DOCUMENTS]
    assert all(
        get_row_features(texts, row) == get_row_features([text], 0)
        for row, text in enumerate(texts)
    )


def test_classifies_held_out_documents_accurately(spark, medium_data):
    docs = read_table(spark, medium_data, "documents")
    ratings = read_ratings(spark, medium_data)
    is_held_out = col("doc_id") % 4 == 0
    scored_df = score_document_quality(
        docs.filter(is_held_out), fit_quality_model(docs, ratings.filter(~is_held_out))
    )
    labelled_df = scored_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    rates_df = labelled_df.groupBy(struct("quality", "toxic")).agg(
        avg(col("selected").cast("int"))
    )
    selection_rates = {tuple(labels): rate for labels, rate in rates_df.collect()}
    assert selection_rates[1, 0] > 0.99
    assert selection_rates[0, 0] < 0.02
    assert selection_rates[1, 1] < 0.06


def test_query_grades_every_document(spark, tiny_data):
    rows = quality_grades(spark, tiny_data).collect()
    assert (
        len({row.doc_id for row in rows})
        == read_table(spark, tiny_data, "documents").count()
    )
    assert all(
        0 <= row.expected_grade <= 2 and row.selected == (row.tail_probability >= 0.5)
        for row in rows
    )
    selected_ids = {row.doc_id for row in rows if row.selected}
    ratings = read_ratings(spark, tiny_data).collect()
    assert (
        np.mean([row.doc_id in selected_ids for row in ratings if row.grade == 2])
        > 0.95
    )
    assert (
        np.mean([row.doc_id in selected_ids for row in ratings if row.grade < 2]) < 0.1
    )
