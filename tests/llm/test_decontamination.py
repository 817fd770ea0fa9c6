import random
import re
from hashlib import sha256

import pytest

from flybyte.llm.decontamination import compute_contamination, drop_contaminated
from flybyte.llm.positional_index import PositionalIndex
from flybyte.llm.queries import contamination_report, read_table
from flybyte.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    random_text,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def benchmark(spark, items):
    return create_small_df(spark, list(items), "item_id long, text string")


def brute_force(documents, items, width: int = 13, slop: int = 0) -> list[tuple]:
    """Return (ID, word count, matched word count, sorted item IDs) per document by exhaustive phrase search."""
    phrases_by_first_word = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - width + 1) if words else 0):
            phrases_by_first_word.setdefault(words[start], []).append(
                (item_id, words[start : start + width])
            )
    results = []
    for doc_id, text in documents:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for start, word in enumerate(words):
            for item_id, phrase in phrases_by_first_word.get(word, ()):
                window = iter(
                    enumerate(words[start : start + len(phrase) + slop], start)
                )
                positions = [
                    next((pos for pos, token in window if token == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    matched_positions.update(range(start, positions[-1] + 1))
                    matched_item_ids.add(item_id)
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return sorted(results, key=repr)


def summary(report_df) -> list[tuple]:
    return sorted(
        map(
            tuple, report_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def jumble(spark, tmp_path_factory):
    """Build documents, benchmark items and a multi-segment index. A tiny vocabulary forces overlaps and near matches."""
    rng = random.Random(0)

    def generate_texts(count: int, max_words: int) -> list[tuple]:
        return [
            (i, " ".join(rng.choices("aaAbbcdeé", k=rng.randint(0, max_words))))
            for i in range(count)
        ]

    documents = generate_texts(150, 30)
    index_dir = str(tmp_path_factory.mktemp("index") / "words")
    PositionalIndex.build(corpus(spark, documents), index_dir, segment_bytes=3_000)
    return documents, generate_texts(25, 9), PositionalIndex(spark, index_dir)


@pytest.mark.parametrize(("width", "slop"), [(5, 0), (13, 0), (6, 1), (6, 3)])
def test_phrase_and_proximity_search_match_brute_force(spark, jumble, width, slop):
    documents, items, index = jumble
    report_df = compute_contamination(index, benchmark(spark, items), width, slop=slop)
    assert summary(report_df) == brute_force(documents, items, width, slop)


def test_matches_are_independent_of_benchmark_block_size(spark, jumble):
    _, items, index = jumble
    single_block_df, multi_block_df = (
        index.search(benchmark(spark, items), 5, block_bytes=size)
        for size in (10**6, 700)
    )
    assert sorted(single_block_df.collect()) == sorted(multi_block_df.collect())


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    items = [
        (1, None),
        (2, "..."),
        *[(10, "two, words!")] * 2,
        (9, "TWO"),
        (None, random_text(903, 14)),
    ]
    report_df = compute_contamination(
        with_conflicting_columns(corpus(spark, EDGE_CASE_DOCUMENTS)),
        benchmark(spark, items),
    )
    assert summary(report_df) == brute_force(EDGE_CASE_DOCUMENTS, items)


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    item_text = random_text(1, 13)
    clean_docs = [
        (1, f"{item_text} {random_text(2, 248)}"),
        (2, None),
        (2, None),
        (3, random_text(1, 12)),
    ]
    contaminated_docs = [(1, f"{item_text} {random_text(2, 247)}"), (None, item_text)]
    docs_df = with_conflicting_columns(
        corpus(spark, clean_docs + contaminated_docs), "id", "content"
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(0, item_text)]))
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted((row[:2] for row in clean_df.collect()), key=repr) == clean_docs


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        summary(compute_contamination(corpus(spark, []), benchmark(spark, [(1, "a")])))
        == []
    )
    assert summary(
        compute_contamination(corpus(spark, [(1, "a")]), benchmark(spark, []))
    ) == [(1, 1, 0, [])]


def test_contamination_report_matches_brute_force(spark, tiny_data):
    documents = (
        read_table(spark, tiny_data, "documents").select("doc_id", "text").collect()
    )
    items = read_table(spark, tiny_data, "benchmark").collect()

    def hash_item_ids(item_ids: list[str]) -> str:
        return sha256(",".join(item_ids).encode()).hexdigest()

    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hash_item_ids(item_ids),
            0 < n_words <= 20 * n_hit,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force(documents, items)
    ]
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, contamination_report(spark, tiny_data).collect())
    ) == sorted(expected)
