import random

import pytest

from flybyte.llm.line_dedup import remove_repeated_lines
from flybyte.llm.queries import deduplicated_lines, read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    random_text,
    with_conflicting_columns,
)


def brute_force(
    documents, min_lines: int, min_words: int, longest_run: int = 30
) -> list[tuple]:
    """Track every run of lines and remove repeated runs that reach `min_lines` or `min_words`."""
    seen, results = set(), []
    for doc_id, text in sorted(documents):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        bounds, removed_indices = [*nonblank_indices, len(lines)], set()
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + longest_run, len(nonblank_indices)) + 1
            ):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:end])
                if run in seen and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    removed_indices.update(range(bounds[start], bounds[end]))
                seen.add(run)
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return results


def deduplicate_texts(spark, *texts: str) -> list[str]:
    return [
        row.text
        for row in sorted(
            remove_repeated_lines(corpus(spark, enumerate(texts))).collect()
        )
    ]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(("min_lines", "min_words"), [(1, 50), (3, 50), (4, 9)])
def test_matches_brute_force_on_random_lines(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        *(random_text(seed, 1 + seed % 10) for seed in range(14)),
        "",
        " \r",
        "common",
        "common",
        " common\r",
    ]
    documents = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in range(300)
    ]
    actual = remove_repeated_lines(
        corpus(spark, documents), min_lines, min_words
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force(documents, min_lines, min_words)


def test_extends_matches_in_both_directions_and_keeps_short_duplicates(spark):
    passage = random_text(1, 50)
    first = f"start\nbefore\n{passage}\nafter\nfooter"
    second = f"new\nbefore\n{passage}\nafter\nother\nfooter"
    assert deduplicate_texts(spark, first, second) == [first, "new\nother\nfooter"]


def test_detects_duplicate_run_whose_lines_first_appear_separately(spark):
    earlier = [
        f"{random_text(seed, 25)}\n{line}\n{random_text(seed + 9, 25)}"
        for seed, line in enumerate("abc" * 3)
    ]
    assert deduplicate_texts(spark, *earlier, "a\nb\nc", "x\na\nb\nc") == [
        *earlier,
        "a\nb\nc",
        "x",
    ]


def test_handles_edge_case_rows(spark):
    passage = random_text(2, 60)
    duplicates = [(1, passage), (1, passage), (None, passage), (2, passage)]
    docs = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_DOCUMENTS, *duplicates]), "n_lines_removed"
    )
    result = remove_repeated_lines(docs)
    long_id, long_text = EDGE_CASE_DOCUMENTS[-1]
    expected = [(*row, 0) for row in (*EDGE_CASE_DOCUMENTS[:-1], *duplicates[:2])]
    expected += [(long_id, long_text.split("\n")[0], 109), (None, "", 1), (2, "", 1)]
    assert result.columns == docs.columns
    actual = [
        (row.doc_id, row.text, row.n_lines_removed)
        for row in result.collect()
        if row.key == "extra"
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_empty_corpus_returns_no_rows(spark):
    assert deduplicate_texts(spark) == []


def test_query_matches_brute_force(spark, small_data):
    documents = map(
        tuple,
        read_table(spark, small_data, "documents").select("doc_id", "text").collect(),
    )
    expected = brute_force(documents, min_lines=3, min_words=50, longest_run=5)
    assert (
        sorted(map(tuple, deduplicated_lines(spark, small_data).collect())) == expected
    )
