import random
import re

import numpy as np
import pytest

from flybyte.llm.license_index import align
from flybyte.llm.license_templates import FULL_TEXTS, TEMPLATES, LicenseTemplate
from flybyte.llm.licenses import scan_licenses
from flybyte.llm.queries import license_report, read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)

MIT_TEXT = TEMPLATES[0].text


def scan(spark, *texts: str, **options) -> list[list]:
    scanned_df = scan_licenses(corpus(spark, enumerate(texts)), **options)
    return [row.licenses for row in sorted(scanned_df.collect())]


def best_local_score(template: list[int], passage: list[int]) -> int:
    """Compute the reference Smith-Waterman score cell by cell, using the same band as `align`."""
    scores = {}
    for i, word in enumerate(template):
        for j in range(i, i + len(passage) - len(template) + 1):
            diagonal = scores.get((i - 1, j - 1), 0) + (2 if passage[j] == word else -1)
            scores[i, j] = max(
                0,
                diagonal,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    return max(scores.values())


def best_alignment(template: list[str], words: list[str]) -> tuple[int, int, int, int]:
    """Return (score, matched word count, start, end) for the best local alignment, using no index or band."""
    cells, best = {}, (0, 0, 0, 0)
    for i, template_word in enumerate(template):
        for j, word in enumerate(words):
            score, matched, start = max(cells.get((i - 1, j - 1), (0, 0, j)), (0, 0, j))
            diagonal = (
                (score + 2, matched + 1, start)
                if word == template_word
                else (score - 1, matched, start)
            )
            gaps = [
                cells[position]
                for position in ((i - 1, j), (i, j - 1))
                if position in cells
            ]
            cells[i, j] = max([diagonal, *((gap[0] - 1, *gap[1:]) for gap in gaps)])
            best = (*cells[i, j], j + 1) if cells[i, j] > best[:3] else best
    return best


def test_indexed_scan_matches_exhaustive_alignment(spark):
    rng = random.Random(1)
    vocab = random_text(4, 150).split()
    # Synthetic license texts with random edits.
    license_words = {
        name: rng.sample(vocab, size)
        for name, size in zip("ABC", (45, 60, 90), strict=True)
    }
    texts, expected = [], []
    for original in [*license_words.values()] * 12:
        rate = rng.uniform(0, 0.12)
        options = ([[word], [], ["changed"], [word, "added"]] for word in original)
        edited = [
            word
            for edits in options
            for word in rng.choices(edits, [1 - 3 * rate, *[rate] * 3])[0]
        ]
        words = [*rng.choices(vocab, k=25), *edited, *rng.choices(vocab, k=25)]
        texts.append(" ".join(words))
        expected.append([])
        for name, template in license_words.items():
            _, matched, start, end = best_alignment(template, words)
            span = len(" ".join([*words[:start], ""])), len(" ".join(words[:end]))
            expected[-1] += [(name, matched / len(template), *span)] * (
                matched / len(template) >= 0.8
            )
    assert 0 < expected.count([]) < 12
    templates = [
        LicenseTemplate(name, " ".join(words)) for name, words in license_words.items()
    ]
    assert scan(spark, *texts, templates=templates) == expected


def test_long_license_without_appendix_matches_only_itself(spark):
    appendix_pattern = r"END OF TERMS AND CONDITIONS|ADDENDUM: How|(?i:Exhibit A -)"
    actual = scan(
        spark, *(re.split(appendix_pattern, text)[0] for text in FULL_TEXTS.values())
    )
    assert [[match.license for match in matches] for matches in actual] == [
        [name] for name in FULL_TEXTS
    ]


def test_reports_coverage_and_span_for_truncated_or_edited_long_license(spark):
    words = re.findall("[A-Za-z0-9]+", FULL_TEXTS["GPL-3.0"])
    # Truncated and edited variants of the license, for testing only.
    second_half = " ".join(words[len(words) // 2 :])
    edited = " ".join(
        "changed" if i % 10 == 5 else word for i, word in enumerate(words[:5_001])
    )
    prefix = f"{random_text(1, 40)} "
    (partial,), (modified,) = scan(
        spark,
        *(f"{prefix}{text} {random_text(2, 40)}" for text in (second_half, edited)),
    )
    assert partial == (
        "GPL-3.0",
        pytest.approx(0.5, abs=1e-3),
        len(prefix),
        len(prefix + second_half),
    )
    expected_coverage = pytest.approx(4_501 / len(words), abs=1e-3)
    assert modified == ("GPL-3.0", expected_coverage, len(prefix), len(prefix + edited))


def test_extracts_known_licenses_from_spdx_expressions(spark):
    expected = {
        "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
        "MIT AND GPL-3.0": ["MIT", "GPL-3.0"],
        "(GPL-2.0+ WITH Some-exception) OR (Zlib and lgpl-2.1-or-later) */": [
            "GPL-2.0",
            "LGPL-2.1",
        ],
        "GPL-3.0-only\nor MIT, on the next line": ["GPL-3.0"],
        "CC-BY-NC-3.0": [],
    }
    texts = [f"// SPDX-License-Identifier: {expression}" for expression in expected]
    actual = scan(spark, *texts)
    assert [[match.license for match in matches] for matches in actual] == list(
        expected.values()
    )
    assert texts[1][actual[1][1].start : actual[1][1].end] == "GPL-3.0"


def test_banded_alignment_matches_reference_implementation():
    rng = np.random.default_rng(0)
    template = rng.integers(0, 5, 20)
    passages = rng.integers(0, 5, (200, 28))
    expected = [
        best_local_score(template.tolist(), passage) for passage in passages.tolist()
    ]
    assert align(template, passages)[0].tolist() == expected


def test_each_template_matches_only_its_own_license(spark):
    actual = scan(
        spark,
        *(
            f"{random_text(1, 30)}\n{template.text}\n{random_text(2, 30)}"
            for template in TEMPLATES
        ),
    )
    assert [[match[:2] for match in matches] for matches in actual] == [
        [(t.license, 1.0)] for t in TEMPLATES
    ]


def test_reports_each_notice_with_character_offsets(spark):
    text = "Été 🙂 // RELEASED under\n// the mit license. Später: All rights reserved."
    (matches,) = scan(spark, text)
    assert [(match.license, text[match.start : match.end]) for match in matches] == [
        ("MIT", "RELEASED under\n// the mit license"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]


def test_coverage_reflects_edits(spark):
    words = random_text(3, 100).split()
    # Edited variants of a synthetic license text.
    edited = [
        *words[:20],
        "changed",
        *words[21:40],
        *words[45:70],
        "two",
        "more",
        *words[70:],
    ]
    shuffled = random.Random(0).sample(words, 100)
    templates = [LicenseTemplate("X", " ".join(words))]
    actual = scan(
        spark, *map(" ".join, (edited, words[:79], shuffled)), templates=templates
    )
    assert [[match.coverage for match in matches] for matches in actual] == [
        [0.94],
        [],
        [],
    ]


def test_similar_text_without_keywords_does_not_match(spark):
    similar_notices = (
        "Released under the Zlib License",
        "Licensed under the Apache License, Version 1.0",
    )
    texts = *similar_notices, "Released under", "the MIT"
    assert scan(spark, *texts) == [[]] * 4


def test_scans_edge_case_rows_without_truncation_or_shuffle(spark):
    long_text = f"{EDGE_CASE_DOCUMENTS[-1][1]} {MIT_TEXT}"
    docs = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_DOCUMENTS, (None, long_text)]), "licenses"
    )
    result = scan_licenses(docs)
    assert result.columns == docs.columns
    assert "Exchange" not in get_physical_plan(result)
    *edge_case_matches, (match,) = (row.licenses for row in result.collect())
    assert edge_case_matches == [[]] * len(EDGE_CASE_DOCUMENTS)
    assert long_text[match.start : match.end] == MIT_TEXT.rstrip(".")
    assert scan(spark) == []


def test_query_flags_exactly_the_documents_with_notices(spark, small_data):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = dict(
        read_table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: [name for name in notices if notices[name] in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            license_report(spark, small_data).select("doc_id", "license_ids").collect()
        )
        == expected
    )
