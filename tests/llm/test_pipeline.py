from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from flybyte.llm.queries import read_table
from tests.llm import test_decontamination, test_line_dedup, test_simhash
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    huge_text,
    random_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def get_cluster_representatives(ids, texts):
    hashes = {doc_id: test_simhash.reference_simhash(texts[doc_id]) for doc_id in ids}
    edges = [
        (a, b)
        for a in hashes
        for b in hashes
        if test_simhash.hamming_distance(hashes[a], hashes[b]) <= 2
    ]
    return set(test_simhash.reference_connected_components(hashes, edges).values())


def test_each_stage_processes_previous_stage_output(
    spark, tiny_data, tmp_path, piece_model_path
):
    docs = read_table(spark, tiny_data, "documents")
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tiny_data).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    filtered, line_deduped, doc_deduped, decontaminated = stage_outputs

    labels = read_table(spark, tiny_data, "labels").collect()
    assert sum(
        (row.doc_id in filtered) == (row.quality > row.toxic) for row in labels
    ) > 0.95 * len(labels)
    assert line_deduped == {
        row[0]: row[1]
        for row in test_line_dedup.brute_force(filtered.items(), 3, 50)
        if row[1]
    }
    assert set(doc_deduped) == get_cluster_representatives(
        get_cluster_representatives(line_deduped, filtered), line_deduped
    )
    benchmark_items = read_table(spark, tiny_data, "benchmark").collect()
    overlaps = test_decontamination.brute_force(doc_deduped.items(), benchmark_items)
    assert set(decontaminated) == {
        doc_id
        for doc_id, n_words, n_hits, _ in overlaps
        if not 0 < n_words <= 20 * n_hits
    }

    reference_tokenizer = SentencePieceProcessor(model_file=piece_model_path)
    encoded = dict(
        corpus_pipeline.run(spark, tiny_data).select("doc_id", "ids").collect()
    )
    assert encoded == {
        doc_id: reference_tokenizer.encode(text, add_eos=True)
        for doc_id, text in decontaminated.items()
    }


def test_drops_document_when_all_lines_are_removed(spark, tiny_data):
    rows = [(1, random_text(1, 60)), (2, f"\n{random_text(1, 60)}"), (3, None), (4, "")]
    actual = corpus_pipeline.deduplicate_lines(
        spark, corpus(spark, rows), tiny_data
    ).collect()
    assert sorted(map(tuple, actual)) == [rows[0], *rows[2:]]


def test_drops_near_duplicate_modified_by_line_deduplication(spark, tmp_path):
    lines = [random_text(seed, 12) for seed in range(200)]
    texts = {
        1: "\n".join(lines),
        2: "\n".join([f"{lines[0]} too", *lines[1:]]),
        3: random_text(900, 99),
    }
    texts[4] = texts[1]
    corpus(spark, texts.items()).write.parquet(str(tmp_path / "documents.parquet"))
    docs = corpus(spark, (texts | {4: "another text under a known id"}).items())
    line_deduped = corpus_pipeline.deduplicate_lines(
        spark, docs, str(tmp_path)
    ).collect()
    assert dict(line_deduped)[2] == f"{lines[0]} too"
    doc_deduped = corpus_pipeline.deduplicate_documents(
        spark, corpus(spark, line_deduped), str(tmp_path)
    )
    assert sorted(row.doc_id for row in doc_deduped.collect()) == [1, 3, 4]


@pytest.mark.parametrize(
    ("name", "dropped"),
    list(
        zip(STAGES, ([900, 901, None], [], [901, 902, None, 950], [], []), strict=True)
    ),
)
def test_stages_handle_edge_case_rows_huge_texts_and_empty_input(
    spark, tiny_data, name, dropped
):
    documents = [*EDGE_CASE_DOCUMENTS, (2**41, huge_text())]
    docs = with_conflicting_columns(
        corpus(spark, documents), "selected", "original", "n_lines_removed"
    )
    rows = STAGES[name](spark, docs, tiny_data).collect()
    assert Counter([*(row.doc_id for row in rows), *dropped]) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert all(row[column] == "extra" for row in rows for column in docs.columns[2:])
    (huge_row,) = (row for row in rows if row.doc_id == 2**41)
    assert (
        huge_row.round_trips
        if name == "sentencepiece"
        else len(huge_row.text) == len(huge_text())
    )
    assert STAGES[name](spark, docs.limit(0), tiny_data).collect() == []


def test_tokenize_overwrites_conflicting_columns(spark, tiny_data):
    docs = corpus(spark, [(1, "")]).selectExpr(
        "*", "'x' as ids", "'x' as n_tokens", "'x' as round_trips"
    )
    assert corpus_pipeline.tokenize(spark, docs, tiny_data).collect() == [
        (1, [2], 1, True)
    ]
