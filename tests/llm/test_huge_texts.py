"""Test every text operator on a document that exceeds all slice, segment and block sizes."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flybyte.llm import corpus as corpus_module
from flybyte.llm.decontamination import compute_contamination
from flybyte.llm.licenses import scan_licenses
from flybyte.llm.line_dedup import remove_repeated_lines
from flybyte.llm.ordinal import OrdinalModel
from flybyte.llm.positional_index import SEGMENT_BYTES
from flybyte.llm.quality import score_document_quality
from flybyte.llm.sentence_pieces import encode_pieces
from flybyte.llm.simhash import drop_near_duplicates, simhash
from flybyte.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import corpus, huge_text, random_text
from tests.llm.test_decontamination import benchmark, summary
from tests.llm.test_quality import reference_features
from tests.llm.test_simhash import reference_simhash

ENDING = "All rights reserved"
PASSAGE, N_COPIES = random_text(1, 700), 1_000


@pytest.fixture(scope="module")
def text():
    assert len(huge_text()) > SEGMENT_BYTES
    return f"{huge_text()}\n{ENDING}"


@pytest.fixture(scope="module")
def docs(spark, text):
    return corpus(spark, [(1, text)])


def test_simhash_matches_reference(docs, text):
    assert docs.select(simhash()).first()[0] % 2**64 == reference_simhash(text) % 2**64


def test_drops_duplicates_without_broadcasting_keys(spark, text, monkeypatch):
    monkeypatch.setattr(corpus_module, "fits_broadcast", lambda _: False)
    deduplicated_df = drop_near_duplicates(
        corpus(spark, [(1, text), (1, text), (2, text), (3, "other")])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]


def test_removes_duplicate_lines(spark, text):
    first_line = text.partition("\n")[0]
    assert remove_repeated_lines(
        corpus(spark, [(1, f"{text}\n{first_line}")])
    ).collect() == [(1, text, 1)]


def test_detects_license_at_end_of_document(docs, text):
    (match,) = scan_licenses(docs).first().licenses
    assert (match.start, match.end) == (len(text) - len(ENDING), len(text))


def test_detects_contamination_at_end_of_document(spark, docs, text):
    assert summary(compute_contamination(docs, benchmark(spark, [(7, ENDING)]))) == [
        (1, len(text.split()), 3, ["7"])
    ]


def test_quality_score_includes_last_word(docs):
    (last_word_feature,) = (
        reference_features(b"reserved").keys() - reference_features(b"reserves").keys()
    )
    model = OrdinalModel(
        grades=[0, 1], thresholds=[1.0], features=[last_word_feature], weights=[2.0]
    )
    assert score_document_quality(docs, model).first().quality_score == 2


def test_sentencepiece_encoding_matches_reference(spark, piece_model_path):
    encoded_df = encode_pieces(
        corpus(spark, [(1, " ".join([PASSAGE] * N_COPIES))]), piece_model_path
    )
    passage_token_ids = SentencePieceProcessor(model_file=piece_model_path).encode(
        PASSAGE
    )
    assert encoded_df.first().ids == [*passage_token_ids * N_COPIES, 2]


def test_token_files_round_trip(spark, tmp_path, byte_bpe_path):
    write_token_files(
        corpus(spark, [(1, f" {PASSAGE}" * N_COPIES)]),
        str(tmp_path),
        byte_bpe_path,
        end_id=2,
    )
    passage_token_ids = Tokenizer.from_file(byte_bpe_path).encode(f" {PASSAGE}").ids
    assert read_token_files(spark, str(tmp_path)).first().ids == [
        *passage_token_ids * N_COPIES,
        2,
    ]
