import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from flybyte.llm.piece_model import PieceModel
from flybyte.llm.queries import read_table, sentence_piece_round_trip
from flybyte.llm.sentence_pieces import decode_pieces, encode_pieces
from flybyte.sources.scratch import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    get_physical_plan,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aes1 \n\r\t.=-*▁é数🙂\U000e0041\x00",
    "in",
    "the",
    "tion",
    " " * 7,
    "=" * 9,
    "<s>",
]
SPECIAL_AND_SPACE_TOKEN_IDS = [0, 1, 2, 35, 259, 28705]


@pytest.fixture(scope="module")
def library(piece_model_path):
    return SentencePieceProcessor(model_file=piece_model_path)


@pytest.fixture(scope="module")
def model(piece_model_path):
    return PieceModel(piece_model_path)


def encode(model: PieceModel, texts: list[str]) -> list[list[int]]:
    ids, offsets = model.encode(pa.array([text.encode() for text in texts]))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None)
def test_backtracking_encoder_matches_sentencepiece(library, model, texts):
    assert encode(model, texts) == [library.encode(text) for text in texts]


def test_encoding_matches_sentencepiece_on_concatenated_pieces_and_long_runs(
    library, model
):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(token_id) for token_id in range(259, library.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=6)) for _ in range(4_000)]
    texts += [
        character * length + "x" for character in " a-=." for length in range(1, 70)
    ]
    assert encode(model, texts) == library.encode(texts)


@given(
    st.lists(
        st.lists(
            st.sampled_from(SPECIAL_AND_SPACE_TOKEN_IDS)
            | st.integers(0, 300)
            | st.integers(0, 31_999)
        )
    )
)
@settings(max_examples=400, deadline=None)
def test_decoding_arbitrary_ids_matches_sentencepiece(library, model, id_lists):
    decoded = model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) for ids in id_lists]


def test_rejects_out_of_vocabulary_ids_and_non_bpe_models(
    model, piece_model_path, tmp_path
):
    with pytest.raises(ValueError, match="vocabulary"):
        model.decode(pa.array([[32_000]]))
    model_proto = sentencepiece_model_pb2.ModelProto.FromString(
        Path(piece_model_path).read_bytes()
    )
    model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM
    (tmp_path / "unigram.model").write_bytes(model_proto.SerializeToString())
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(str(tmp_path / "unigram.model"))


def test_edge_case_rows_round_trip_without_shuffle(spark, piece_model_path, library):
    docs = with_conflicting_columns(
        corpus(spark, EDGE_CASE_DOCUMENTS).coalesce(1), "ids", "decoded"
    )
    result = decode_pieces(
        encode_pieces(docs, piece_model_path, add_begin=True), piece_model_path
    )
    assert result.columns == docs.columns
    assert "Exchange" not in get_physical_plan(result)
    expected = [
        library.encode(text or "", add_bos=True, add_eos=True)
        for _, text in EDGE_CASE_DOCUMENTS
    ]
    actual = [(row.ids, row.decoded) for row in result.collect()]
    assert actual == [(ids, library.decode(ids)) for ids in expected]


def test_empty_input_returns_empty_output(spark, piece_model_path):
    assert encode_pieces(corpus(spark, []), piece_model_path).collect() == []
    empty_ids_df = create_small_df(spark, [(None,), ([],)], "ids array<int>")
    assert [
        row.decoded for row in decode_pieces(empty_ids_df, piece_model_path).collect()
    ] == ["", ""]


def test_query_digests_match_sentencepiece(spark, tiny_data, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        payloads = " ".join(map(str, ids)), library.decode(ids)
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    documents = read_table(spark, tiny_data, "documents").collect()
    expected = [(row.doc_id, *compute_digests(row.text)) for row in documents]
    assert sorted(
        map(tuple, sentence_piece_round_trip(spark, tiny_data).collect())
    ) == sorted(expected)
