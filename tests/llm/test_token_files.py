import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from flybyte.llm.byte_bpe import ByteBpe
from flybyte.llm.queries import read_table, token_file_round_trip, tokenizer_path
from flybyte.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from flybyte.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    corpus,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"aT1 \n\t\r'.,|<é数🙂  \u0085　\x1c\x00",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library(byte_bpe_path):
    tokenizer = Tokenizer.from_file(byte_bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def cached(byte_bpe_path):
    return ByteBpe(byte_bpe_path)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(max_examples=400, deadline=None)
def test_fragment_encoding_matches_reference_tokenizer(library, cached, texts):
    ids, offsets = cached.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library(text) for text in texts
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(tokenizer_path("word_bpe_49k.json"))


@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_ID), min_size=1, max_size=200))
@settings(max_examples=60, deadline=None)
def test_short_blocks_round_trip(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


@pytest.mark.parametrize("n_symbols", [1, 2, 50_000, MAX_ID])
def test_long_random_blocks_round_trip(n_symbols):
    ids = np.random.default_rng(0).integers(0, n_symbols, 300_001)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


@pytest.mark.parametrize("order", [0, 1, 2])
def test_compresses_markov_source_of_each_order(order):
    rng = np.random.default_rng(order)
    transitions = rng.integers(0, 64, (64, 64)).tolist()
    ids = [0, 0]
    noise_ids = rng.integers(0, 64, 400_000).tolist()
    for use_transition, noise_id in zip(
        rng.random(len(noise_ids)) < 0.9, noise_ids, strict=True
    ):
        ids.append(
            transitions[ids[-2] * (order > 1)][ids[-1] * (order > 0)]
            if use_transition
            else noise_id
        )
    # The source entropy is about 1.05 bits per token with context, and 6 bits without.
    assert 8 * len(encode_block(np.array(ids))) / len(ids) < 1.5


def test_detects_corruption_at_any_block_offset():
    block = encode_block(np.arange(50))
    # Deliberately corrupt the block by flipping one bit at each byte offset.
    flipped_blocks = (
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    )
    for corrupt_block in (*flipped_blocks, block[:-5], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


@pytest.mark.usefixtures("many_partitions")
def test_token_files_round_trip_all_rows_in_order(
    spark, tmp_path, byte_bpe_path, library
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, random_text(doc_id, 40)) for doc_id in range(60, 0, -1)),
    ]
    write_token_files(
        with_conflicting_columns(corpus(spark, rows), "ids"),
        str(tmp_path),
        byte_bpe_path,
        7,
        300,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    rows.sort(
        key=lambda row: (
            row[0] is not None,
            row[0],
            zlib.crc32((row[1] or "").encode()),
        )
    )
    expected = [(doc_id, [*library(text), 7]) for doc_id, text in rows]
    assert [(row.doc_id, row.ids) for row in actual] == expected
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]
    blocks_df = spark.read.parquet(f"{tmp_path}/blocks")
    assert blocks_df.count() > blocks_df.select("part").distinct().count() > 1


def test_empty_dataset_round_trips_and_is_not_overwritten(
    spark, tmp_path, byte_bpe_path
):
    write_token_files(corpus(spark, []), str(tmp_path), byte_bpe_path, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(corpus(spark, [(1, "a")]), str(tmp_path), byte_bpe_path, 2)


def test_query_matches_reference_tokenizer(spark, tiny_data, library):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table(spark, tiny_data, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array([*library(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, token_file_round_trip(spark, tiny_data).collect()))
        == expected
    )
