"""Hashed document-level features: words, word prefixes, typography and repetition."""

import string
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flybyte.llm.arrays import flatten_binary, offsets_to_row_indices
from flybyte.llm.words import split_words

N_FEATURES = 1 << 22

# Prefix lengths in bytes. Prefix features let rare forms of a word share learned weights.
_PREFIX_BYTES = (4, 5, 6)

# Prefix repeats are counted in passages of this many words. They add at most `_REPEAT_SCALE` to the
# feature value, and half of that when they make up `_HALF_SHARE` of a passage.
_PASSAGE_WORDS = 1024
_REPEAT_SCALE = 4
_HALF_SHARE = 0.01

# Bytes not listed here, such as symbols, belong to class 0.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_TO_CLASS = bytes(
    next(
        (index for index, members in enumerate(_BYTE_CLASSES, 1) if byte in members), 0
    )
    for byte in range(0x100)
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_SHARE_SCALE = 8


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Return a sparse feature matrix with one row per UTF-8 text and `N_FEATURES` columns.

    Word and prefix features are 1 when present, so a few informative words aren't diluted by a long text.
    A prefix is weighted up by its highest repeat rate in any passage, which distinguishes systematic usage
    from chance occurrences in a long text. The leading columns hold the relative frequencies of byte-class
    bigrams and repeated words.
    """
    words = split_words(texts)
    encoded = words.terms.dictionary_encode()
    word_rows = offsets_to_row_indices(words.offsets)
    codes = encoded.indices.to_numpy().astype(np.int64)
    ratios = np.column_stack(
        [
            _byte_class_bigram_frequencies(texts),
            *_word_repetition_features(word_rows, codes, len(texts)),
        ]
    )
    nonzero = np.nonzero(ratios)
    n_ratios = ratios.shape[1]
    word_keys = _distinct(
        word_rows << 32 | _hashed_columns(encoded.dictionary, 0, n_ratios)[codes]
    )
    parts = [
        SparseRows(*nonzero, _SHARE_SCALE * np.sqrt(ratios[nonzero])),
        SparseRows(word_keys >> 32, word_keys & 0xFFFFFFFF, np.ones(len(word_keys))),
    ]
    lengths = pc.binary_length(encoded.dictionary).to_numpy()[codes]
    passages = (
        np.arange(len(codes))
        - (np.arange(len(codes)) - words.offsets[word_rows]) % _PASSAGE_WORDS
    )
    for seed, prefix_bytes in enumerate(_PREFIX_BYTES, 1):
        columns = _hashed_columns(
            pc.binary_slice(encoded.dictionary, 0, prefix_bytes), seed, n_ratios
        )
        eligible = np.flatnonzero(lengths >= prefix_bytes)
        rows, columns, repeats = _max_repeat_counts(
            columns[codes[eligible]], passages[eligible], word_rows
        )
        repeat_rate = repeats / np.diff(words.offsets).clip(1, _PASSAGE_WORDS)[rows]
        parts.append(
            SparseRows(
                rows,
                columns,
                1 + _REPEAT_SCALE * repeat_rate / (repeat_rate + _HALF_SHARE),
            )
        )
    return SparseRows(*map(np.concatenate, zip(*parts, strict=True)))


def _hashed_columns(terms: pa.Array, seed: int, first_column: int) -> np.ndarray:
    encoded = terms.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(zlib.crc32, vocabulary, [seed] * len(vocabulary)), np.int64, len(vocabulary)
    )
    return (first_column + hashes % (N_FEATURES - first_column))[
        encoded.indices.to_numpy()
    ]


def _max_repeat_counts(
    columns: np.ndarray, passages: np.ndarray, word_rows: np.ndarray
) -> SparseRows:
    """Return the maximum repeat count (occurrences minus one) in any passage, per text and column.

    A passage is identified by the index of its first word, which `word_rows` maps to a text.
    """
    occurrences = np.sort(columns << 32 | passages)
    run_starts = _run_starts(occurrences)
    repeats = np.diff(run_starts, append=len(occurrences)) - 1
    columns = occurrences[run_starts] >> 32
    rows = word_rows[occurrences[run_starts] & 0xFFFFFFFF]
    group_starts = _run_starts(columns << 32 | rows)
    return SparseRows(
        rows[group_starts],
        columns[group_starts],
        np.maximum.reduceat(repeats, group_starts),
    )


def _byte_class_bigram_frequencies(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    bigrams = byte_classes[:-1] * _N_BYTE_CLASSES + byte_classes[1:]
    n_bigrams = (np.diff(offsets) - 1).clip(0)
    counts = [
        np.bincount(bigrams[start : start + size], minlength=_N_BYTE_CLASSES**2)
        for start, size in zip(offsets.tolist(), n_bigrams.tolist(), strict=False)
    ]
    return np.array(counts) / n_bigrams.clip(1)[:, None]


def _word_repetition_features(
    word_rows: np.ndarray, codes: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    """Return the squared fraction of words in each text that repeat at lags 1, 2 and 3."""
    n_words = np.bincount(word_rows, minlength=n_texts).clip(1)
    keys = word_rows << 32 | codes
    return [
        (
            np.bincount(word_rows[lag:][keys[lag:] == keys[:-lag]], minlength=n_texts)
            / n_words
        )
        ** 2
        for lag in (1, 2, 3)
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting. `np.unique` hashes integers, which is many times slower."""
    values = np.sort(values)
    return values[_run_starts(values)]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))
