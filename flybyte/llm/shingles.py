"""Vectorized word shingling for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flybyte.llm.arrays import (
    binary_array,
    bounded_slices,
    expand_ranges,
    flatten_binary,
    lengths_to_offsets,
)

_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SHINGLES_PER_PASS = 1 << 20


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a batch, stored as flat arrays with per-text offsets."""

    codes: np.ndarray
    """Collision-free dictionary codes, ascending within each text. Valid only within this batch."""
    hashes: np.ndarray
    """64-bit hashes that depend only on the shingle's content."""
    offsets: np.ndarray

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of text indices."""
        sizes = np.diff(self.offsets)
        n_codes = self.codes.max(initial=0) + 1
        intersection_sizes = np.zeros(len(left), np.int64)
        for chunk in bounded_slices(sizes[left] + sizes[right], _SHINGLES_PER_PASS):
            text_indices = np.stack([left[chunk], right[chunk]], axis=1).ravel()
            range_indices, positions = expand_ranges(
                self.offsets[text_indices], self.offsets[text_indices + 1]
            )
            keys = np.sort(range_indices // 2 * n_codes + self.codes[positions])
            duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
            intersection_sizes[chunk] = np.bincount(
                duplicate_keys // n_codes, minlength=len(text_indices) // 2
            )
        return intersection_sizes


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build the set of word n-grams of length `shingle_words` for each UTF-8 text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words
    yields one shingle, and a text with no words yields none.
    """
    word_codes, word_hashes, word_offsets = _encode_words(texts)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    rows, starts = expand_ranges(word_offsets[:-1], word_offsets[:-1] + n_shingles)
    ends = word_offsets[1:][rows]

    codes = np.zeros(len(rows), np.int64)
    hashes = np.zeros(len(rows), np.uint64)
    for step in range(shingle_words):
        word_code = np.where(
            starts + step < ends, word_codes.take(starts + step, mode="clip"), 0
        )
        if (int(codes.max(initial=0)) + 1) * len(word_hashes) >= 2**63:
            codes = _dictionary_encode(codes)
        codes = codes * len(word_hashes) + word_code
        hashes = (hashes + word_hashes[word_code]) * _MULTIPLIER
        hashes ^= hashes >> 29

    codes = _dictionary_encode(codes)
    hash_by_code = np.zeros(codes.max(initial=0) + 1, np.uint64)
    hash_by_code[codes] = hashes
    keys = np.sort(rows * len(hash_by_code) + codes)
    rows, codes = np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(hash_by_code))
    return ShingleSets(
        codes,
        hash_by_code[codes],
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's one-based dictionary code, the hash of each code, and per-text word offsets."""
    # Arrow lowercases the wrong bytes of a sliced array unless its offsets start at zero.
    rebased = binary_array(*flatten_binary(texts)).view(pa.large_string())
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(rebased))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().cast(pa.large_binary()).filter(is_word).dictionary_encode()
    vocabulary = [b"", *words.dictionary.to_numpy(zero_copy_only=False)]
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        words.indices.to_numpy() + 1,
        hashes,
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def _dictionary_encode(codes: np.ndarray) -> np.ndarray:
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
