"""Vectorized word splitting for batches of texts."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flybyte.llm.arrays import binary_array, flatten_binary, lengths_to_offsets

_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)}
_LOWER_OR_ZERO = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(0x100)
).lower()


class Words(NamedTuple):
    """The words of a batch of texts, flattened in text order."""

    terms: pa.Array
    offsets: np.ndarray
    """Index of each text's first word, followed by the total word count."""
    byte_starts: np.ndarray
    """Byte offset of each word in the concatenated texts."""


def split_words(texts: pa.Array) -> Words:
    """Split UTF-8 texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = flatten_binary(texts)
    normalized = np.frombuffer(data.tobytes().translate(_LOWER_OR_ZERO), np.uint8)
    in_word = normalized != 0
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    precedes_boundary = np.concatenate([~in_word, [True]])
    precedes_boundary[offsets] = True
    starts = np.flatnonzero(is_word_start)
    ends = np.flatnonzero(in_word & precedes_boundary[1:]) + 1
    terms = binary_array(normalized[in_word], lengths_to_offsets(ends - starts))
    return Words(terms, np.searchsorted(starts, offsets), starts)
