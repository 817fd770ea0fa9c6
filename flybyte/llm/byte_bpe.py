"""Byte-level BPE using the `tokenizers` library, with results cached per distinct fragment."""

import json
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flybyte.llm.arrays import flatten_binary, lengths_to_offsets
from flybyte.llm.fragments import (
    FragmentCache,
    look_up_byte_pairs,
    build_boundary_table,
)

# A byte-level vocabulary maps these bytes to their own code points, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted({*range(0x100)} - {*_PRINTABLE_BYTES}), start=0x100)
)

# Suffixes that the pre-tokenizer regex does not split.
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# UTF-8 lead bytes of all non-ASCII whitespace, mapped to the character's length in bytes.
_WHITESPACE_LEAD_BYTES = {0xC2: 2, 0xE1: 3, 0xE2: 3, 0xE3: 3}

_FRAGMENTS_PER_CALL = 256


class ByteBpe:
    """A caching encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Texts are split between bytes that are never adjacent in a token. Pre-tokenizing the fragments is
    equivalent to pre-tokenizing the full text, provided no split follows whitespace or precedes an apostrophe.
    """

    def __init__(self, path: str, specials_as_text: bool = False) -> None:
        """Load a tokenizer file. It must use the standard byte-level regex and must not modify the text.

        If `specials_as_text` is set, special token strings are encoded as ordinary text.
        """
        self._specials_as_text = specials_as_text
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        tokens = {
            token_id: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        self.surfaces = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
            pa.binary(),
        )
        self._token_lengths = np.diff(flatten_binary(self.surfaces)[1])
        self._cuts = build_boundary_table([*tokens.values(), *_CONTRACTIONS])
        self._cuts[: ord(" ") + 1] = self._cuts[:, ord("'")] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into flat token ids and per-text offsets."""
        data, offsets = flatten_binary(texts)
        split_after = look_up_byte_pairs(self._cuts, data)
        for lead_byte, length in _WHITESPACE_LEAD_BYTES.items():
            split_after[length - 1 :] &= data[:-length] != lead_byte
        return self._cache.encode(data, offsets, split_after, self._encode_fragments)

    @cached_property
    def _cache(self) -> FragmentCache:
        return FragmentCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    def _encode_fragments(
        self, fragments: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        encodings = (
            self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(texts, _FRAGMENTS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        text_offsets = lengths_to_offsets([len(text.encode()) for text in texts])
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]), text_offsets
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    unsupported_token_flags = ("lstrip", "rstrip", "single_word")
    return (
        (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("BPE", "ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(config[step] for step in ("normalizer", "truncation", "padding"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    )
