"""A SentencePiece BPE model that encodes by backtracking instead of iterative merging.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, i.e.
is the BPE encoding of its own concatenated text. The encoder therefore takes the longest match at each
position, tries shorter tokens until one is compatible with the previous token, and backtracks if none is.
"""

import re
from array import array
from functools import cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as model_format

from flybyte.llm.arrays import binary_array, flatten_binary, flatten_lists
from flybyte.llm.fragments import (
    FragmentCache,
    look_up_byte_pairs,
    build_boundary_table,
)

# Piece types defined by the SentencePiece model proto.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_SPACE_MARK = "▁"
_NO_MERGE = float("-inf")
_MAX_CACHED_PAIRS = 340_000
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class PieceModel:
    """A tokenizer whose encoding and decoding match `sentencepiece.SentencePieceProcessor`."""

    def __init__(self, path: str) -> None:
        """Load a BPE model with byte fallback, no user-defined pieces and no text normalization."""
        model = model_format.ModelProto.FromString(Path(path).read_bytes())
        if not _is_supported(model):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and identity normalization"
            )
        self.begin_id = model.trainer_spec.bos_id
        self.end_id = model.trainer_spec.eos_id
        self._prefix = b" " if model.normalizer_spec.add_dummy_prefix else b""
        self._unknown_text = model.trainer_spec.unk_surface
        self._types = np.array([piece.type for piece in model.pieces], np.uint8)
        self._pieces = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
        self._ids = {self._pieces[token]: token for token in self._tokens_of(_NORMAL)}
        self._scores = {
            piece: model.pieces[token].score for piece, token in self._ids.items()
        }
        self._byte_ids = {
            int(self._pieces[token][1:-1], 16): token
            for token in self._tokens_of(_BYTE)
        }
        self._fitting: dict[int, bool] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the flattened token ids and per-text offsets."""
        space_marker = _SPACE_MARK.encode()
        prepared_texts = [
            text and self._prefix + text.replace(space_marker, b" ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_binary(pa.array(prepared_texts, pa.large_binary()))
        return self._cache.encode(
            data, offsets, look_up_byte_pairs(self._cuts, data), self._encode_fragments
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Control ids produce no output, and invalid bytes become U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._pieces):
            raise ValueError("an id is null or outside the vocabulary")
        data, byte_offsets = flatten_binary(self.surfaces.take(ids))
        types = self._types[ids]
        # A control id has no text, but it still terminates a byte run.
        run_boundaries = np.union1d(offsets, np.flatnonzero(types == _CONTROL))
        runs = [
            _decode_utf8(run)
            for run in binary_array(data, byte_offsets[run_boundaries]).to_pylist()
        ]
        run_offsets = np.searchsorted(run_boundaries, offsets)
        non_control = np.flatnonzero(types != _CONTROL)
        first_types = np.append(types[non_control], _CONTROL)[
            np.searchsorted(non_control, offsets[:-1])
        ]
        prefix = self._prefix.decode()
        texts = [
            "".join(runs[start:end]).removeprefix(
                prefix if first_type == _NORMAL else ""
            )
            for start, end, first_type in zip(
                run_offsets[:-1], run_offsets[1:], first_types, strict=True
            )
        ]
        return pa.array(texts, pa.string())

    def _tokens_of(self, piece_type: int) -> list[int]:
        return np.flatnonzero(self._types == piece_type).tolist()

    @cached_property
    def _cache(self) -> FragmentCache:
        return FragmentCache()

    @cached_property
    def surfaces(self) -> pa.Array:
        """The surface form of each token id, as bytes."""
        surfaces = {token: piece.encode() for piece, token in self._ids.items()}
        surfaces |= {token: bytes([byte]) for byte, token in self._byte_ids.items()}
        surfaces |= dict.fromkeys(
            self._tokens_of(_UNKNOWN), self._unknown_text.encode()
        )
        return pa.array(
            [surfaces.get(token, b"") for token in range(len(self._pieces))],
            pa.large_binary(),
        )

    @cached_property
    def _cuts(self) -> np.ndarray:
        return build_boundary_table(piece.encode() for piece in self._ids)

    @cached_property
    def _reachable(self) -> dict[str, int]:
        """The pieces reachable through BPE merges, mapped to their token ids."""
        return {
            piece: token
            for piece, token in self._ids.items()
            if self._merge(piece) == [piece]
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, token in self._reachable.items():
            automaton.add_word(piece, (token, len(piece) - 1))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> list[int | None]:
        """For each token, the longest reachable token that is a proper prefix of it, or None."""
        vocab = self._reachable
        return [
            next(
                (
                    vocab[piece[:end]]
                    for end in range(len(piece) - 1, 0, -1)
                    if piece[:end] in vocab
                ),
                None,
            )
            for piece in self._pieces
        ]

    @cached_property
    def _lengths(self) -> list[int]:
        return [len(piece) for piece in self._pieces]

    def _encode_fragments(
        self, fragments: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("i"), [0]
        for fragment in fragments:
            ids.fromlist(self._encode_text(_decode_utf8(fragment)))
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)

    def _encode_text(self, text: str) -> list[int]:
        longest_matches: list[int | None] = [None] * len(text)
        for end_index, (token, last_char_offset) in self._automaton.iter(text):
            longest_matches[end_index - last_char_offset] = token
        if None not in longest_matches:
            return self._backtrack(longest_matches)
        # Out-of-vocabulary characters never merge and are encoded with byte fallback.
        ids, start = [], 0
        for position, token in enumerate(longest_matches):
            if token is None:
                ids += self._backtrack(longest_matches[start:position])
                ids += (self._byte_ids[byte] for byte in text[position].encode())
                start = position + 1
        return ids + self._backtrack(longest_matches[start:])

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        """Find the unique sequence of compatible tokens, given the longest match at each position."""
        lengths = self._lengths
        prefix_tokens = self._shorter
        is_compatible = self._fits
        failed_bitset = bytearray(len(longest_matches) // 8 + 1)
        tokens: list[int] = []
        position = 0
        while position < len(longest_matches):
            token = longest_matches[position]
            while True:
                end = position + lengths[token]
                if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                    not tokens or is_compatible(tokens[-1], token)
                ):
                    break
                while prefix_tokens[token] is None:
                    failed_bitset[position >> 3] |= 1 << (position & 7)
                    token = tokens.pop()
                    position -= lengths[token]
                token = prefix_tokens[token]
            tokens.append(token)
            position = end
        return tokens

    def _fits(self, left: int, right: int) -> bool:
        """Return whether BPE-encoding the concatenated text of two tokens reproduces the same pair."""
        cache_key = left * len(self._pieces) + right
        is_compatible = self._fitting.get(cache_key)
        if is_compatible is None:
            pair = [self._pieces[left], self._pieces[right]]
            is_compatible = self._merge("".join(pair)) == pair
            if len(self._fitting) < _MAX_CACHED_PAIRS:
                self._fitting[cache_key] = is_compatible
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Apply standard BPE: merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
        symbols = list(text)
        while len(symbols) > 1:
            scores = [
                self._scores.get(pair, _NO_MERGE)
                for pair in map(str.__add__, symbols, symbols[1:])
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == _NO_MERGE:
                break
            symbols[best_index] += symbols.pop(best_index + 1)
        return symbols


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8 with one replacement character for every invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _is_supported(model: "model_format.ModelProto") -> bool:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    normal_pieces = {piece.piece for piece in model.pieces if piece.type == _NORMAL}
    return (
        trainer.model_type == trainer.BPE
        and trainer.byte_fallback
        and not trainer.treat_whitespace_as_suffix
        and normalizer.escape_whitespaces
        and not (normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces)
        and not model.denormalizer_spec.precompiled_charsmap
        and all(
            piece.type in (_NORMAL, _UNKNOWN, _CONTROL, _BYTE) for piece in model.pieces
        )
        and normal_pieces.issuperset("".join(normal_pieces))
    )
