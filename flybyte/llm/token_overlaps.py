"""Align two tokenizations of the same texts by the overlap of their tokens' byte spans."""

from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flybyte.llm.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)

_ENDS_A, _ENDS_B = 1, 2
# Separator after a serialized id: within a side, between sides, between groups, or at the end of the text.
_SEPARATORS = (",", "|", ";", "")


class Tokenizer(Protocol):
    """Common interface of `ByteBpe` and `PieceModel`."""

    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into flattened token ids and per-text offsets."""


class TokenizerSpec(NamedTuple):
    """A tokenizer and whether it adds its own prefix space. If not, a space is prepended to its input."""

    tokenizer: Tokenizer
    adds_space: bool


class TokenizerPair:
    """Tokenizers A and B. A pair of token ids is encoded as `a_id * n_b_ids + b_id`."""

    def __init__(self, a: TokenizerSpec, b: TokenizerSpec) -> None:
        self._sides = a, b
        self.n_a_ids, self.n_b_ids = (
            len(spec.tokenizer.surfaces) for spec in self._sides
        )

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return per-text `n_a`, `n_b`, `n_groups`, `n_links`, `groups`, distinct `pairs` and their counts (`uses`)."""
        (a_ids, a_ends), (b_ids, b_ends), byte_offsets = self._tokens(
            texts.cast(pa.binary())
        )
        boundary_flags = np.zeros(byte_offsets[-1] + 1, np.uint8)
        boundary_flags[a_ends] = _ENDS_A
        boundary_flags[b_ends] |= _ENDS_B
        # Each span between adjacent token boundaries overlaps one token per side, so it is exactly one link.
        link_ends = np.flatnonzero(boundary_flags)
        is_a_end, is_b_end = (
            boundary_flags[link_ends] & flag > 0 for flag in (_ENDS_A, _ENDS_B)
        )
        a_indices = is_a_end.cumsum() - is_a_end
        b_indices = is_b_end.cumsum() - is_b_end
        last_links = np.flatnonzero(is_a_end & is_b_end)

        ends = {
            "n_a": a_ends,
            "n_b": b_ends,
            "n_groups": link_ends[last_links],
            "n_links": link_ends,
        }
        offsets = {
            name: np.searchsorted(ends[name], byte_offsets, "right") for name in ends
        }
        pairs = a_ids[a_indices].astype(np.int64) * self.n_b_ids + b_ids[b_indices]
        last_tokens = [a_indices[last_links], b_indices[last_links]]
        groups = self._listings(a_ids, b_ids, last_tokens, offsets["n_groups"])
        counts = {name: np.diff(offsets[name]) for name in offsets}
        return {
            **counts,
            "groups": groups,
            **self._distinct_per_text(pairs, offsets["n_links"]),
        }

    def _tokens(
        self, texts: pa.Array
    ) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...], np.ndarray]:
        """Return each side's token ids and end offsets, and the texts' byte offsets.

        A text that does not round-trip through both tokenizers is treated as empty.
        """
        prefixed_texts = pc.binary_replace_slice(texts, 0, 0, b" ")
        is_lossless = pc.binary_length(texts).to_numpy() > 0
        encoded = []
        for tokenizer, adds_space in self._sides:
            ids, id_offsets = tokenizer.encode(texts if adds_space else prefixed_texts)
            token_bytes, token_offsets = flatten_binary(tokenizer.surfaces.take(ids))
            decoded_texts = binary_array(token_bytes, token_offsets[id_offsets])
            is_lossless &= pc.equal(decoded_texts, prefixed_texts).to_numpy(
                zero_copy_only=False
            )
            encoded.append((ids, np.diff(token_offsets), np.diff(id_offsets)))
        tokenizations = []
        for ids, lengths, n_ids in encoded:
            valid_mask = np.repeat(is_lossless, n_ids)
            tokenizations.append((ids[valid_mask], lengths[valid_mask].cumsum()))
        return *tokenizations, lengths_to_offsets(
            pc.binary_length(prefixed_texts).to_numpy() * is_lossless
        )

    def _distinct_per_text(
        self, pairs: np.ndarray, offsets: np.ndarray
    ) -> dict[str, pa.Array]:
        n_pairs = self.n_a_ids * self.n_b_ids
        text_pair_keys, counts = np.unique(
            offsets_to_row_indices(offsets) * n_pairs + pairs, return_counts=True
        )
        starts = np.searchsorted(text_pair_keys, np.arange(len(offsets)) * n_pairs)
        columns = {"pairs": text_pair_keys % n_pairs, "uses": counts.astype(np.int32)}
        return {name: list_array(values, starts) for name, values in columns.items()}

    def _listings(
        self,
        a_ids: np.ndarray,
        b_ids: np.ndarray,
        last_tokens: list,
        group_offsets: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups, given each group's last token indices and the per-text group offsets."""
        run_lengths = np.diff(last_tokens, prepend=-1).T.ravel()
        run_offsets = lengths_to_offsets(run_lengths)
        is_b = np.repeat(np.tile([False, True], group_offsets[-1]), run_lengths)
        lookup_indices = np.empty(len(is_b), np.int32)
        lookup_indices[~is_b], lookup_indices[is_b] = a_ids, b_ids
        lookup_indices *= len(_SEPARATORS)
        lookup_indices[run_offsets[1::2] - 1] += _SEPARATORS.index("|")
        lookup_indices[run_offsets[2::2] - 1] += _SEPARATORS.index(";")
        id_offsets = run_offsets[2 * group_offsets]
        lookup_indices[id_offsets[1:][np.diff(group_offsets) > 0] - 1] += 1
        data, byte_offsets = flatten_binary(self._written_ids.take(lookup_indices))
        return binary_array(data, byte_offsets[id_offsets]).cast(pa.string())

    @cached_property
    def _written_ids(self) -> pa.Array:
        token_ids = range(max(self.n_a_ids, self.n_b_ids))
        return pa.array(
            (f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS),
            pa.large_binary(),
        )
