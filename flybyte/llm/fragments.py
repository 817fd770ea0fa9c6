"""Cache token ids per distinct text fragment to avoid tokenizing every occurrence."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flybyte.llm.arrays import binary_array, flatten_binary, lengths_to_offsets

# Encodes fragments into flat int32 token ids and per-fragment offsets.
Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

# Slot layout (64 bytes each, 64 MB in total): the padded fragment, its length byte, then ids padded with -1.
_SLOT_BITS = 20
_KEY_BYTES = 24
_KEY_WORDS = _KEY_BYTES // 4
_MAX_IDS = 10
_KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


def build_boundary_table(tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by (byte, next byte).

    An entry is true if no token contains the pair and the second byte starts a UTF-8 character.
    """
    data, offsets = flatten_binary(pa.array(filter(None, tokens), pa.large_binary()))
    pair_starts = np.delete(np.arange(len(data)), offsets[1:] - 1)
    is_boundary = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
    is_boundary[data[pair_starts], data[pair_starts + 1]] = False
    return is_boundary


def look_up_byte_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the table entry for each pair of adjacent bytes."""
    return table.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]


class FragmentCache:
    """A direct-mapped cache of token ids for text fragments, split at boundaries that no token spans.

    Only short fragments are cached. An entry is evicted when another fragment hashes to the same slot.
    """

    def __init__(self) -> None:
        self._slots = np.zeros((1 << _SLOT_BITS, _KEY_WORDS + _MAX_IDS), np.int32)

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_after: np.ndarray,
        encoder: Encoder,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode flattened texts into token ids and offsets. `split_after` has a flag per byte except the last."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(fragments.dictionary, encoder)
        id_bytes, byte_offsets = flatten_binary(encoded.take(fragments.indices))
        return (
            id_bytes.view(np.int32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _look_up(self, fragments: pa.Array, encoder: Encoder) -> pa.Array:
        """Return each fragment's token ids as bytes, calling `encoder` for cache misses."""
        data, offsets = flatten_binary(fragments)
        keys = _pad_rows(data, offsets, _KEY_BYTES, 0)
        keys[:, -1] = np.diff(offsets).clip(max=_KEY_BYTES)
        slot_indices = (
            keys.view(np.uint64) @ _KEY_MULTIPLIERS >> 64 - _SLOT_BITS
        ).astype(np.intp)
        slots = self._slots[slot_indices]
        is_miss = (slots[:, :_KEY_WORDS] != keys.view(np.int32)).any(axis=1)

        new_ids, new_offsets = encoder(
            fragments.filter(is_miss).to_numpy(zero_copy_only=False).tolist()
        )
        new_slots = np.hstack(
            [
                keys[is_miss].view(np.int32),
                _pad_rows(new_ids, new_offsets, _MAX_IDS, -1),
            ]
        )
        is_cacheable = (keys[is_miss, -1] < _KEY_BYTES) & (
            np.diff(new_offsets) <= _MAX_IDS
        )
        self._slots[slot_indices[is_miss][is_cacheable]] = new_slots[is_cacheable]

        cached_ids = slots[~is_miss, _KEY_WORDS:]
        ids = np.concatenate([cached_ids[cached_ids >= 0], new_ids])
        counts = np.concatenate([(cached_ids >= 0).sum(axis=1), np.diff(new_offsets)])
        row_indices = (
            np.where(is_miss, len(cached_ids) + is_miss.cumsum(), (~is_miss).cumsum())
            - 1
        )
        return binary_array(
            ids.view(np.uint8), lengths_to_offsets(counts) * ids.itemsize
        ).take(row_indices)


def _pad_rows(
    values: np.ndarray, offsets: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    """Convert a ragged array to a matrix, truncating or padding each row to `width`."""
    windows = sliding_window_view(np.pad(values, (0, width)), width)[offsets[:-1]]
    return np.where(np.arange(width) < np.diff(offsets)[:, None], windows, fill_value)
