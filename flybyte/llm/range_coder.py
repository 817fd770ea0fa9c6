"""An adaptive context-mixing range coder for blocks of token ids.

The probability of an id is a weighted sum of three predictions: its frequency so far (order 0), the id
that usually follows the previous one (order 1), and the id that usually follows the previous two
(order 2). The weights are learned online, separately for each pair of order-1 and order-2 confidences.

A block is split into lanes. Each lane has its own coder, and all lanes share one model and advance in
lockstep, so each step takes only a few vectorized operations. The model is reset for every block.

Block layout, in little-endian 32-bit words except for the zlib-compressed table:

    header: magic, id count, lane count, compressed table size in bytes, CRC-32 of the ids
    table: encoded word count per lane, then the block's distinct ids, delta-encoded
    payload: the encoded words, lane by lane
    trailer: CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from flybyte.llm.arrays import lengths_to_offsets

MAX_ID = (1 << 20) - 1

_MAGIC = b"FRC1"
_HEADER, _TRAILER = "<4sIIII", "<I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TRAILER_BYTES = struct.calcsize(_TRAILER)

# Avoid powers of two, whose strides cause CPU cache conflicts when transposing lanes and steps.
_MAX_LANES = 8_000
_MIN_STEPS = 500

# An interval is at most 62 bits wide. Below 30 bits, it is renormalized by emitting a 32-bit word.
_FULL_SPAN = 1 << 62
_LOW_BITS = 30
_WORD_BITS = 32

_WEIGHT_BITS = 8
_MIN_ORDER_0_SHARE = 1 / 128
_CONTEXT_BITS = 17
_CONTEXT_MULTIPLIER = 0x61C88647
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_HIT_REWARD = 5
_REFRESH_STEPS = 32
_NUM_INTERLEAVES = 4


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids in the range 0 to `MAX_ID`."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"a block holds one or more ids from 0 to {MAX_ID}")
    is_used = np.zeros(ids.max() + 1, bool)
    is_used[ids] = True
    alphabet = np.flatnonzero(is_used)
    n_lanes = min(_MAX_LANES, -(-len(ids) // _MIN_STEPS))
    symbols = np.pad(
        (np.cumsum(is_used, dtype=np.int32) - 1)[ids], (0, -len(ids) % n_lanes)
    )
    words, lengths = _encode_lanes(symbols.reshape(n_lanes, -1), len(alphabet))
    table = zlib.compress(
        np.concatenate([lengths, np.diff(alphabet, prepend=0)]).astype("<u4")
    )
    body = (
        struct.pack(_HEADER, _MAGIC, len(ids), n_lanes, len(table), _checksum(ids))
        + table
        + words.tobytes()
    )
    return body + struct.pack(_TRAILER, zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block, verifying the checksums of both its bytes and the decoded ids."""
    body = block[:-_TRAILER_BYTES]
    if not body.startswith(_MAGIC) or block[len(body) :] != struct.pack(
        _TRAILER, zlib.crc32(body)
    ):
        raise CorruptBlockError("the block's bytes don't match their checksum")
    _, n_ids, n_lanes, table_bytes, checksum = struct.unpack_from(_HEADER, body)
    table = np.frombuffer(
        zlib.decompress(body[_HEADER_BYTES : _HEADER_BYTES + table_bytes]), "<u4"
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + table_bytes)
    alphabet = np.cumsum(table[n_lanes:]).astype("<u4")
    symbols = _decode_lanes(words, table[:n_lanes], -(-n_ids // n_lanes), len(alphabet))
    ids = alphabet[symbols.ravel()[:n_ids]]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("the decoded ids don't match their checksum")
    return ids


class _MixtureModel:
    """Adaptive model mirrored by the encoder and decoder. Two-row arrays hold order 1, then order 2.

    It allocates 2 ** `bits` code values: a bonus per predicted symbol, and the rest in units by frequency.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self._frequency_bits = max(16, n_symbols.bit_length() + 1)
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(n_symbols, np.int64)
        # Each context has one slot, which packs the predicted symbol with its confidence in the low bits.
        self._slots = np.zeros((1 << _CONTEXT_BITS) + n_symbols, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.intp)
        self._previous_hash = np.zeros(n_lanes, np.int32)
        self._visits = np.full(1 << 2 * _CONFIDENCE_BITS, 4.0)
        self._credit = np.ones((2, len(self._visits)))
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up each lane's order-1 and order-2 predictions and their mixture weights."""
        slots = _gather(self._slots, self._contexts)
        self._guesses, self._confidences = (
            slots >> _CONFIDENCE_BITS,
            slots & _MAX_CONFIDENCE,
        )
        self._states = (
            self._confidences[0] << _CONFIDENCE_BITS | self._confidences[1]
        ).astype(np.intp)
        weights = np.stack(
            [_gather(by_state, self._states) for by_state in self._weights]
        )
        self._bonuses = weights << self._frequency_bits
        self._units = (1 << _WEIGHT_BITS) - weights[0] - weights[1]

    def symbols_at(self, code_values: np.ndarray) -> np.ndarray:
        """Map code values to symbols. A predicted symbol's bonus directly precedes its order-0 interval."""
        if self._symbol_of_unit is None:
            self._symbol_of_unit = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        bonus_offsets = code_values - self._units * _gather(
            self._cumulative, self._guesses
        )
        order_1_first = self._guesses[0] <= self._guesses[1]
        bonus_offsets[0] -= self._bonuses[1] * ~order_1_first
        bonus_offsets[1] -= self._bonuses[0] * order_1_first
        skipped = np.minimum(bonus_offsets, self._bonuses) * (bonus_offsets > 0)
        return _gather(
            self._symbol_of_unit,
            ((code_values - skipped[0] - skipped[1]) / self._units).astype(np.intp),
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed symbols and return their interval starts and widths."""
        indices = symbols.astype(np.intp)
        hits = self._guesses == symbols
        bonuses_below = self._bonuses * (self._guesses < symbols)
        hit_bonuses = self._bonuses * hits
        starts = (
            self._units * _gather(self._cumulative, indices)
            + bonuses_below[0]
            + bonuses_below[1]
        )
        widths = (
            self._units * _gather(self._frequencies, indices)
            + hit_bonuses[0]
            + hit_bonuses[1]
        )
        self._update_statistics(indices, hit_bonuses, widths)
        self._update_guesses(symbols, hits)
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        return starts, widths

    def _update_statistics(
        self, symbols: np.ndarray, hit_bonuses: np.ndarray, widths: np.ndarray
    ) -> None:
        """Accumulate symbol counts and each prediction's share of the true symbol's probability (online EM).

        These statistics converge quickly, so each step samples a round-robin subset of the lanes.
        """
        sample = slice(self._steps % _NUM_INTERLEAVES, None, _NUM_INTERLEAVES)
        states = self._states[sample].copy()
        np.add.at(self._counts, symbols[sample], _NUM_INTERLEAVES)
        self._visits += np.bincount(states, minlength=len(self._visits))
        for totals, responsibilities in zip(
            self._credit, hit_bonuses[:, sample] / widths[sample], strict=True
        ):
            totals += np.bincount(states, responsibilities, len(totals))

    def _update_guesses(self, symbols: np.ndarray, hits: np.ndarray) -> None:
        """Raise confidence on a hit, lower it on a miss, and replace predictions with zero confidence."""
        predictions = self._guesses + (symbols - self._guesses) * (
            self._confidences == 0
        )
        confidences = self._confidences + hits * np.int32(_HIT_REWARD + 1) - 1
        confidences.clip(np.int32(0), np.int32(_MAX_CONFIDENCE), out=confidences)
        self._slots[self._contexts.ravel()] = (
            predictions << _CONFIDENCE_BITS | confidences
        ).ravel()
        self._contexts[0] = symbols + (1 << _CONTEXT_BITS)
        self._contexts[1] = (self._previous_hash + symbols) & ((1 << _CONTEXT_BITS) - 1)
        self._previous_hash = symbols * _CONTEXT_MULTIPLIER >> (
            _WORD_BITS - _CONTEXT_BITS
        )

    def _refresh(self) -> None:
        spare_units = (1 << self._frequency_bits) - len(self._counts)
        self._frequencies = (
            1 + self._counts * spare_units // self._counts.sum()
        ).astype(np.int32)
        self._cumulative = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_of_unit = None
        weights = self._credit / self._visits * (1 - _MIN_ORDER_0_SHARE)
        self._weights = (weights * (1 << _WEIGHT_BITS)).astype(np.int32)


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[indices]` without bounds checking, which costs more than the lookup itself."""
    return table.take(indices, mode="clip")


def _encode_lanes(symbols: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    n_lanes, n_steps = symbols.shape
    model = _MixtureModel(n_symbols, n_lanes)
    lows = np.zeros(n_lanes, np.int64)
    spans = np.full(n_lanes, _FULL_SPAN)
    emitted = []
    for step_symbols in np.ascontiguousarray(symbols.T):
        model.predict()
        starts, widths = model.observe(step_symbols)
        spans >>= model.bits
        lows += spans * starts
        spans *= widths
        renorm_lanes = np.flatnonzero(spans < 1 << _LOW_BITS)
        renorm_lows = lows[renorm_lanes]
        emitted.append((renorm_lanes, renorm_lows >> _LOW_BITS))
        lows[renorm_lanes] = (renorm_lows & ((1 << _LOW_BITS) - 1)) << _WORD_BITS
        spans[renorm_lanes] <<= _WORD_BITS
    # Flush the lower bound of each lane's interval as two final words.
    all_lanes = np.arange(n_lanes)
    final_words = (lows & ((1 << _LOW_BITS) - 1)) << (_WORD_BITS - _LOW_BITS)
    return _merge_lane_words(
        [*emitted, (all_lanes, lows >> _LOW_BITS), (all_lanes, final_words)]
    )


def _merge_lane_words(
    emitted: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Group the emitted words by lane and propagate carries into the preceding words."""
    lengths = np.bincount(np.concatenate([lanes for lanes, _ in emitted]))
    words = np.empty(lengths.sum(), np.int64)
    cursors = lengths_to_offsets(lengths)
    for lanes, values in emitted:
        words[cursors[lanes]] = values
        cursors[lanes] += 1
    while (carries := words >> _WORD_BITS).any():
        words &= (1 << _WORD_BITS) - 1
        words[:-1] += carries[1:]
    return words.astype("<u4"), lengths


def _decode_lanes(
    words: np.ndarray, lengths: np.ndarray, n_steps: int, n_symbols: int
) -> np.ndarray:
    n_lanes = len(lengths)
    model = _MixtureModel(n_symbols, n_lanes)
    # A 62-bit interval ends two bits before a word boundary, so each refill spans two words.
    spare_bits = _WORD_BITS - _LOW_BITS
    refills = words[:-1] << _LOW_BITS | words[1:] >> spare_bits
    cursors = lengths_to_offsets(lengths)[:-1] + 1
    code_values = (
        words[cursors - 1].astype(np.int64) << _LOW_BITS | words[cursors] >> spare_bits
    )
    spans = np.full(n_lanes, _FULL_SPAN)
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step_symbols in symbols:
        model.predict()
        spans >>= model.bits
        step_symbols[:] = model.symbols_at((code_values // spans).astype(np.int32))
        starts, widths = model.observe(step_symbols)
        code_values -= spans * starts
        spans *= widths
        renorm_lanes = np.flatnonzero(spans < 1 << _LOW_BITS)
        read_offsets = cursors[renorm_lanes]
        code_values[renorm_lanes] = code_values[renorm_lanes] << _WORD_BITS | _gather(
            refills, read_offsets
        )
        spans[renorm_lanes] <<= _WORD_BITS
        cursors[renorm_lanes] = read_offsets + 1
    return symbols.T


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
