"""Vectorized phrase matching by intersecting the positional posting lists of one index segment."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flybyte.llm.arrays import (
    bounded_slices,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from flybyte.llm.words import split_words

_PHRASES_PER_PASS = 1 << 16
_CANDIDATES_PER_PASS = 1 << 20
_POSITION_BITS = 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Postings:
    """Positional posting lists keyed by 0-based term id. Out-of-vocabulary terms share the id `len(terms)`."""

    def __init__(
        self, terms: pa.Array, positions: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._terms, self._offsets = terms, offsets
        self.counts = np.append(np.diff(offsets), 0).astype(np.int32)
        term_ids = offsets_to_row_indices(offsets)
        self._entries = np.append(
            term_ids << _POSITION_BITS | positions, np.iinfo(np.int64).max
        )
        self._term_at = np.full(positions.max(initial=0) + 2, -1, np.int32)
        self._term_at[positions] = term_ids

    def numbers_of(self, terms: pa.Array) -> np.ndarray:
        """Look up the id of each term."""
        return pc.index_in(terms, self._terms).fill_null(len(self._terms)).to_numpy()

    def occur_at(
        self, term_ids: np.ndarray, positions: np.ndarray, slop: int
    ) -> np.ndarray:
        """Check whether each term occurs at the given position, or up to `slop` positions later."""
        if slop:
            return self.distance_to(term_ids, positions) <= slop
        return self._term_at.take(positions, mode="clip") == term_ids

    def positions_of(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `term_ids` and the position of every occurrence of the given terms."""
        term_idx, entry_idx = expand_ranges(
            self._offsets[term_ids], self._offsets[term_ids + 1]
        )
        return term_idx, self._entries[entry_idx] & ((1 << _POSITION_BITS) - 1)

    def distance_to(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's next occurrence at or after a position (billions if none)."""
        search_keys = (term_ids.astype(np.int64) << _POSITION_BITS) + positions
        return self._entries[np.searchsorted(self._entries, search_keys)] - search_keys


class PhraseSet:
    """The distinct word n-grams of each item. An item shorter than `window_words` is a single phrase."""

    def __init__(self, items: pa.RecordBatch, window_words: int) -> None:
        words = split_words(items["text"])
        encoded = words.terms.dictionary_encode()
        self.item_ids = items["item_id"]
        self._terms = encoded.dictionary.cast(pa.binary())
        self._codes = encoded.indices.to_numpy()
        self._windows = []
        widths = np.minimum(np.diff(words.offsets), window_words)
        for width in np.unique(widths[widths > 0]):
            selected = np.flatnonzero(widths == width)
            item_idx, starts = expand_ranges(
                words.offsets[selected], words.offsets[selected + 1] - width + 1
            )
            keep_mask = self._first_copies(item_idx, starts, width)
            self._windows.append(
                (
                    width,
                    *np.stack([selected[item_idx], starts])[:, keep_mask].astype(
                        np.int32
                    ),
                )
            )

    def occurrences(
        self, postings: Postings, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the item index, start and end of every phrase match, in batches."""
        for item_idx, phrases in self._possible_phrases(postings):
            counts = postings.counts[phrases]
            for batch in bounded_slices(
                counts.min(axis=1).astype(int) * (slop + 1), _CANDIDATES_PER_PASS
            ):
                phrase_idx, starts = _intersect_postings(
                    postings, phrases[batch], counts[batch].argsort(axis=1), slop
                )
                if slop:
                    phrase_idx, starts, ends = _verify_term_order(
                        postings, phrases[batch], phrase_idx, starts, slop
                    )
                else:
                    ends = starts + phrases.shape[1]
                yield item_idx[batch][phrase_idx], starts, ends

    def _first_copies(
        self, item_idx: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a mask that deduplicates n-grams within each item. Sorting by hash groups the duplicates."""
        hashes = item_idx.astype(np.uint64) << _POSITION_BITS
        for offset in range(width):
            hashes = (
                hashes + self._codes[starts + offset].astype(np.uint64)
            ) * _MULTIPLIER
        order = np.argsort(hashes)
        tie_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
        prev_idx = order[tie_idx]
        next_idx = order[tie_idx + 1]
        is_duplicate = item_idx[prev_idx] == item_idx[next_idx]
        for offset in range(width):
            is_duplicate &= (
                self._codes[starts[prev_idx] + offset]
                == self._codes[starts[next_idx] + offset]
            )
        return np.bincount(next_idx[is_duplicate], minlength=len(starts)) == 0

    def _possible_phrases(
        self, postings: Postings
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (item indices, term id matrix) batches of equal-length phrases whose terms are all indexed."""
        term_ids = postings.numbers_of(self._terms)[self._codes]
        cumulative_missing = lengths_to_offsets(postings.counts[term_ids] == 0)
        for width, item_idx, starts in self._windows:
            candidates = np.flatnonzero(
                cumulative_missing[starts + width] == cumulative_missing[starts]
            )
            for batch_start in range(0, len(candidates), _PHRASES_PER_PASS):
                batch = candidates[batch_start : batch_start + _PHRASES_PER_PASS]
                yield item_idx[batch], sliding_window_view(term_ids, width)[
                    starts[batch]
                ]


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent spans within each group. The array's rows are group, start and end."""
    if not spans.size:
        return spans
    groups, group_idx = np.unique(spans[0], return_inverse=True)
    starts, ends = np.sort((group_idx << _POSITION_BITS) + spans[1:])
    has_gap = starts[1:] > ends[:-1]
    merged = np.stack(
        [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
    )
    return np.vstack(
        [groups[merged[0] >> _POSITION_BITS], merged & ((1 << _POSITION_BITS) - 1)]
    )


def _intersect_postings(
    postings: Postings, phrases: np.ndarray, rarest_first: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase indices and starts where each term occurs at its offset, or up to `slop` positions later."""
    phrase_idx, positions = postings.positions_of(
        phrases[np.arange(len(phrases)), rarest_first[:, 0]]
    )
    max_starts = positions - rarest_first[phrase_idx, 0]
    candidates, starts = expand_ranges(
        (max_starts - slop).clip(0), (max_starts + 1).clip(0)
    )
    phrase_idx = phrase_idx[candidates]
    for offsets in rarest_first.T[1:]:
        term_offsets = offsets[phrase_idx]
        within_slop = postings.occur_at(
            phrases[phrase_idx, term_offsets], starts + term_offsets, slop
        )
        phrase_idx = phrase_idx[within_slop]
        starts = starts[within_slop]
    return phrase_idx, starts


def _verify_term_order(
    postings: Postings,
    phrases: np.ndarray,
    phrase_idx: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidates whose terms occur in order from their start, with their earliest end positions."""
    ends = starts
    for offset, term_ids in enumerate(phrases.T):
        ends = ends + postings.distance_to(term_ids[phrase_idx], ends) + 1
        within_slop = ends - starts - offset - 1 <= (slop if offset else 0)
        phrase_idx = phrase_idx[within_slop]
        starts = starts[within_slop]
        ends = ends[within_slop]
    return phrase_idx, starts, ends
