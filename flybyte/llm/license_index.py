"""An inverted index of winnowed template fingerprints, with banded alignment to verify candidates."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from flybyte.llm.arrays import bounded_slices, expand_ranges
from flybyte.llm.license_templates import LicenseTemplate
from flybyte.llm.words import Words, split_words

# Any GRAM_WORDS + WINDOW_GRAMS - 1 consecutive words of a template contain at least one of its fingerprints.
GRAM_WORDS = 3
WINDOW_GRAMS = 4

_GRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAMS_PER_WINDOW_STEP = 12
_CELLS_PER_PASS = 1 << 20
# A candidate needs at least this fraction of the fingerprints in an unedited match of the minimum length.
_MIN_VOTE_FRACTION = 1 / 8
_TEMPLATE_STRIDE = 1 << 40

# Each alignment cell packs its score, matched word count and start into one integer, so max selects all three.
_FIELD_BITS = 20
_MATCHED_WORD_UNIT = 1 << _FIELD_BITS
_SCORE_UNIT = 1 << 2 * _FIELD_BITS


class Alignment(NamedTuple):
    """A template match over the word range [`start`, `end`), found in the text at index `row`."""

    row: int
    score: int
    license: str
    coverage: float
    start: int
    end: int
    is_tag: bool


class LicenseIndex:
    """An index of templates encoded as token ids, with their fingerprints sorted for lookup."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        self._licenses = [template.license for template in templates]
        self._are_tags = [template.is_tag for template in templates]
        words = split_words(
            pa.array([template.text for template in templates], pa.string())
        )
        self._vocabulary = words.terms.unique()
        self._templates = self._by_text(words)
        self._key_words = self._by_text(
            split_words(pa.array([t.key_words for t in templates], pa.string()))
        )
        lengths = [len(token_ids) for token_ids in self._templates]
        if (
            not lengths
            or min(lengths) < GRAM_WORDS
            or max(lengths) >= _MATCHED_WORD_UNIT // 2
        ):
            raise ValueError(
                f"give one or more templates, each of {GRAM_WORDS} words up to half a million"
            )
        if not all(
            np.isin(*pair).all()
            for pair in zip(self._key_words, self._templates, strict=True)
        ):
            raise ValueError("a template's key words must occur in its text")
        postings = sorted(
            (fingerprint, template_id, offset)
            for template_id, token_ids in enumerate(self._templates)
            for fingerprint, offset in _winnow(
                _gram_hashes(token_ids, np.arange(len(token_ids) - GRAM_WORDS + 1))
            )
        )
        self._fingerprints, self._owners, self._offsets = np.array(postings).T.copy()
        self._lengths = np.array(lengths)

    def find(
        self, words: Words, min_coverage: float, sufficient_words: int, band: int
    ) -> Iterator[Alignment]:
        """Yield alignments that contain the template's keywords and meet `min_coverage` or `sufficient_words`."""
        token_ids = self._codes(words)
        thresholds = np.minimum(min_coverage, sufficient_words / self._lengths)
        min_votes = (
            np.bincount(self._owners) * thresholds * _MIN_VOTE_FRACTION
        ).astype(int)
        candidates = self._candidates(token_ids, words.offsets, min_votes, band)
        for template_id in np.unique(candidates[0]):
            _, rows, diagonals = candidates[:, candidates[0] == template_id]
            window_offsets = np.arange(-band, len(self._templates[template_id]) + band)
            for chunk in bounded_slices(
                np.full(len(rows), len(window_offsets)), _CELLS_PER_PASS
            ):
                indices = diagonals[chunk, None] + window_offsets
                starts = words.offsets[rows[chunk, None]]
                ends = words.offsets[rows[chunk, None] + 1]
                passages = np.where(
                    (starts <= indices) & (indices < ends),
                    token_ids.take(indices, mode="clip"),
                    -1,
                )
                yield from self._verified(
                    template_id,
                    passages,
                    rows[chunk],
                    indices[:, 0],
                    thresholds[template_id],
                )

    def _verified(
        self,
        template_id: int,
        passages: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
        min_coverage: float,
    ) -> Iterator[Alignment]:
        scores, n_matched, starts, ends = align(self._templates[template_id], passages)
        coverages = n_matched / len(self._templates[template_id])
        key_words = set(self._key_words[template_id].tolist())
        license_id = self._licenses[template_id]
        is_tag = self._are_tags[template_id]
        is_match = (
            scores == 2 * self._lengths[template_id]
            if is_tag
            else coverages >= min_coverage
        )
        for i in np.flatnonzero(is_match):
            if key_words.issubset(passages[i, starts[i] : ends[i]].tolist()):
                span = offsets[i] + starts[i], offsets[i] + ends[i]
                yield Alignment(
                    rows[i], scores[i], license_id, coverages[i], *span, is_tag
                )

    def _codes(self, words: Words) -> np.ndarray:
        return pc.index_in(words.terms, self._vocabulary).fill_null(-1).to_numpy()

    def _by_text(self, words: Words) -> list[np.ndarray]:
        token_ids = self._codes(words)
        return [token_ids[start:end] for start, end in pairwise(words.offsets)]

    def _candidates(
        self,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        min_votes: np.ndarray,
        band: int,
    ) -> np.ndarray:
        """Return stacked template ids, text indices and approximate starts with enough fingerprint votes."""
        in_vocab = np.flatnonzero(token_ids >= 0)
        gram_ends = in_vocab[GRAM_WORDS - 1 :]
        starts = gram_ends[gram_ends - in_vocab[: len(gram_ends)] == GRAM_WORDS - 1] - (
            GRAM_WORDS - 1
        )
        hashes = _gram_hashes(token_ids, starts)
        posting_bounds = (
            self._fingerprints.searchsorted(hashes, side) for side in ("left", "right")
        )
        grams, postings = expand_ranges(*posting_bounds)
        # Nearby starts lie well within one band, so they share an alignment.
        step = band // 4 + 1
        rows = np.searchsorted(offsets, starts[grams], "right") - 1
        diagonals = starts[grams] - self._offsets[postings]
        diagonals -= (diagonals - offsets[rows]) % step
        template_ids = self._owners[postings]
        votes = template_ids * _TEMPLATE_STRIDE + diagonals
        sorted_votes = np.sort(votes)
        n_votes = sorted_votes.searchsorted(
            votes + 2 * band, "right"
        ) - sorted_votes.searchsorted(votes - 2 * band)
        return np.unique(
            np.stack([template_ids, rows, diagonals])[
                :, n_votes >= min_votes[template_ids]
            ],
            axis=1,
        )


def align(template: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the score, matched word count, start and end of each passage's best local alignment.

    Uses banded Smith-Waterman: a match scores 2, and a substitution, insertion or deletion costs 1. The
    passages are longer than the template by the band width; only cells within the band are computed.
    """
    width = passages.shape[1] - len(template) + 1
    gap_penalties = np.arange(width) * _SCORE_UNIT
    prev_row = np.full((len(passages), width), -_SCORE_UNIT)
    best, ends = np.zeros((2, len(passages)), np.int64)
    for position, token_id in enumerate(template):
        indices = np.arange(position, position + width)
        match_scores = np.where(
            passages[:, indices] == token_id,
            2 * _SCORE_UNIT + _MATCHED_WORD_UNIT,
            -_SCORE_UNIT,
        )
        cells = np.maximum(prev_row, indices) + match_scores
        cells[:, :-1] = np.maximum(cells[:, :-1], prev_row[:, 1:] - _SCORE_UNIT)
        prev_row = np.maximum.accumulate(cells + gap_penalties, axis=1) - gap_penalties
        row_max = prev_row.max(axis=1)
        ends = np.where(row_max > best, position + prev_row.argmax(axis=1) + 1, ends)
        best = np.maximum(best, row_max)
    return (
        best // _SCORE_UNIT,
        best % _SCORE_UNIT // _MATCHED_WORD_UNIT,
        best % _MATCHED_WORD_UNIT,
        ends,
    )


def _gram_hashes(token_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(GRAM_WORDS):
        hashes = (
            hashes + token_ids[starts + offset].astype(np.uint64) + 1
        ) * _GRAM_MULTIPLIER
    return hashes.view(np.int64)


def _winnow(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Return each sliding window's minimum hash with its offset. Short templates use smaller windows."""
    window_size = min(WINDOW_GRAMS, len(hashes) // _GRAMS_PER_WINDOW_STEP + 1)
    min_offsets = sliding_window_view(hashes, window_size).argmin(axis=1)
    return [
        (hashes[offset], offset)
        for offset in np.unique(min_offsets + np.arange(len(min_offsets)))
    ]
