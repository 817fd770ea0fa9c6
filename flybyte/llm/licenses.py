"""Detection of license texts and notices in a corpus."""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flybyte.llm.arrays import flatten_binary, list_array
from flybyte.llm.corpus import utf8_text
from flybyte.llm.license_index import Alignment, LicenseIndex
from flybyte.llm.license_templates import TEMPLATES, LicenseTemplate
from flybyte.llm.tasks import CachedBroadcast, sliced_udf
from flybyte.llm.words import Words, split_words

MIN_COVERAGE = 0.8
SUFFICIENT_MATCH_WORDS = 300
BAND_WORDS = 16

# Several times the combined size of all licenses on the SPDX list.
MAX_TEMPLATE_CHARACTERS = 16 << 20

_MATCHES_TYPE = "array<struct<license:string,coverage:double,start:long,end:long>>"
# Matches what follows a license id in an SPDX expression, up to and including the next id.
_NEXT_OPERAND = re.compile(
    rb"[\w.+-]*+[ \t)]*+(?:WITH[ \t]++[\w.-]++[ \t)]*+)?(?:AND|OR)[ \t(]++([\w.-]*\w)",
    re.IGNORECASE,
)
_VERSION_SUFFIX = re.compile(rb"-(only|or-later)\Z")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    band_words: int = BAND_WORDS,
    sufficient_words: int = SUFFICIENT_MATCH_WORDS,
) -> DataFrame:
    """Add a `licenses` column with each match's `license`, `coverage` and character range [`start`, `end`).

    Matching ignores case, punctuation and line breaks. `coverage` is the fraction of template words found
    in order, within `band_words` of their expected positions. A match needs either `min_coverage` or
    `sufficient_words` matched words, which allows for truncated long licenses. Among overlapping matches,
    the highest-scoring one is kept, so a license text suppresses other licenses it mentions. Ties are broken
    by higher coverage, then by license name. Each known license in an SPDX expression is a separate match.

    Texts are scanned in full, row by row and without a shuffle, so ids are ignored and duplicate rows get
    identical results. Null and empty texts get an empty list. An existing `licenses` column is replaced, and
    an empty corpus returns no rows. A long text needs about 20 times its size in a single task's memory.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage is a share above 0")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "the templates are too large to broadcast; scan with one part at a time"
        )
    index = CachedBroadcast(docs.sparkSession, LicenseIndex(templates))
    spdx_ids = {
        template.license.lower().encode(): template.license
        for template in templates
        if template.is_tag
    }

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        matches = index.get().find(words, min_coverage, sufficient_words, band_words)
        return _to_match_array(
            texts,
            _to_byte_spans(
                texts, words, _suppress_overlaps(matches, len(words.terms)), spdx_ids
            ),
        )

    return docs.withColumn(
        "licenses", sliced_udf(scan_batch, _MATCHES_TYPE)(utf8_text())
    )


def _to_byte_spans(
    texts: pa.Array,
    words: Words,
    alignments: Iterable[Alignment],
    spdx_ids: Mapping[bytes, str],
) -> Iterator[Alignment]:
    """Yield alignments with byte offsets, following each SPDX tag with the other licenses in its expression."""
    (data, offsets), word_sizes = flatten_binary(texts), np.diff(
        flatten_binary(words.terms)[1]
    )
    for match in alignments:
        end = words.byte_starts[match.end - 1] + word_sizes[match.end - 1]
        yield match._replace(start=words.byte_starts[match.start], end=end)
        while match.is_tag and (
            operand := _NEXT_OPERAND.match(data.data, end, offsets[match.row + 1])
        ):
            end = operand.end()
            if license_id := spdx_ids.get(
                _VERSION_SUFFIX.sub(b"", bytes(operand[1]).lower())
            ):
                yield match._replace(
                    license=license_id, start=operand.start(1), end=end
                )


def _to_match_array(texts: pa.Array, alignments: Iterable[Alignment]) -> pa.Array:
    matches, (data, offsets) = list(alignments), flatten_binary(texts)
    rows, *spans = (
        np.array([(a.row, a.start, a.end) for a in matches], np.int64).reshape(-1, 3).T
    )
    byte_offsets = np.stack([offsets[rows], *spans])
    # Convert byte offsets to character offsets by subtracting the preceding UTF-8 continuation bytes.
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_offsets
    )
    fields = {
        "license": pa.array([alignment.license for alignment in matches], pa.string()),
        "coverage": pa.array(
            [alignment.coverage for alignment in matches], pa.float64()
        ),
        "start": starts - text_starts,
        "end": ends - text_starts,
    }
    match_offsets = rows.searchsorted(np.arange(len(texts) + 1))
    return list_array(pa.record_batch(fields).to_struct_array(), match_offsets)


def _suppress_overlaps(
    alignments: Iterable[Alignment], n_words: int
) -> list[Alignment]:
    """Drop alignments with at least half their words covered by better ones. Return the rest in text order."""
    covered, selected = np.zeros(n_words, bool), []
    for alignment in sorted(
        alignments, key=lambda a: (-a.score, -a.coverage, a.license, a.start)
    ):
        span = covered[alignment.start : alignment.end]
        if 2 * np.count_nonzero(span) < len(span):
            span[:] = True
            selected.append(alignment)
    return sorted(selected, key=lambda alignment: alignment.start)
