"""Fuzzy detection of short license notices.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match must contain at least one seed unchanged.
One Aho-Corasick pass finds all exact seed matches, and fuzzy matching runs only on the few words around each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tablewright.llm.arrays import sizes_to_offsets
from tablewright.llm.columns import apply_text_udf, with_struct_fields
from tablewright.llm.words import TokenizedTexts


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance in bytes for a match.

    The first ``exact_lead`` bytes must match exactly. Use this for short names that are one edit from an ordinary word.
    """

    phrase: str
    label: str
    max_edits: int
    exact_lead: int = 0


# The names of the most common licenses.
COMMON_NOTICES = (
    LicenseNotice("gnu general public license", "gpl", 3),
    LicenseNotice("apache license", "apache", 2),
    LicenseNotice("cc by", "cc-by", 0),
    LicenseNotice("mit license", "mit", 1, len("mit ")),
)
# The common notices, plus more license names and the opening words of some license texts.
NOTICES = (
    *COMMON_NOTICES,
    LicenseNotice("gnu lesser general public license", "lgpl", 3),
    LicenseNotice("gnu affero general public license", "agpl", 3),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("eclipse public license", "epl", 2),
    LicenseNotice("bsd license", "bsd", 1, len("bsd ")),
    LicenseNotice("creative commons attribution", "cc-by", 3),
    LicenseNotice("cc by nc", "cc-by-nc", 0),
    LicenseNotice("cc by nd", "cc-by-nd", 0),
    LicenseNotice("cc by sa", "cc-by-sa", 0),
    LicenseNotice("permission is hereby granted free of charge", "mit", 4),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 4),
    LicenseNotice("all rights reserved", "all-rights-reserved", 2),
)

_FINDINGS_SCHEMA = """struct<n_words: long, notices: array<struct<
    word: long, start: long, end: long, label: string, phrase: string, edits: int, score: double>>>"""


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of the whole-word matches within each notice's edit limit.

    A to Z are lowercased, and each run of non-alphanumeric ASCII characters is treated as one space. Each finding has
    the zero-based index of its first ``word``; ``start`` and ``end`` as code point offsets into the original text; the
    notice's ``label`` and ``phrase``; the number of ``edits``; and ``score``, the unedited fraction of the phrase.

    Findings are ordered by position. Exact matches are always reported; a fuzzy match is dropped if it overlaps a
    better or earlier match of the same notice. Null or empty text has no words and no findings. Existing columns with
    the output names are overwritten.
    """
    notices = tuple(notices)
    _LicenseScanner(notices)
    return with_struct_fields(
        docs, apply_text_udf(lambda: _LicenseScanner(notices).scan, _FINDINGS_SCHEMA)
    )


def _join_words_with_offsets(words: TokenizedTexts) -> tuple[str, np.ndarray]:
    """Join and pad all words with single spaces, decoding each byte as one character.

    Returns the string and each word's start offset, plus a final offset where the next word would start.
    """
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts] = 1
    deltas[words.ends + 1] -= 1
    buffer = words.data.copy()
    buffer[words.ends] = ord(" ")
    text = (
        buffer[np.cumsum(deltas[:-1], dtype=np.int8).view(bool)]
        .tobytes()
        .decode("latin-1")
    )
    return " " + text, sizes_to_offsets(words.ends - words.starts + 1) + 1


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self.notices = notices
        self.lengths, self.patterns = [], []
        seeds = defaultdict(list)
        for notice_id, notice in enumerate(notices):
            padded = _join_words_with_offsets(
                TokenizedTexts.of(pa.array([notice.phrase]), ascii_only=True)
            )[0]
            phrase = padded.strip(" ")
            if not 0 <= notice.max_edits < len(phrase):
                raise ValueError(
                    f"{notice.phrase!r} needs more characters than it is allowed edits"
                )
            self.lengths.append(len(phrase))
            exact, fuzzy = (
                regex.escape(part)
                for part in (phrase[: notice.exact_lead], phrase[notice.exact_lead :])
            )
            self.patterns.append(
                [
                    regex.compile(f"{exact}(?:{fuzzy}){{e<={n}}}")
                    for n in range(notice.max_edits + 1)
                ]
            )
            bounds = [
                len(padded) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, end in pairwise(bounds):
                seeds[padded[start:end]].append((notice_id, end - 2))
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def scan(self, texts: pa.Array) -> list[dict]:
        words = TokenizedTexts.of(texts, ascii_only=True)
        text, starts = _join_words_with_offsets(words)
        matches = defaultdict(list)
        for notice_id, start_word in set(self._candidates(text, starts)):
            row = int(np.searchsorted(words.bounds, start_word, "right")) - 1
            if best_match := self._verify(
                notice_id, text, starts[start_word : words.bounds[row + 1] + 1]
            ):
                edits, n_words = best_match
                matches[row].append(
                    (edits, start_word, start_word + n_words, notice_id)
                )
        return [
            {
                "n_words": n_words,
                "notices": (
                    list(self._findings(matches[row], words, row))
                    if row in matches
                    else []
                ),
            }
            for row, n_words in enumerate(np.diff(words.bounds).tolist())
        ]

    def _candidates(self, text: str, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield candidate (notice index, start word index) pairs for each seed match."""
        for match_end, occurrences in self.seeds.iter(text) if self.notices else ():
            for notice_id, offset in occurrences:
                expected = match_end - offset
                tolerance = self.notices[notice_id].max_edits
                for start_word in range(
                    *starts[:-1].searchsorted(
                        [expected - tolerance, expected + tolerance + 1]
                    )
                ):
                    yield notice_id, start_word

    def _verify(
        self, notice_id: int, text: str, starts: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the edit distance and word count of the notice's best match at ``starts[0]``, or None."""
        expected = starts[0] + self.lengths[notice_id] + 1
        for edits, pattern in enumerate(self.patterns[notice_id]):
            for n_words in range(
                *starts.searchsorted([expected - edits, expected + edits + 1])
            ):
                if pattern.fullmatch(text[starts[0] : starts[n_words] - 1]):
                    return edits, n_words
        return None

    def _findings(
        self, matches: list[tuple[int, int, int, int]], words: TokenizedTexts, row: int
    ) -> Iterator[dict]:
        covered, accepted = set(), []
        for edits, start_word, end_word, notice_id in sorted(matches):
            positions = {(notice_id, word) for word in range(start_word, end_word)}
            if edits == 0 or covered.isdisjoint(positions):
                covered |= positions
                accepted.append((start_word, notice_id, end_word, edits))

        def count_code_points(start: int, end: int) -> int:
            return int(np.count_nonzero(words.data[start:end] & 0xC0 != 0x80))

        byte_pos, start = words.offsets[row], 0
        for start_word, notice_id, end_word, edits in sorted(accepted):
            byte_pos, start = words.starts[start_word], start + count_code_points(
                byte_pos, words.starts[start_word]
            )
            yield {
                "word": start_word - int(words.bounds[row]),
                "start": start,
                "end": start + count_code_points(byte_pos, words.ends[end_word - 1]),
                "label": self.notices[notice_id].label,
                "phrase": self.notices[notice_id].phrase,
                "edits": edits,
                "score": 1 - edits / self.lengths[notice_id],
            }
