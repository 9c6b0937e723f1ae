"""Detect license notices in text by aligning sliding windows of words with templates."""

from __future__ import annotations

import re
import tomllib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, get, zeroifnull

from tillhouse.llm.patience import align
from tillhouse.llm.workers import apply_text_udf

# Words are lowercased runs of ASCII letters and digits; any other byte becomes a space.
_NORMALIZATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()

_NOTICES_SCHEMA = (
    "array<struct<license: string, coverage: double, start_word: long, end_word: long>>"
)
_NOTICE_FIELDS = [pa.string(), pa.float64(), pa.int64(), pa.int64()]


class Notice(NamedTuple):
    """A detected license, the fraction of template words matched, and its word span in the text."""

    license: str
    coverage: float
    start_word: int
    end_word: int


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).replace(b"licence", b"license").split()


class _Template:
    """One variant of a license notice. Words in square brackets are required."""

    def __init__(self, name: str, template_text: str, min_coverage: float):
        self.name = name
        self.words = []
        self.required = set()
        for index, segment in enumerate(re.split(r"[\[\]]", template_text)):
            start = len(self.words)
            self.words += _words(segment.encode())
            if index % 2:
                self.required.update(range(start, len(self.words)))
        if not self.words:
            raise ValueError(f"a template of {name} has no words")
        self.required_words = {self.words[position] for position in self.required}
        self.counts = Counter(self.words)
        self.needed = ceil(round(min_coverage * len(self.words), 6))

    def may_match(self, text_words: set[bytes]) -> bool:
        """Check that all required words and enough template words are present, ignoring order."""
        if not self.required_words <= text_words:
            return False
        return sum(map(self.counts.get, text_words & self.counts.keys())) >= self.needed

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, Notice]]:
        """Yield the matched word count and notice for each window that matches the template.

        A window starts at each occurrence of a template word and is 1.5 times the template length.
        """
        window_size = len(self.words) * 3 // 2
        hits = np.flatnonzero(
            np.fromiter(map(self.counts.__contains__, words), bool, len(words))
        )
        hits_per_window = np.searchsorted(hits, hits + window_size) - np.arange(
            len(hits)
        )
        for start in hits[hits_per_window >= self.needed].tolist():
            window = words[start : start + window_size]
            if not self.required_words.issubset(window):
                continue
            if (self.counts & Counter(window)).total() < self.needed:
                continue
            window_idx, template_idx = zip(*align(window, self.words), strict=True)
            if len(window_idx) >= self.needed and self.required.issubset(template_idx):
                coverage = len(window_idx) / len(self.words)
                yield len(window_idx), Notice(
                    self.name,
                    coverage,
                    start + window_idx[0],
                    start + window_idx[-1] + 1,
                )


class LicenseScanner:
    """Templates by licence, written as in `license_templates.toml`, which is the default.

    A notice is a stretch of text that has `min_coverage` of a template's words in their order,
    among them all that the template requires.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] | None = None,
        min_coverage: float = 0.8,
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("min_coverage must be above 0 and at most 1")
        if templates is None:
            templates = tomllib.loads(
                (files(__package__) / "license_templates.toml").read_text()
            )
        self._templates = [
            _Template(name, variant, min_coverage)
            for name, variants in templates.items()
            for variant in variants
        ]
        self._vocabulary = {
            word for template in self._templates for word in template.words
        }

    def notices(self, text: bytes) -> list[Notice]:
        """Return notices in text order, resolving overlaps in favor of the most matched words.

        Ties are broken by higher coverage, then shorter span, then license name.
        """

        def sort_key(match: tuple[int, Notice]) -> tuple:
            num_matched, notice = match
            return (
                -num_matched,
                -notice.coverage,
                notice.end_word - notice.start_word,
                notice,
            )

        words = _words(text)
        known_words = self._vocabulary.intersection(words)
        candidates = (
            template for template in self._templates if template.may_match(known_words)
        )
        matches = {
            match for template in candidates for match in template.matches(words)
        }
        selected = []
        is_covered = np.zeros(len(words), bool)
        for _, notice in sorted(matches, key=sort_key):
            span = is_covered[notice.start_word : notice.end_word]
            if not span.any():
                span[:] = True
                selected.append(notice)
        return sorted(selected, key=lambda notice: notice.start_word)

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the list of notices in each text, given as bytes."""
        notice_type = pa.struct(zip(Notice._fields, _NOTICE_FIELDS, strict=True))
        return pa.array(map(self.notices, texts.to_pylist()), pa.list_(notice_type))


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add all `notices` in each full text, plus the `license` and `coverage` of the best match.

    The best match is the first notice with the highest coverage. Null, empty or unmatched text
    gets no notices, a NULL license and coverage 0. Rows are scanned independently without a
    shuffle, preserving duplicates.
    """
    notices = apply_text_udf(
        docs.sparkSession, (scanner or LicenseScanner()).scan, _NOTICES_SCHEMA
    )
    max_coverage = array_max("notices.coverage")
    best_idx = array_position("notices.coverage", max_coverage).cast("int") - 1
    return docs.withColumn("notices", notices).withColumns(
        {
            "license": get("notices.license", best_idx),
            "coverage": zeroifnull(max_coverage),
        }
    )
