"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

Sentences containing a licence keyword are normalised and mapped to known sentence identifiers, or
to `UNKNOWN`. Ordered rules then match identifier sequences to licences. An unknown sentence breaks
a sequence, so a licence with an added clause isn't mistaken for the original.
"""

import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tallymill.llm.license_rules import (
    LICENSE_KEYWORD_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
    tag_wording,
)
from tallymill.llm.support.batches import Columns, map_text

UNKNOWN = "unknown"

_SCHEMA = (
    "licenses array<string>, sentence_ids array<string>, "
    "spans array<struct<license: string, start: int, end: int>>"
)

# A sentence ends at terminal punctuation or a blank line, but may wrap over several lines.
_SENTENCE_END = re.compile(r"[.!?](?<!\b[vV]\.)(?<!\bver\.)(?=\s|$)|\n[^\w\n]*\n")

# An SPDX tag names one licence, or several joined by operators.
_TAG_OPERATOR = re.compile(r"[ \t)]+(?:or|and|with)[ \t(]+")
_SPDX_TAG_PATTERN = (
    rf"spdx-license-identifier:[ \t(]*([\w.+-]+(?:{_TAG_OPERATOR.pattern}[\w.+-]+)*)"
)

_NORMALISATION_RULES = [
    (re.compile(pattern), replacement)
    for pattern, replacement in (
        ("©", " copyright "),
        ("licenc", "licens"),
        (
            _SPDX_TAG_PATTERN,
            lambda tag: " ".join(map(tag_wording, _TAG_OPERATOR.split(tag[1]))),
        ),
        (r"n['’]t\b", " not"),
        (r"(?:\b|(?<=gpl))v(?:er)?\.?\s*(?=\d)", " version "),
        (r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+", " "),
    )
]
_NEGATIONS = (" not ", " not be ", " never ", " no longer ")


class Sentence(NamedTuple):
    """A licence-related sentence and its character offsets (zero-based, ``end`` exclusive)."""

    identifier: str
    start: int
    end: int


class LicenseScanner:
    """Rule-based licence detector, using `tallymill.llm.license_rules` by default.

    ``keyword_pattern`` is a case-insensitive prefilter that must match every known sentence.
    """

    def __init__(
        self,
        patterns: Mapping[str, str] = SENTENCE_PATTERNS,
        rules: Sequence[LicenseRule] = RULES,
        keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    ):
        self._patterns = {
            name: re.compile(f"(?:{pattern}) ") for name, pattern in patterns.items()
        }
        self._rules = rules
        self._cues = re.compile(keyword_pattern, re.IGNORECASE)

    def scan(self, texts: pa.Array) -> Columns:
        """Compute the `detect_licenses` fields, converting only texts with a keyword to Python."""
        licenses, identifiers, spans = ([[]] * len(texts) for _ in range(3))
        has_keyword = pc.match_substring_regex(
            texts, self._cues.pattern, ignore_case=True
        )
        for row in pc.indices_nonzero(has_keyword).to_pylist():
            sentences = list(self.sentences(texts[row].as_py()))
            identifiers[row] = [sentence.identifier for sentence in sentences]
            spans[row] = sorted(self.matches(sentences), key=lambda span: span[1:])
            licenses[row] = sorted({name for name, _, _ in spans[row]})
        return licenses, identifiers, spans

    def sentences(self, text: str) -> Iterator[Sentence]:
        """Yield licence-related sentences in order, once per pattern match or once as `UNKNOWN`."""
        start = 0
        for end in [
            *(match.end() for match in _SENTENCE_END.finditer(text)),
            len(text),
        ]:
            sentence = text[start:end]
            if self._cues.search(sentence):
                span_start = end - len(sentence.lstrip())
                span_end = start + len(sentence.rstrip())
                for identifier in self._identify(normalise(sentence)) or [UNKNOWN]:
                    yield Sentence(identifier, span_start, span_end)
            start = end

    def matches(self, sentences: Sequence[Sentence]) -> Iterator[tuple[str, int, int]]:
        """Yield the licence, start and end of each rule match, using each sentence at most once."""
        unmatched_ids: list[str | None] = [
            sentence.identifier for sentence in sentences
        ]
        for rule in self._rules:
            for start in range(len(unmatched_ids)):
                if (end := _find_match_end(rule, unmatched_ids, start)) > start:
                    unmatched_ids[start:end] = [None] * (end - start)
                    yield rule.license, sentences[start].start, sentences[end - 1].end

    def _identify(self, normalised: str) -> list[str]:
        padded = f" {normalised} "
        matches = [
            (match.start(), identifier)
            for identifier, pattern in self._patterns.items()
            for match in pattern.finditer(padded)
            if padded[match.start() - 1] == " "
            and not padded.endswith(_NEGATIONS, 0, match.start())
        ]
        return [identifier for _, identifier in sorted(matches)]


def normalise(sentence: str) -> str:
    """Normalise a sentence's case and spelling, and strip line wrapping and markup."""
    sentence = unicodedata.normalize("NFKC", sentence).lower()
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = pattern.sub(replacement, sentence)
    return sentence.strip()


def detect_licenses(
    spark: SparkSession,
    text: Column | str = "text",
    scanner: LicenseScanner | None = None,
) -> Column:
    """Return a struct column of the licences detected in the full text. Requires no shuffle.

    ``licenses`` has the sorted, distinct SPDX identifiers. ``spans`` has each match with its
    character offsets (zero-based, ``end`` exclusive). ``sentence_ids`` lists the licence-related
    sentences in order; an `UNKNOWN` entry needs manual review. A null or empty text produces
    three empty arrays.
    """
    return map_text(spark, text, (scanner or LicenseScanner()).scan, _SCHEMA)


def _find_match_end(
    rule: LicenseRule, identifiers: Sequence[str | None], start: int
) -> int:
    """Return the exclusive end of the rule's match at ``start``, or ``start`` if there is none."""
    end = start
    for expected_id in rule.sentences:
        if end < len(identifiers) and identifiers[end] == expected_id.removesuffix("?"):
            end += 1
        elif not expected_id.endswith("?"):
            return start
    return end
