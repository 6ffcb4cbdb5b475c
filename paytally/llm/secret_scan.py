"""Detect credentials in text using regex patterns and tokenisation efficiency.

A BPE vocabulary has long tokens for natural language but not for random strings: words and names average
three or more characters per token, while keys average fewer than two.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.llm.batches import iter_text_slices, clean_text
from paytally.llm.vocabularies import SPLIT_PATTERN

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6

# Allowlist of high-entropy strings that are not secrets.
_NON_SECRET_PATTERN = re.compile(
    r"""
      (?:.*[-_/])? (?:0x)? (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64}
                              | [0-9a-f]{96} | [0-9a-f]{128} ) (?:/.*)?              # MD5 and SHA digests
    | (?:md5|sha\d+)-.+                                                              # integrity attributes
    | (?:.*[-_/])? (?i: [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} ) (?:/.*)?     # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                                    # ULIDs
    | [-+/_0-9TZ]+                                                                   # numbers and times
    """,
    re.VERBOSE,
)
# Matches the words of an identifier or path in snake, kebab or camel case.
_WORD_PATTERN = re.compile(
    r"[A-Z]?[a-z]{3,}|(?<![A-Za-z0-9])[A-Z]{3,}(?![A-Za-z0-9])|[-_/]"
)
_MIN_IDENTIFIER_WORD_RATIO = 0.8


@dataclass(frozen=True)
class RandomnessThresholds:
    """Thresholds for flagging a base64 string as random: at least ``min_chars`` long and below ``max_chars_per_token``."""

    min_chars: int = 20
    max_chars_per_token: float = 1.8


def _is_identifier(candidate: str) -> bool:
    return sum(
        map(len, _WORD_PATTERN.findall(candidate))
    ) >= _MIN_IDENTIFIER_WORD_RATIO * len(candidate)


class _SecretScanner:
    def __init__(self, ranks: dict[bytes, int], thresholds: RandomnessThresholds):
        self._encoding = tiktoken.Encoding(
            "scan", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._randomness = thresholds
        candidate_pattern = f"[A-Za-z0-9+/_-]{{{thresholds.min_chars},}}={{0,2}}"
        self._patterns = dict(
            zip(
                KINDS,
                (
                    _ASSIGNMENT_PATTERN,
                    "AKIA[A-Z0-9]{16,}",
                    "[0-9a-f]{24,}",
                    candidate_pattern,
                ),
            )
        )

    def _is_random(self, candidate: str) -> bool:
        if _NON_SECRET_PATTERN.fullmatch(candidate) or _is_identifier(candidate):
            return False
        return len(candidate) < self._randomness.max_chars_per_token * len(
            self._encoding.encode_ordinary(candidate)
        )

    def _find(self, kind: str, text: str, existing_spans: list[dict]) -> list[re.Match]:
        matches = re.finditer(self._patterns[kind], text, re.ASCII)
        if kind == "assign":
            return [match for match in matches if len(match[2]) >= _MIN_ASSIGNED_CHARS]
        if kind != "random":
            return list(matches)
        covered = np.zeros(len(text), bool)
        for span in existing_spans:
            covered[span["start"] : span["end"]] = True
        return [
            match
            for match in matches
            if self._is_random(match[0]) and not covered[slice(*match.span())].all()
        ]

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the secret spans in each text. Prefilters in Arrow so only matching texts become Python strings."""
        spans = [[] for _ in range(len(texts))]
        for kind, pattern in self._patterns.items():
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern)
            ).to_pylist():
                matches = self._find(kind, texts[row].as_py(), spans[row])
                spans[row] += [
                    {"kind": kind, "start": match.start(), "end": match.end()}
                    for match in matches
                ]
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        return pa.array(
            [sorted(row_spans, key=lambda span: span["start"]) for row_spans in spans],
            pa.list_(span_type),
        )


def find_secrets(
    docs: DataFrame,
    ranks: dict[bytes, int],
    thresholds: RandomnessThresholds = RandomnessThresholds(),
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans sorted by start and then kind, without a shuffle.

    Offsets are zero-based code points with an exclusive end. Spans of different kinds may overlap:

    - ``assign``: a password, secret, token or API key assigned six or more characters, spanning name and value;
    - ``access``: a cloud access key id;
    - ``hex``: 24 or more lower-case hexadecimal digits;
    - ``random``: any other string that tokenises inefficiently under ``ranks``, except known digests and identifiers.

    Null or empty text yields an empty array, and long texts are not truncated.
    Duplicate rows get identical results, empty input returns no rows, and an existing ``secrets`` column is overwritten.
    """

    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _SecretScanner(ranks, thresholds)
        for texts in batches:
            yield from map(scanner.scan, iter_text_slices(texts))

    return docs.withColumn("secrets", scan(clean_text()))
