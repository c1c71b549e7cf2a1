"""Finding licence statements with ordered signature rules.

A text is reduced to its lower-cased words. Its keywords choose the few rules that can match, so
the cost hardly grows with the number of rules. Where one detection lies within another, only the
stronger stands: "CC BY-NC-SA" is not also "CC BY-NC", nor is the Lesser GPL also the GPL.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from photomill.llm import arrays
from photomill.llm.corpus import doc_id, sanitize_text

PATTERN_MACROS = {"<v>": r"(?:version |v ?)?", "<gap>": r"(?:\S+ ){0,8}?"}

SLICE_BYTES = 1 << 20

_SCAN_SCHEMA = """
    doc_id long, n_words long, detections array<struct<
        rule: int, label: string, confidence: double,
        first_word: long, end_word: long, suppressed: boolean>>"""


class LicenseRule(NamedTuple):
    """A regular expression over words with single spaces, tried on texts with any keyword."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def load_default_rules() -> list[LicenseRule]:
    """The rules of ``license_rules.txt``, whose head explains the format."""
    rules = []
    listing = resources.files(__package__) / "license_rules.txt"
    for line in listing.read_text(encoding="utf-8").splitlines():
        if line.startswith("["):
            priority, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            for shorthand, meaning in PATTERN_MACROS.items():
                pattern = pattern.replace(shorthand, meaning)
            words = tuple(keywords.split(","))
            rules.append(
                LicenseRule(label, words, pattern, int(priority), float(confidence))
            )
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Per row: ``n_words``, all ``detections``, and the ``labels`` and ``score`` of those standing.

    A detection has the number of its ``rule``, and its words from ``first_word`` up to
    ``end_word``. It is ``suppressed`` if it contains or lies within one that stands and has a
    higher priority, or the same and more words, or as many and an earlier rule. ``score`` is the
    chance that at least one of the standing rules is right.

    Words are runs of letters, digits and non-ASCII characters, and texts of any length are scanned
    whole. Null and empty texts have no detections and score 0. Repeated rows, and rows without an
    id, each get a row. Other columns are not read, an empty table gives no rows, and nothing is
    shuffled.
    """
    rules, schema = (
        load_default_rules() if rules is None else rules
    ), StructType.fromDDL(_SCAN_SCHEMA)
    fields = to_arrow_schema(schema)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(rules)
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            counts, found = zip(*map(scanner.scan, batch["text"].to_pylist()))
            yield pa.record_batch([batch["doc_id"], counts, found], schema=fields)

    texts = docs.select(doc_id(), sanitize_text().cast("binary").alias("text"))
    standing = F.filter("detections", lambda found: ~found.suppressed)
    once_each = F.array_distinct(
        F.transform(standing, lambda x: F.struct(x.rule, x.confidence))
    )
    doubt = F.aggregate(
        once_each, F.lit(1.0), lambda left, found: left * (1 - found.confidence)
    )
    scanned = texts.mapInArrow(scan, schema)
    return scanned.withColumns(
        {"labels": distinct_labels(standing), "score": 1 - doubt}
    )


def distinct_labels(detections: Column) -> Column:
    """The distinct labels of some detections, sorted."""
    return F.sort_array(F.array_distinct(detections.label))


class LicenseScanner:
    """Applies rules to texts, inside one task."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = rules
        # A lookahead also finds matches that overlap each other.
        self._patterns = [
            re.compile(f" (?=({rule.pattern}) )", re.ASCII) for rule in rules
        ]
        self._gated = defaultdict(set)
        for number, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword.encode()].add(number)
        self._keywords = frozenset(self._gated)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """The number of words of a UTF-8 text, and its detections from left to right."""
        words = text.translate(arrays.NORMALISE_PUNCTUATION_TABLE).split()
        present = self._keywords.intersection(words)
        numbers = {number for keyword in present for number in self._gated[keyword]}
        if not numbers:
            return len(words), []
        line = b" ".join([b"", *words, b""]).decode()
        matches = [
            (m.start(), n, m[1])
            for n in numbers
            for m in self._patterns[n].finditer(line)
        ]
        spans, word, counted = [], 0, 0
        for start, number, phrase in sorted(matches):
            word = word + line.count(" ", counted, start)
            counted = start
            spans.append((word, word + phrase.count(" ") + 1, number))
        standing, detections = self._resolve(spans), []
        for first, end, number in spans:
            rule = self._rules[number]
            suppressed = (first, end, number) not in standing
            detections.append(
                (number, rule.label, rule.confidence, first, end, suppressed)
            )
        return len(words), detections

    def _resolve(self, spans: list[tuple]) -> set[tuple]:
        """Take spans from the strongest down, and keep those not nested with one already kept."""

        def weakness(span: tuple) -> tuple:
            first, end, number = span
            return -self._rules[number].priority, first - end, number

        standing, covering = set(), defaultdict(list)
        for first, end, number in sorted(spans, key=weakness):
            rivals = (rival for word in range(first, end) for rival in covering[word])
            if not any((first - start) * (stop - end) >= 0 for start, stop in rivals):
                standing.add((first, end, number))
                for word in range(first, end):
                    covering[word].append((first, end))
        return standing
