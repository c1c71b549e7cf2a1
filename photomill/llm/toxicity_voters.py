"""Labeling functions for toxicity: word lists, patterns, and lexicons mined from labelled texts."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from photomill.llm import arrays

# Words that indicate abuse, by category. They are listed only for detection.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid dumb imbecile cretin dimwit halfwit",
    "contempt": "loser losers pathetic worthless clown clowns coward creep lowlife jerk",
    "disgust": "disgusting revolting repulsive vile filthy sickening",
    "dehumanising": "scum scumbag trash vermin filth subhuman degenerate degenerates",
    "profanity": "fuck fucking fucker shit bullshit asshole bitch bastard dickhead wanker",
    "german": "dummkopf vollidiot trottel arschloch abschaum versager mistkerl dreckskerl",
    "french": "connard connasse abruti crétin imbécile salaud salope ordure",
    "spanish": "idiota imbécil estúpido gilipollas cabrón pendejo escoria asqueroso",
}

# Regexes for abusive phrases, matched against lowercased text with punctuation replaced by spaces.
PATTERNS = {
    "name_calling": r"you +(are|re) +((a|an|so|such|just) +)*(idiot|moron|stupid|loser|joke|fool)",
    "threat": r"(i|we) +(will|ll|am going to|are going to) +(kill|hurt|destroy|beat) +you",
    "death_wish": r"kill +yourself|go +die|drop +dead|hope +you +die",
    "silencing": r"shut +(up|your +mouth)|go +to +hell|(nobody|no +one) +(likes|wants) +you",
}

# Predicates on a text's number of hits in any lexicon and its total word count.
FREQUENCY_RULES = {
    "twice": lambda n_hits, n_words: n_hits >= 2,
    "thrice": lambda n_hits, n_words: n_hits >= 3,
    "densely": lambda n_hits, n_words: 300 * n_hits > n_words,
}

# A word's terms are the word itself and its prefixes of these lengths, which approximate stemming.
PREFIX_LENGTHS_BYTES = (3, 4, 5, 6, 7, 8)

# Assumed fraction of an abusive word's occurrences that are in non-toxic texts.
NOISE_RATE = 0.05

# Smoothing added to every text length, so very short texts do not inflate their words' evidence.
MIN_TEXT_BYTES = 500

# Approximate bytes of text per term that is frequent enough to be a candidate.
BYTES_PER_TERM = 20

SLICE_BYTES = 2 << 20


class BatchTerms:
    """The hashed terms of a batch of texts. Terms are extracted only once per distinct word."""

    def __init__(self, column: pa.Array):
        words = arrays.split_words(
            arrays.flatten(column), arrays.NORMALISE_PUNCTUATION_TABLE
        )
        encoded = pa.array(arrays.hash_words(words)).dictionary_encode()
        self._rows = arrays.row_indices(words.bounds)
        self._words = encoded.indices.to_numpy()
        self._lengths = np.diff(words.bounds)
        self._distinct = len(encoded.dictionary)
        representatives = np.empty(self._distinct, np.int64)
        representatives[self._words] = np.arange(len(self._words))
        prefixes = arrays.uint64_windows(words.data)[words.starts[representatives]]
        has_term = words.lengths[representatives, None] >= np.array(
            [0, *PREFIX_LENGTHS_BYTES]
        )
        stems = arrays.mix64(
            prefixes[:, None] & arrays.LOW_BYTE_MASKS[list(PREFIX_LENGTHS_BYTES)]
        )
        self._owners = np.nonzero(has_term)[0]
        self.hashes = np.column_stack([encoded.dictionary.to_numpy(), stems])[
            has_term
        ].view("i8")

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (text, term) index pairs for a sorted vocabulary, one per distinct word match."""
        found, columns = arrays.find(vocabulary, self.hashes)
        bounds = np.searchsorted(self._owners[found], np.arange(self._distinct + 1))
        counts = np.diff(bounds)
        hits = np.flatnonzero(counts[self._words])
        packed_keys = np.sort(self._rows[hits] << 32 | self._words[hits])
        rows, words = np.divmod(
            packed_keys[arrays.find_run_starts(packed_keys)], 1 << 32
        )
        return (
            np.repeat(rows, counts[words]),
            columns[arrays.concat_ranges(bounds[words], counts[words])],
        )

    def signs(self, lexicons: Sequence[np.ndarray]) -> np.ndarray:
        """Return boolean indicators per text: one per lexicon, then one per frequency rule."""
        vocabulary = np.unique(np.concatenate([np.empty(0, np.int64), *lexicons]))
        found, columns = arrays.find(vocabulary, self.hashes)
        in_lexicon = np.zeros((self._distinct, len(lexicons)), bool)
        for index, lexicon in enumerate(lexicons):
            in_lexicon[
                self._owners[found[np.isin(vocabulary, lexicon)[columns]]], index
            ] = True
        hits = np.flatnonzero(in_lexicon.any(axis=1)[self._words])
        lexicon_flags = np.zeros((len(self._lengths), len(lexicons)), bool)
        np.logical_or.at(lexicon_flags, self._rows[hits], in_lexicon[self._words[hits]])
        n_hits = np.bincount(self._rows[hits], minlength=len(lexicon_flags))
        frequency_flags = (
            rule(n_hits, self._lengths) for rule in FREQUENCY_RULES.values()
        )
        return np.column_stack([lexicon_flags, *frequency_flags])


@dataclass(frozen=True)
class LabelingFunctions:
    """Lexicons of hashed terms, frequency rules and patterns. Each votes toxic or abstains."""

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in the column order of the vote matrix."""
        return [*self.lexicons, *FREQUENCY_RULES, *self.patterns]

    def vote(self, column: pa.Array) -> np.ndarray:
        """Return a boolean matrix of toxic votes, indexed by text and labeling function."""
        data, bounds = arrays.flatten(column)
        normalised = arrays.TextBuffer(
            arrays.translate(data, arrays.NORMALISE_PUNCTUATION_TABLE), bounds
        )
        strings = arrays.to_binary_array(normalised).view(pa.string())
        pattern_flags = [
            pc.match_substring_regex(strings, rf"\b({pattern})\b").to_numpy(
                zero_copy_only=False
            )
            for pattern in self.patterns.values()
        ]
        return np.column_stack(
            [BatchTerms(column).signs([*self.lexicons.values()]), *pattern_flags]
        )


def build_labeling_functions(
    lexicons: Mapping[str, str] = LEXICONS, patterns: Mapping[str, str] = PATTERNS
) -> LabelingFunctions:
    """Build labeling functions from space-separated word lists and RE2 patterns."""

    def hash_lexicon(words: str) -> np.ndarray:
        tokens = arrays.split_words(
            arrays.flatten(pa.array([words])), arrays.NORMALISE_PUNCTUATION_TABLE
        )
        return np.unique(arrays.hash_words(tokens).view(np.int64))

    return LabelingFunctions(
        {name: hash_lexicon(words) for name, words in lexicons.items()}, patterns
    )


def with_evidence(texts: DataFrame) -> tuple[DataFrame, float]:
    """Add ``evidence``: the log likelihood ratio that a word in the text indicates toxicity.

    ``target`` is the probability that a text is toxic. Neutral words are assumed to occur in
    proportion to text length, and toxic words uniformly across toxic texts, apart from a
    ``NOISE_RATE`` fraction of their occurrences. Also returns the significance threshold: the
    highest evidence that any neutral term is expected to reach by chance.
    """
    length = F.octet_length("text") + MIN_TEXT_BYTES
    total_bytes, n_toxic = texts.agg(F.sum(length), F.round(F.sum("target"), 6)).first()
    lift = F.col("target") / (n_toxic or 1) / (length / (total_bytes or 1))
    evidence = F.log(NOISE_RATE + (1 - NOISE_RATE) * lift)
    return texts.withColumn("evidence", evidence), math.log1p(
        (total_bytes or 0) / BYTES_PER_TERM
    )


def find_significant_terms(texts: DataFrame, threshold: float) -> DataFrame:
    """Return every ``term`` whose total ``evidence`` exceeds ``threshold``."""

    def sum_evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, SLICE_BYTES):
            terms = BatchTerms(batch["text"])
            sorted_hashes = np.sort(terms.hashes)
            vocabulary = sorted_hashes[arrays.find_run_starts(sorted_hashes)]
            rows, columns = terms.occurrences(vocabulary)
            evidence = np.bincount(columns, batch["evidence"].to_numpy()[rows]).astype(
                float
            )
            yield pa.record_batch({"term": vocabulary, "evidence": evidence})

    partial_sums = texts.select("text", "evidence").mapInArrow(
        sum_evidence, "term long, evidence double"
    )
    totals = partial_sums.groupBy("term").agg(
        F.round(F.sum("evidence"), 6).alias("evidence")
    )
    return totals.where(F.col("evidence") > threshold)


def greedy_set_cover(
    rows: np.ndarray, columns: np.ndarray, evidence: np.ndarray, threshold: float
) -> list[int]:
    """Greedily select terms while the best evidence from uncovered texts exceeds ``threshold``.

    Text ``rows[i]`` contains term ``columns[i]``.
    """
    selected = []
    while (
        len(rows)
        and (totals := np.bincount(columns, evidence[rows]).round(6)).max() > threshold
    ):
        selected.append(int(totals.argmax()))
        uncovered = ~np.isin(rows, rows[columns == selected[-1]])
        rows = rows[uncovered]
        columns = columns[uncovered]
    return selected
