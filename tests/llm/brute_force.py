"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return WORD_PATTERN.findall(text or "")


def lowercase_words(text):
    return words((text or "").translate(ASCII_LOWER))


def text_signals(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def duplicate_byte_masks(rows, window=50):
    """Map each (id, text) to a mask of the bytes in windows that also occur under a smaller id."""
    first_doc_ids, masks = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        data = (text or "").encode()
        masks[doc_id, text] = mask = bytearray(len(data))
        for start in range(len(data) - window + 1 if doc_id is not None else 0):
            if first_doc_ids.setdefault(data[start : start + window], doc_id) < doc_id:
                mask[start : start + window] = b"\1" * window
    return masks


def shingles(text, width=5):
    tokens = lowercase_words(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def near_duplicate_components(texts, threshold_pct=75, width=5):
    """Map each id to the smallest id in its component, comparing all pairs that share a shingle."""
    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingles_by_id.items():
        overlaps = Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        )
        for other_id, overlap in overlaps.items():
            if 100 * overlap >= threshold_pct * (
                len(doc_shingles) + len(shingles_by_id[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return components(texts, edges)


def components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def fit_kneser_ney(texts, order, min_count):
    """Fit textbook recursive Kneser-Ney; return ``probability(context, word)`` and the vocabulary."""
    raw_counts = Counter()
    for text in texts:
        tokens = ("<S>", *lowercase_words(text), "</S>")
        for n in range(1, order + 1):
            raw_counts.update(tokens[i : i + n] for i in range(len(tokens) - n + 1))
    del raw_counts["<S>",]
    continuations = Counter(ngram[1:] for ngram in raw_counts)
    counts = {
        g: raw_counts[g] if len(g) == order or g[0] == "<S>" else continuations[g]
        for g in raw_counts
    }
    count_of_counts = Counter((len(ngram), count) for ngram, count in counts.items())

    def discount(n, count):
        ratio = count_of_counts[n, 1] / (
            count_of_counts[n, 1] + 2 * count_of_counts[n, 2]
        )
        k = min(count, 3)
        return k - (k + 1) * ratio * count_of_counts[n, k + 1] / count_of_counts[n, k]

    totals = Counter()
    discounted_totals = Counter()
    discounted_counts = Counter()
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        if len(ngram) == 1 or raw_counts[ngram] >= min_count:
            discounted_counts[ngram] = count - discount(len(ngram), count)
            discounted_totals[ngram[:-1]] += discounted_counts[ngram]
    vocabulary = [ngram[0] for ngram in raw_counts if len(ngram) == 1] + ["<UNKNOWN>"]

    def probability(context, word):
        backoff_prob = (
            probability(context[1:], word) if context else 1 / len(vocabulary)
        )
        total = totals[context]
        mass = (
            discounted_counts[*context, word]
            + (total - discounted_totals[context]) * backoff_prob
        )
        return mass / total if total else backoff_prob

    return probability, vocabulary


def vote_posteriors(vote_matrix, soft_labels, share, known=(), steps=50):
    """Run row-by-row EM for independent voters. ``known`` rows keep their initial soft labels."""
    pseudocounts = [{-1: 0.4, 0: 1.0, 1: 0.05}, {-1: 0.05, 0: 1.0, 1: 0.4}]
    for _ in range(steps):
        class_counts = [10 * (1 - share), 10 * share]
        vote_counts = defaultdict(Counter)
        for votes, soft_label in zip(vote_matrix, soft_labels):
            for label, weight in enumerate((1 - soft_label, soft_label)):
                class_counts[label] += weight
                for voter, vote in enumerate(votes):
                    vote_counts[label, voter][vote] += weight
        for (label, _), counts in vote_counts.items():
            counts.update(pseudocounts[label])
        posteriors = []
        for votes in vote_matrix:
            class_scores = class_counts.copy()
            for (label, voter), counts in vote_counts.items():
                class_scores[label] *= counts[votes[voter]] / counts.total()
            posteriors.append(class_scores[1] / sum(class_scores))
        soft_labels = [
            soft_labels[i] if i in known else p for i, p in enumerate(posteriors)
        ]
    return posteriors
