"""Small corpora, all made up for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from photomill.sources.tables import from_records, table_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = """
    block bucket content digest docs document end epoch family kept key keys label labels level
    marks n_words name node quality readings row score shard size slot spans start target text_hash
    token_ids verdicts weight words
""".split()


def generate_text(seed, n_words, vocab_size=3000):
    """Generate a text of ``n_words`` words, mixing synthetic words with stop words."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pé ra sö ti vu".split()

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to"])
        word_id = rng.randrange(vocab_size)
        return "".join(syllables[word_id // 15**pos % 15] for pos in range(3))

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text, seed, n_replacements):
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_replacements):
        words[pos] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def generate_near_duplicates(count, length=120, swaps=4):
    """Generate variants of one text, each with ``swaps`` words replaced by fixed alternatives."""

    def generate_variant(seed):
        swapped = random.Random(seed).sample(range(length), swaps)
        return " ".join(
            f"{'other' if pos in swapped else 'word'}{pos}" for pos in range(length)
        )

    return [generate_variant(seed) for seed in range(count)]


def edge_case_rows():
    """Return (id, text, lang, source) rows with nulls, duplicates, ties, and empty and long texts."""
    shared = generate_text("shared", 60)
    return [
        (1, generate_text(1, 80) + " " + shared, "en", "web"),
        (1, generate_text(1, 80) + " " + shared, "en", "web"),
        (2, None, "en", "web"),
        (3, "", None, None),
        (4, " \t\r\n", "de", "blank"),
        (5, shared + " " + generate_text(5, 90), None, None),
        (6, generate_text(1, 80) + " " + shared, "en", "books"),
        (6, generate_text(6, 70), "en", "books"),
        (None, shared + " " + generate_text(5, 90), "en", "web"),
        (None, None, None, None),
        (-7, "ΣΑΣ İ 𝒳 😀 é \x00 Under the MIT License", "el", "é"),
        (2**62, generate_text(8, 40_000), "en", "books"),
        (9, "a" * 70_000, "en", "web"),
        (10, "one", "en", ""),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) or (id, text, lang, source) tuples."""
    return from_records(spark, list(map(_with_n_chars, rows)), SCHEMA)


def with_conflicting_columns(docs):
    return docs.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def write_documents(folder, rows):
    """Write a documents table and an empty labels table to ``folder`` and return its path."""
    columns = [column.split() for column in SCHEMA.split(", ")]
    schema = pa.schema(
        {name: "int64" if dtype == "long" else dtype for name, dtype in columns}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, _with_n_chars(row))) for row in rows], schema
    )
    labels = pa.schema(
        {"doc_id": "int64", "quality": "int32", "toxic": "int32"}
    ).empty_table()
    pq.write_table(table, table_path(folder, "documents"))
    pq.write_table(labels, table_path(folder, "labels"))
    return str(folder)


def _with_n_chars(row):
    doc_id, text, lang, source = (*row, "en", "web")[:4]
    return doc_id, text, lang, source, None if text is None else len(text)
