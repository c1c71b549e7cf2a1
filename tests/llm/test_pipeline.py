"""Test each pipeline stage's output against the input to that stage."""

import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from photomill.llm.corpus import DOCUMENT_COLUMNS, read_documents, settle
from photomill.llm.queries import TOKENIZER_FILE
from photomill.session import get_shared_folder
from tests.llm import brute_force as brute
from tests.llm.samples import edge_case_rows, write_documents


def test_each_stage_transforms_its_input(spark, given, given_texts):
    docs, results = read_documents(spark, given), []
    for _, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, given))
        results.append(docs.collect())
    assert all(rows[0].__fields__ == list(DOCUMENT_COLUMNS) for rows in results[:-1])
    filtered, deduped, trimmed = (
        {row.doc_id: row.text for row in rows} for rows in results[:3]
    )
    mixed, encoded = results[3:]

    assert filtered.items() < given_texts.items() and len(filtered) > 0.8 * len(
        given_texts
    )
    assert deduped == {
        key: filtered[key] for key in brute.near_duplicate_components(filtered).values()
    }
    for (key, text), mask in brute.duplicate_byte_masks(list(deduped.items())).items():
        retained = (
            text.encode()[slice(*run.span())] for run in re.finditer(b"\0+", mask)
        )
        assert trimmed.get(key, "") == "".join(
            part.decode(errors="ignore") for part in retained
        )
    assert all(
        row.text == trimmed[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    id_counts = Counter(row.doc_id for row in mixed)
    assert 1 < max(id_counts.values()) <= 3 and id_counts.keys() < trimmed.keys()
    word_counts = {key: len(brute.words(text)) for key, text in trimmed.items()}
    assert sum(map(word_counts.get, id_counts.elements())) == pytest.approx(
        sum(word_counts.values()), rel=0.03
    )
    assert Counter(row.doc_id for row in encoded) == id_counts


def collect_stage_rows(stage_name, docs):
    result = dict(corpus_pipeline.STAGES)[stage_name](docs.sparkSession, docs, "")
    assert result.columns == list(DOCUMENT_COLUMNS)
    return Counter(row[:4] for row in result.collect())


def test_quality_rules_keep_edge_case_rows_with_enough_words(odd_docs):
    expected = Counter(
        row for row in edge_case_rows() if len(brute.words(row[1])) >= 20
    )
    assert collect_stage_rows("quality_rules", odd_docs) == expected


def test_deduplication_drops_only_the_edge_case_duplicate_with_higher_id(odd_docs):
    assert collect_stage_rows("near_duplicates", odd_docs) == Counter(
        edge_case_rows()[:6] + edge_case_rows()[7:]
    )


def test_removes_repeated_passages_from_edge_case_rows(odd_docs):
    masks = brute.duplicate_byte_masks([row[:2] for row in edge_case_rows()])
    expected = Counter()
    for key, text, lang, source in edge_case_rows():
        retained = [
            text.encode()[slice(*run.span())]
            for run in re.finditer(b"\0+", masks[key, text])
        ]
        if retained or not text:
            expected[
                key,
                "".join(part.decode(errors="ignore") for part in retained),
                lang,
                source,
            ] += 1
    assert collect_stage_rows("repeated_passages", odd_docs) == expected


def test_source_mix_excludes_edge_case_rows_without_words(odd_docs):
    input_counts = Counter(row for row in edge_case_rows() if brute.words(row[1]))
    mixed = collect_stage_rows("source_mix", odd_docs)
    assert mixed and all(count <= 3 * input_counts[row] for row, count in mixed.items())


def test_encoding_matches_tokenizer_on_edge_case_rows(spark, odd_docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    tokenizer.no_truncation()
    token_ids = (
        tokenizer.encode(row[1] or "", add_special_tokens=False).ids
        for row in edge_case_rows()
    )
    expected = [
        (row[0], np.array(ids, "<u4").tobytes())
        for row, ids in zip(edge_case_rows(), token_ids)
    ]
    encoded = corpus_pipeline.encode(spark, odd_docs, "").select("doc_id", "token_ids")
    assert Counter(map(tuple, encoded.collect())) == Counter(expected)


def test_run_handles_empty_input_and_removes_intermediate_files(spark, tmp_path):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    result = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    (output_dir,) = set(shared_dir.iterdir()) - existing_paths
    assert result.collect() == [] and all(
        output_dir.name in file for file in result.inputFiles()
    )
