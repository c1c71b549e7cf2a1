"""Tests for running corpus jobs from the command line."""

import pytest

from photomill.llm.__main__ import main
from photomill.sources.tables import table_path


def test_job_writes_one_row_per_document(spark, given, given_texts, tmp_path):
    main(["license_report", "--tables", given, "--output", str(tmp_path)])
    report = spark.read.parquet(table_path(str(tmp_path), "license_report"))
    assert sorted(row.doc_id for row in report.collect()) == sorted(given_texts)


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["translate", "--tables", "a", "--output", "b"])
    assert "quality_votes" in capsys.readouterr().err
