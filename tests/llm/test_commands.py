"""Tests for the corpus operator and pipeline CLIs."""

import pytest

import corpus_pipeline
from ordermart.llm import cli
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import read_corpus_rows


def test_writes_output_and_refuses_to_overwrite(spark, corpora, tmp_path):
    corpus = corpora["odd"]
    output = str(tmp_path / "copies")
    cli.main(["exact_copies", corpus, output])
    with pytest.raises(SystemExit, match="exists already"):
        corpus_pipeline.main([corpus, output])
    docs = [
        (doc_id, text or "")
        for doc_id, text in read_corpus_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        spark.read.parquet(output).collect(), brute_force.exact_copies(docs)
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.QUERIES) <= set(capsys.readouterr().out.split())
