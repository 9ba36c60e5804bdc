"""Tests for each pipeline stage, using the previous stage's output as its input."""

from collections import Counter

import pytest

import corpus_pipeline
from ordermart.llm.frames import read_corpus, store
from tests.compare import assert_same_rows
from tests.llm import brute_force

CORPORA = ("odd", "unruly", "empty")


@pytest.fixture(scope="module")
def runs(spark, corpora, start):
    def run_stages(corpus: str) -> list[list]:
        stage_dfs = [read_corpus(spark, corpus)]
        for _, stage in corpus_pipeline.STAGES:
            stage_dfs.append(store(stage(spark, stage_dfs[-1], corpus)))
        assert all(
            df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
            for df in stage_dfs[1:-1]
        )
        return [df.collect() for df in stage_dfs]

    full_run = start(lambda: corpus_pipeline.run(spark, corpora["odd"]).collect())
    return {
        "whole": full_run,
        **{name: start(run_stages, corpora[name]) for name in CORPORA},
    }


def to_documents(rows: list) -> brute_force.Documents:
    return [(row.doc_id, row.text or "") for row in rows]


def ids(rows) -> list[int]:
    return sorted(row[0] for row in rows)


@pytest.mark.parametrize("corpus", CORPORA)
def test_each_stage_produces_expected_output(runs, corpus):
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = runs[corpus].result()
    verdicts = brute_force.quality_verdicts(
        brute_force.deduplicate_by_id(to_documents(raw))
    )
    assert ids(filtered) == ids(row for row in verdicts if not row[-1])
    assert ids(exact_deduped) == ids(
        row for row in brute_force.exact_copies(to_documents(filtered)) if row[3]
    )
    assert ids(near_deduped) == ids(
        row for row in brute_force.near_copies(to_documents(exact_deduped), 5) if row[3]
    )
    assert set(mixed) <= set(near_deduped) <= set(exact_deduped) <= set(filtered)
    assert max(Counter(mixed).values(), default=0) <= 3
    assert_same_rows(encoded, brute_force.sentence_pieces(to_documents(mixed)))


def test_end_to_end_run_matches_stage_by_stage_run(runs):
    *stage_outputs, mixed, encoded = runs["odd"].result()
    assert len(set(map(len, stage_outputs))) == len(stage_outputs) and len(
        set(mixed)
    ) < len(mixed)
    assert_same_rows(runs["whole"].result(), encoded)
