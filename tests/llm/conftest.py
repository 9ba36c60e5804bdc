"""Corpus fixtures used to test every operator."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_URLS,
    make_edge_case_documents,
    make_invalid_id_documents,
    write_corpus,
)


@pytest.fixture(scope="session")
def corpora(medium_snapshot, tmp_path_factory) -> dict[str, str]:
    pages = [
        (page_id, url, [None, "", "<p>x"][page_id % 3])
        for page_id, url in enumerate(EDGE_CASE_URLS)
    ]
    tables = {
        "odd": (make_edge_case_documents(), pages),
        "unruly": (
            make_invalid_id_documents(),
            [*pages, *pages[5:9], (None, EDGE_CASE_URLS[8], None)],
        ),
        "empty": ([], []),
    }
    corpus_paths = {
        name: write_corpus(tmp_path_factory.mktemp(name), *rows)
        for name, rows in tables.items()
    }
    return {"sample": medium_snapshot, **corpus_paths}
