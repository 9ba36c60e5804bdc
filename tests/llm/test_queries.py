"""Test every query against brute force on sample data, edge-case texts and IDs, and empty input."""

from collections import Counter
from fractions import Fraction
from functools import reduce
from itertools import cycle

import pytest

from ordermart.llm import queries
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import read_corpus_rows

CORPORA = ("sample", "odd", "unruly", "empty")
# Leading columns of each query result. The type defaults to bigint.
EXPECTED_COLUMNS = {
    "near_copies": "doc_id n_shingles component_id kept:boolean",
    "url_verdicts": "page_id host:string path:string rule:string verdict:string",
    "source_mix": "doc_id size source_size target:double taken",
    "repeated_passages": "doc_id n_bytes n_removed n_spans kept_sha256:string",
    "sentence_pieces": "doc_id ids:array<int> n_pieces round_trip:boolean",
    "license_notices": (
        "doc_id n_words n_base first_word last_word base_labels:string labels:string score:double"
    ),
    "token_export": "doc_id start n_tokens ids_crc32",
    "quality_verdicts": (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed:boolean "
        "kept:boolean"
    ),
    "personal_data_spans": "doc_id n_email n_ip n_card n_phone base_sha256:string spans:string",
    "exact_copies": "doc_id keep_id group_size kept:boolean text_sha256:string",
}
EXACT_QUERIES = [
    name for name in EXPECTED_COLUMNS if name not in ("url_verdicts", "source_mix")
]
EXPECTED_SQL = {
    "exact_copies": queries.EXACT_COPIES_SQL,
    "near_copies": queries.NEAR_COPIES_SQL,
    "quality_verdicts": queries.QUALITY_VERDICTS_SQL,
}


@pytest.fixture(scope="module")
def results(spark, spread_spark, corpora, start):
    """Run each query on each corpus concurrently and return futures of (dtypes, rows)."""

    def run_query(name: str, corpus: str) -> tuple[list, list]:
        df = getattr(queries, name)(
            spread_spark if corpus == "odd" else spark, corpora[corpus]
        )
        return df.dtypes, df.collect()

    return {
        (name, corpus): start(run_query, name, corpus)
        for name in EXPECTED_COLUMNS
        for corpus in CORPORA
    }


@pytest.fixture
def rows_of(results):
    return lambda name, corpus="sample": results[name, corpus].result()[1]


def read_documents(corpus: str) -> brute_force.Documents:
    return [
        (doc_id, text or "")
        for doc_id, text in read_corpus_rows(corpus, "documents", "doc_id", "text")
    ]


@pytest.mark.parametrize("corpus", CORPORA)
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_brute_force(rows_of, corpora, name, corpus):
    expected = getattr(brute_force, name)(read_documents(corpora[corpus]))
    n_columns = len(expected[0]) if expected else 0
    assert_same_rows([row[:n_columns] for row in rows_of(name, corpus)], expected)


@pytest.mark.parametrize("name", EXPECTED_COLUMNS)
def test_query_has_expected_schema_on_every_corpus(results, name):
    expected = [
        (*column.split(":"), "bigint")[:2] for column in EXPECTED_COLUMNS[name].split()
    ]
    for corpus in CORPORA:
        assert results[name, corpus].result()[0][: len(expected)] == expected


@pytest.mark.parametrize("corpus", ["sample", "odd"])
@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, results, corpora, name, corpus):
    dtypes, rows = results[name, corpus].result()
    actual_df = spark.createDataFrame(rows, ", ".join(map(" ".join, dtypes)))
    assert_matches_sql(actual_df, corpora[corpus], EXPECTED_SQL[name].read_text())


@pytest.mark.parametrize("corpus", CORPORA)
def test_url_parsing_and_rule_verdicts_match_brute_force(rows_of, corpora, corpus):
    rows = rows_of("url_verdicts", corpus)
    expected = brute_force.match_url_rules(
        read_corpus_rows(corpora[corpus], "pages", "page_id", "url")
    )
    assert_same_rows([(*row[:4], row.rule and row.verdict) for row in rows], expected)
    assert {row.verdict for row in rows} <= {"allow", "block"}


@pytest.mark.parametrize("corpus", CORPORA)
def test_source_mix_computes_targets_and_meets_them_within_tolerance(
    rows_of, corpora, corpus
):
    doc_sizes = {
        doc_id: len(brute_force.split_words(text))
        for doc_id, text in brute_force.deduplicate_by_id(
            read_documents(corpora[corpus])
        )
    }
    source_by_id = dict(
        read_corpus_rows(corpora[corpus], "documents", "doc_id", "source")
    )
    source_sizes = Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[source_by_id[doc_id]] += size
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets = {}
    while weights:
        words_per_weight = Fraction(
            source_sizes.total() - sum(targets.values()), sum(weights.values())
        )
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in weights
            if weights[source] * words_per_weight > 3 * source_sizes[source]
        }
        targets |= capped_targets or {
            source: weight * words_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    rows = rows_of("source_mix", corpus)
    sampled_sizes = Counter()
    expected = [
        (
            doc_id,
            size,
            source_sizes[source_by_id[doc_id]],
            float(targets[source_by_id[doc_id]]),
        )
        for doc_id, size in doc_sizes.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        # Bit n is set if some subset of the source's documents totals n words.
        subset_sums = reduce(
            lambda bits, row: bits | bits << row.size * (row.source == source), rows, 1
        )
        remainder = round(target) % max(source_sizes[source], 1)
        min_error = min(
            abs(n - remainder)
            for n, bit in enumerate(reversed(f"{subset_sums:b}"))
            if bit == "1"
        )
        assert abs(sampled_sizes[source] - round(target)) <= max(
            min_error, target / 10_000
        )


def test_quality_filter_keeps_good_and_drops_junk_sample_documents(rows_of, corpora):
    is_good = dict(read_corpus_rows(corpora["sample"], "labels", "doc_id", "quality"))
    verdicts = [row for row in rows_of("quality_verdicts") if row.doc_id in is_good]
    assert not any(
        row.kept for row in verdicts if row.base_failed or not is_good[row.doc_id]
    )
    assert all(
        row.kept for row in verdicts if is_good[row.doc_id] and not row.base_failed
    )


def test_license_labels_match_notices_in_sample(rows_of, corpora):
    label_by_notice = {
        "MIT License": "mit",
        "Apache License": "apache-2.0",
        "CC BY-NC": "cc-by-nc",
    }
    text_by_id = dict(read_documents(corpora["sample"]))
    for row in rows_of("license_notices"):
        text = " ".join(text_by_id[row.doc_id].lower().split())
        labels = {
            label for notice, label in label_by_notice.items() if notice.lower() in text
        }
        assert row.labels == ",".join(
            sorted(labels | set(row.base_labels.split(",")) - {""})
        )
        assert row.score == bool(row.labels)


def test_no_obfuscated_pii_false_positives_in_sample(rows_of, corpora):
    text_by_id = dict(read_documents(corpora["sample"]))
    for row in rows_of("personal_data_spans"):
        plain_spans = brute_force.find_plain_identifiers(text_by_id[row.doc_id])
        assert row.spans == ",".join("%s:%d:%d" % span for span in plain_spans)
