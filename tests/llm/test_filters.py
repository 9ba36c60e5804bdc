"""Tests for filters beyond fixed rules: URL templates, host quality, licenses and obfuscated PII.

All hosts, addresses and numbers here are synthetic.
"""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart.llm.license_templates import Template
from ordermart.llm.licenses import scan_licenses
from ordermart.llm.personal_data import find_personal_data, find_spans
from ordermart.llm.quality_rules import judge_quality, compute_text_metrics
from ordermart.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm import brute_force
from tests.llm.corpora import make_documents_df, generate_text
from tests.rows import make_df, values

OBFUSCATED_PII = {
    "ann [at] example (dot) org": "email",
    "ann dot lee AT mail dot example DOT com": "email",
    "аnn＠exa\u200bmple．org": "email",
    "one nine two dot zero dot two dot seven": "ip",
    "192[.]0[.]2[.]7": "ip",
    "４１１１ one one one one 1111\xa0𝟏𝟏𝟏𝟏": "card",
    "plus one five five five zero one zero nine nine nine nine": "phone",
    "&#97;nn&#x40;exam&shy;ple&period;or&#103;": "email",
    "ann%40example.org": "email",
    "ana arroba ejemplo punto es": "email",
    "anne [arobase] exemple (point) test": "email",
    "Eins neun zwei Punkt null Punkt zwei Punkt sieben": "ip",
    "quatre un un un 1111 1111 un-un-un-un": "card",
    "más uno cinco cinco cinco cero uno cero nueve nueve nueve nueve": "phone",
    "plus eins fünf fünf fünf&nbsp;010 9999": "phone",
}
NON_PII_TEXTS = (
    "look at example.com",
    "look at the dot product",
    "we met at two, or at one plus three",
    "someone phoned at 10.30",
    "un point de vue, plus un ou deux",
    "uno dos tres: una arroba de vino, punto final",
    "we stopped at that point in time &#0; &#9999999; at 100%40",
)


def test_url_templates_merge_similar_paths_and_block_all_junk_paths(spark):
    def make_pages(
        path: str, count: int, is_junk: bool | None, host: str = "a.test"
    ) -> list[tuple]:
        return [
            (f"https://{host}" + path.format(n=n, name="x" * (n + 1)), is_junk)
            for n in range(count)
        ]

    pages = [
        *make_pages("/en/story/{n}.html", 40, False),
        *make_pages("/en/tag/{name}", 20, True),
        *make_pages("/fr/story/{n}.html", 6, False),
        *make_pages("/fr/tag/y{name}", 2, True),
        *make_pages("/fr/tag/unlabelled", 1, None),
        *make_pages("/fr/tag/ruled", 1, None),
        *make_pages("/shop/{n}/0123456789abcdef{n}", 30, True),
        *make_pages("/unseen/tag/{n}", 10, None),
        *make_pages("/en/tag/{name}", 20, False, host="b.test"),
        *make_pages("/once", 1, True, host="c.test"),
    ]
    pages_df = make_df(spark, "url string, junk boolean", pages).withColumn(
        "page_id", F.lit(0)
    )
    verdicts_df = filter_urls(
        pages_df, [UrlRule(ALLOW, "test", "/fr/tag/r")], F.col("junk")
    )
    assert values(verdicts_df.groupBy("host", "template", "verdict").count()) == [
        ("a.test", "/*/story/{n}.html", ALLOW, 46),
        ("a.test", "/*/tag/{var}", ALLOW, 1),
        ("a.test", "/*/tag/{var}", BLOCK, 23),
        ("a.test", "/shop/{n}/{id}", BLOCK, 30),
        ("a.test", "/unseen/tag/{n}", ALLOW, 10),
        ("b.test", "/en/tag/{var}", ALLOW, 20),
        ("c.test", "/{var}", ALLOW, 1),
    ]


def run_host_filter(spark, counts_by_host: dict[str | None, tuple[int, int]]) -> dict:
    """Return (smoothed failure rate, kept count) per host, given its (good, bad) document counts."""
    good_text = generate_text(random.Random(0), 80)
    rows = [
        (0, text, host)
        for host, (n_good, n_bad) in counts_by_host.items()
        for text in [good_text] * n_good + ["junk"] * n_bad
    ]
    verdicts_df = judge_quality(
        make_df(spark, "doc_id long, text string, site string", rows), host="site"
    )
    host_stats_df = verdicts_df.groupBy("host").agg(
        F.max("host_failure_rate"), F.count_if("kept")
    )
    return {host: (rate, n_kept) for host, rate, n_kept in host_stats_df.collect()}


def test_low_quality_host_is_blocked_unless_it_has_few_documents(spark):
    typical_hosts = {f"host{i}": (45, 3 + i % 5) for i in range(30)}
    stats = run_host_filter(
        spark, {**typical_hosts, "farm": (20, 40), "small": (1, 2), None: (5, 90)}
    )
    assert [stats[host][1] for host in ("host0", "farm", "small", None)] == [
        45,
        0,
        1,
        5,
    ]
    assert stats["host0"][0] < stats["small"][0] < 0.5 < stats["farm"][0] < 2 / 3
    assert stats[None][0] is None


def test_no_host_is_blocked_when_all_failure_rates_are_similar(spark):
    stats = run_host_filter(spark, {"a": (9, 30), "b": (9, 31)})
    assert [n_kept for _, n_kept in stats.values()] == [9, 9]


def test_failed_rules_are_reported_and_metrics_use_no_python_udfs(spark, capsys):
    good_text = generate_text(random.Random(0), 200)
    texts = [
        good_text,
        "few words",
        good_text * 2,
        good_text.replace(" ", " | "),
        good_text + "\nok" * 60,
    ]
    texts.append(" ".join(f"{i:020d}" for i in range(60)))
    rule_names = [
        "too_short",
        "repeated_words",
        "symbols",
        "repeated_lines",
        "word_length",
    ]
    verdicts_df = judge_quality(make_documents_df(spark, texts), host="doc_id")
    assert values(verdicts_df, "doc_id", "broken_rules") == list(
        enumerate([[], *([name] for name in rule_names)])
    )
    compute_text_metrics(
        make_documents_df(spark, texts).repartition(2), host="doc_id"
    ).explain()
    assert not any(
        node in capsys.readouterr().out for node in ("Python", "Arrow", "Pandas")
    )


def test_adjacent_alignment_diagonals_merge_into_one_verified_span(spark):
    words = [f"w{i}" for i in range(24)]
    cases = {
        "as it is": ["x", "y", *words],
        "a word added and one left out": [*words[:6], "x", *words[6:15], *words[16:]],
        "twice": [*words, *words],
        "without the required word": [*words[:3], "x", *words[4:]],
        "halves far apart": [*words[:12], *["x"] * 50, *words[12:]],
        "all the votes, out of order": [
            word
            for start in (3, 0, 9, 6, 15, 12, 21, 18)
            for word in words[start : start + 3]
        ],
    }
    template = Template("made-up", " ".join(words), required="w3")
    matches_df = scan_licenses(
        make_documents_df(spark, map(" ".join, cases.values())), [template]
    )
    actual = [
        [(m.start, m.end, round(24 * m.score)) for m in row[2]]
        for row in values(matches_df)
    ]
    assert actual == [
        [(2, 26, 24)],
        [(0, 24, 22)],
        [(0, 24, 24), (24, 48, 24)],
        [],
        [],
        [],
    ]


def test_distinguishes_similar_licenses(spark):
    texts = [
        "CC BY-NC-SA 4.0",
        "under the GNU Lesser General Public License",
        "under the Zlib License",
    ]
    labels_df = scan_licenses(make_documents_df(spark, texts)).select(
        "doc_id", F.sort_array("matches.label")
    )
    assert values(labels_df.toDF("doc_id", "labels")) == [
        (0, ["cc-by", "cc-by-nc-sa"]),
        (1, ["gpl", "lgpl"]),
        (2, []),
    ]


def test_detects_licenses_from_urls_and_reworded_notices(spark):
    grant = "This library is free software; you can redistribute it and/or modify it under the "
    expected = {
        "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
        "https://creativecommons.org/licenses/by-nc-nd/3.0/de/": ["cc-by-nc-nd"],
        "https://creativecommons.org/publicdomain/zero/1.0/": ["cc0"],
        "https://creativecommons.org/about/": [],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "This code is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "mpl"
        ],
        f"{grant} terms of version 3 of the GNU Affero General Public License": [
            "agpl",
            "gpl",
        ],
    }
    labels = F.sort_array(F.array_distinct("matches.label")).alias("labels")
    labels_df = scan_licenses(make_documents_df(spark, expected)).select(
        "doc_id", labels
    )
    assert values(labels_df) == list(enumerate(expected.values()))


def test_obfuscated_pii_spans_map_to_original_offsets(spark):
    before = "\U0001f600 two\u200b items (at) home: "
    after = "; then one more"
    texts = [before + pii + after for pii in OBFUSCATED_PII]
    actual = values(
        find_personal_data(
            make_documents_df(spark, [*texts, *OBFUSCATED_PII, *NON_PII_TEXTS]),
            redact=True,
        )
    )
    expected = [
        (
            [(pii_type, len(prefix), len(prefix + pii), True)],
            f"{prefix}[{pii_type}]{suffix}",
        )
        for prefix, suffix in ((before, after), ("", ""))
        for pii, pii_type in OBFUSCATED_PII.items()
    ]
    assert [row[1:] for row in actual] == expected + [
        ([], text) for text in NON_PII_TEXTS
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._-+ (1é", "25", "300", "4111 1111", "1" * 8, " dot ", "one", "b.c"]
        )
    )
)
def test_plain_pii_spans_match_brute_force_in_any_context(parts):
    plain_spans = [
        span[:3] for span in find_spans("".join(parts)) if not span.disguised
    ]
    assert plain_spans == brute_force.find_plain_identifiers("".join(parts))


def test_common_word_after_number_is_not_parsed_as_digit():
    assert find_spans("+1 555 010 9999 un jour") == [("phone", 0, 15, False)]


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1 ", "+1-", "a dot ", " at a", "@a", "(", "one ", "un ", "&#97;"],
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert find_spans(unit * 100_000 + "@") == []
