"""Queries that run each corpus operator with production settings on a full corpus table.

Each query returns audit output (counts, filter decisions and checksums) for comparing runs.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.exact_dedup import find_exact_duplicates
from ordermart.llm.frames import read_corpus, tokenizer_path
from ordermart.llm.licenses import scan_licenses
from ordermart.llm.minhash import MinHash
from ordermart.llm.mixing import assign_round_robin_weights, mix_sources
from ordermart.llm.near_dedup import near_duplicates
from ordermart.llm.personal_data import PII_TYPES, find_personal_data
from ordermart.llm.pieces import encode_pieces
from ordermart.llm.quality_rules import (
    METRIC_COLUMNS,
    SYMBOL_PATTERN,
    WORD_PATTERN,
    QualityRules,
    judge_quality,
)
from ordermart.llm.repeats import remove_duplicate_substrings
from ordermart.llm.token_files import read_token_files, write_token_files
from ordermart.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from ordermart.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# DuckDB reference SQL that defines the expected results of the queries with the same names.
EXACT_COPIES_SQL = Path(__file__).with_name("sql") / "exact_copies.sql"
NEAR_COPIES_SQL = Path(__file__).with_name("sql") / "near_copies.sql"
QUALITY_VERDICTS_SQL = Path(__file__).with_name("sql") / "quality_verdicts.sql"


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its path template's low-quality rate."""
    return filter_urls(
        read_corpus(spark, corpus, "pages"), URL_RULES, _is_low_quality(F.col("html"))
    )


def sentence_pieces(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = tokenizer_path(PIECE_MODEL, tokenizers)
    return encode_pieces(read_corpus(spark, corpus), model_path, verify=True)


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix of up to three epochs."""
    docs = read_corpus(spark, corpus)
    mixed_df = mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, corpus: str) -> DataFrame:
    """Return per-document statistics for substring deduplication with a 100-byte window."""
    return remove_duplicate_substrings(read_corpus(spark, corpus), window=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's license labels from literal matches (`base`) and from all templates."""
    matches_df = scan_licenses(read_corpus(spark, corpus))
    matches_df = matches_df.withColumn(
        "base", F.filter("matches", lambda match: match["literal"])
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _listed("base.label").alias("base_labels"),
        _listed("matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def token_export(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "export")
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizers)
    write_token_files(read_corpus(spark, corpus), output_dir, tokenizer_file, END_ID)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a similarity threshold of 0.8."""
    return near_duplicates(read_corpus(spark, corpus), MinHash(shingle_words=4))


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return quality metrics and filter results; `base_failed` flags short or repetitive documents."""
    failure_conditions = QualityRules().broken()
    return judge_quality(read_corpus(spark, corpus)).select(
        "doc_id",
        *METRIC_COLUMNS,
        (failure_conditions["too_short"] | failure_conditions["repeated_words"]).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def personal_data_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the non-obfuscated ones."""

    def format_spans(column_name: str) -> Column:
        fields = ("kind", "start", "end")
        return F.array_join(
            F.transform(
                column_name, lambda s: F.concat_ws(":", *(s[f] for f in fields))
            ),
            ",",
        )

    def count_spans(pii_type: str) -> Column:
        return _array_size(
            F.filter("base", lambda span: span["kind"] == pii_type)
        ).alias(f"n_{pii_type}")

    pii_df = find_personal_data(read_corpus(spark, corpus))
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_copies(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace."""
    groups_df = copies_but_for_spacing(read_corpus(spark, corpus))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def copies_but_for_spacing(docs: DataFrame) -> DataFrame:
    """Run `find_exact_duplicates` ignoring ASCII whitespace, keeping the longest text per group."""
    stripped_text = F.regexp_replace("text", r"[\x20\x09-\x0D]", "")
    return find_exact_duplicates(docs, normalised=stripped_text, merit=F.length("text"))


def _is_low_quality(html: Column) -> Column:
    """Return whether a page's visible text fails the symbol ratio rule, or null if it is too short."""
    visible_text = F.regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>", " "
    )
    n_words, n_symbols = (
        F.regexp_count(visible_text, F.lit(p)).cast("long")
        for p in (WORD_PATTERN, SYMBOL_PATTERN)
    )
    rules = QualityRules()
    return F.when(
        n_words >= rules.min_words, 100 * n_symbols > rules.max_symbol_percent * n_words
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _listed(labels: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
