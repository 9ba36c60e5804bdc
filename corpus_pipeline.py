"""Build a deduplicated, mixed and tokenized training set from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the `documents` columns and drop any others. Before mixing, rows with a null id are
dropped and the rest are deduplicated by id (`deduplicate_by_doc_id`). Null or empty text fails the
quality rules, and empty input produces empty output. After mixing, a document has one row for each
epoch in which it is used.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.cli import add_path_arguments, write_query_result
from ordermart.llm.frames import (
    deduplicate_by_doc_id,
    read_corpus,
    store,
    materialize_step,
    tokenizer_path,
)
from ordermart.llm.mixing import assign_round_robin_weights, mix_sources
from ordermart.llm.near_dedup import near_duplicates
from ordermart.llm.pieces import encode_pieces
from ordermart.llm.quality_rules import judge_quality
from ordermart.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, copies_but_for_spacing

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all quality rules and whose source is not blocked."""
    return _apply_filter(judge_quality, _prepare_documents(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by lowest id."""
    return _apply_filter(copies_but_for_spacing, _prepare_documents(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return _apply_filter(near_duplicates, _prepare_documents(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so per-source word counts follow the weights."""
    docs = _prepare_documents(docs)
    mixed = mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    # Force a sort-merge join: this side has a row for most documents, so it must not be broadcast.
    copy_counts = store(mixed.filter("copies > 0").select("doc_id", "copies")).hint(
        "merge"
    )
    epochs = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        docs.join(copy_counts, "doc_id")
        .withColumn("epoch", epochs)
        .select(*docs.columns)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids and verify them with a round-trip decode."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), verify=True)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus `documents` table, materializing each stage's output."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for `python corpus_pipeline.py CORPUS OUTPUT`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    add_path_arguments(parser)
    args = parser.parse_args(argv)
    write_query_result(run, args.corpus, args.output)


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_doc_id(
        docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))
    )


def _apply_filter(
    operator: Callable[[DataFrame], DataFrame], docs: DataFrame
) -> DataFrame:
    """Anti-join on rejected ids. Only they stay materialized; Spark broadcasts them if small."""
    rejected_ids = materialize_step(
        lambda df: operator(df).filter("NOT kept").select("doc_id"), docs
    )
    return docs.join(rejected_ids, "doc_id", "anti")


if __name__ == "__main__":
    main()
