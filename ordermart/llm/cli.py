"""Run a corpus operator on a full table from a corpus directory and write the result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import queries
from ordermart.session import build_session
from ordermart.sources import files
from ordermart.sources.scratch import scratch_scope

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        queries.url_verdicts,
        queries.quality_verdicts,
        queries.license_notices,
        queries.personal_data_spans,
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
        queries.source_mix,
        queries.sentence_pieces,
        queries.token_export,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for `python -m ordermart.llm QUERY CORPUS OUTPUT`."""
    parser = argparse.ArgumentParser(
        prog="python -m ordermart.llm", description=__doc__
    )
    subcommands = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        doc = inspect.getdoc(query)
        add_path_arguments(subcommands.add_parser(name, help=doc, description=doc))
    args = parser.parse_args(argv)
    write_query_result(QUERIES[args.query], args.corpus, args.output)


def add_path_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the corpus and output directory arguments used by `write_query_result`."""
    parser.add_argument(
        "corpus", help="the folder with documents.parquet or pages.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")


def write_query_result(query: Query, corpus_dir: str, output_dir: str) -> None:
    """Write the query result as Parquet. Exit before running the query if `output_dir` exists."""
    spark = build_session()
    if files.exists(spark, output_dir):
        raise SystemExit(f"{output_dir} exists already")
    with scratch_scope(spark):
        query(spark, corpus_dir).write.parquet(output_dir)
