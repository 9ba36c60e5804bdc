"""Small test corpora. All texts, addresses and numbers are synthetic, and many are edge cases."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.rows import make_df

DOCUMENT_COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "kept keep_id count size target weight copies origin host path verdict rule template label "
    "digest rank start ids spans words anchor block key row _salt _range"
).split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wö xa yi zu ch st".split()
EDGE_CASE_TEXTS = (
    None,
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE ",
    "o n e",
    "two words",
    "Two\nWords",
    "É é İ \u212a \x00 \x85 \xa0 \u2028 \u3000 ﬁ \U0001f600\U0001f600 日本語のテキスト",
    "  leading   and trailing                                     spaces \r\n",
    "it's <|endoftext|> <|ENDOFTEXT|>, J\u030c. wait... 3.14! l'été",
    "a" * 101,
    "a" * 700,
    "ab" * 300,
    "same line\nsame line\n \n \nsame line\r\nother",
    "CC BY cc-by CC\nBY-NC, all rights reserved; GNU General Public License. écc by, cc",
    "by the rights reserved",
    "a@b.c_d@e.f @x.y 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0004 +1 (555) 010-9999. +12",
    "\U0001f600 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111 1111 1111 1111 1111 1",
)
EDGE_CASE_URLS = (
    None,
    "",
    "example.org/es/",
    "://",
    "file:///es/1",
    "HTTP://WWW.Example.ORG/es/page?x=/#y",
    "http://example.org",
    "http://example.org?/es/",
    "http://example.org/en/12",
    "http://example.org/en/21",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://É.example.com/de/\nx#://org/",
    "http://com/fr/",
    "http://telecom/de/",
    "http://example.net/" + "deep/" * 5000,
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random synthetic words, about a dozen per line."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [10, 1, 1])[0] for word in words
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"q{rng.randrange(10**9):x}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def make_edge_case_documents() -> list[tuple]:
    """Build edge cases, a very long text and all duplicate types, with a third from one source."""
    rng = random.Random(0)
    base_texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(60)]
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 45_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *base_texts,
        *base_texts[:5] * 3,
        *(text.replace(" ", "  ") for text in base_texts[3:8]),
        *(
            replace_random_words(rng, long_text[:1500], rng.randint(1, 9))
            for _ in range(30)
        ),
        *(
            f"{generate_text(rng, 30)}{passage}{generate_text(rng, 30)}"
            for _ in range(80)
        ),
        long_text + long_text[65_000:66_000],
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    sources = ["hot", "hot", "hot", None, "", "b", "～", "\U0001f600", "B"]
    return [(doc_id, text, rng.choice(sources)) for doc_id, text in zip(ids, texts)]


def make_invalid_id_documents() -> list[tuple]:
    """Build documents with null IDs, duplicate rows, and conflicting texts for the same ID."""
    rows = make_edge_case_documents()[10:50]
    conflicting_rows = [
        (doc_id, f"{text} again", source) for doc_id, text, source in rows[20:25]
    ]
    return [
        *rows,
        *rows[15:22],
        *conflicting_rows,
        (None, rows[30][1], "hot"),
        (None, None, None),
    ]


def write_corpus(output_dir: Path, documents: list[tuple], pages: list[tuple]) -> str:
    """Write a Parquet corpus with extra columns to test name collisions, and return its path."""
    for name, types, rows in (
        ("documents", DOCUMENT_COLUMNS, documents),
        ("pages", PAGE_COLUMNS, pages),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(types, row)) for row in rows], pa.schema(types)
        )
        table = table.append_column("n_chars", pa.nulls(len(rows), pa.int64()))
        for column in ("lang", *CONFLICTING_COLUMNS):
            table = table.append_column(
                column, pa.array(["x"] * len(rows), pa.string())
            )
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table[part::3] if rows else table,
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def read_corpus_rows(corpus: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table without Spark."""
    return list(
        zip(
            *pq.read_table(f"{corpus}/{table}.parquet", columns=[*columns])
            .to_pydict()
            .values()
        )
    )
