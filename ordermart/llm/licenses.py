"""License detection using n-gram matching and diagonal voting.

Hashed word n-grams are joined to an index of their positions in the templates. Each hit votes for
a *diagonal*: its document position minus its template position. The votes for a license notice fall
on one diagonal, or on a few nearby ones if words were inserted or deleted. Nearby diagonals are
merged into a candidate span, which is verified by aligning it with the template. Only votes are
shuffled, never document text.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm import arrays
from ordermart.llm.frames import (
    Batches,
    map_batches,
    deduplicate_by_doc_id,
    store,
    select_text_columns,
    align_batches_by_key,
)
from ordermart.llm.license_templates import TEMPLATES, Template

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HASH_BATCH_BYTES = 1 << 19
# Each template position takes 40 bytes. Above this limit, use a shuffle join, not a broadcast.
_MAX_BROADCAST_POSITIONS = 1_000_000
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "score": pa.float64(),
        "literal": pa.bool_(),
    }
)
_MATCHES_SCHEMA = "array<struct<start: long, end: long, label: string, score: double, literal: boolean>>"


class _Match(NamedTuple):
    start: int
    end: int
    label: str
    score: float
    literal: bool


class _Pattern(NamedTuple):
    """A compiled template with its word hashes, n-gram size and maximum edit distance."""

    template: Template
    words: np.ndarray
    required: np.ndarray
    gram_words: int
    edits: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    min_score_percent: int = 75,
) -> DataFrame:
    """Scan each document's `text` for licenses and return `doc_id`, `n_words` and `matches`.

    Words are runs of ASCII alphanumeric or non-ASCII characters; only A-Z are lowercased. Each
    match has `start` and `end` word offsets, the template's `label` and `literal` flag, and a
    `score` (1 - word edit distance / template length) of at least `min_score_percent` percent.
    A word only counts as matched if it is part of a matching n-gram. Non-literal matches nested in
    a longer match are dropped, so "CC BY-NC-SA" is not also labeled as "CC BY-NC".

    Null or empty text has no words or matches. `deduplicate_by_doc_id` handles null and duplicate
    IDs.
    """
    if not templates:
        raise ValueError("there are no templates to look for")
    patterns = [
        _compile_template(template, ngram_size, min_score_percent)
        for template in templates
    ]
    lengths = sorted({pattern.gram_words for pattern in patterns})
    hash_ngrams = partial(_hash_ngrams, lengths=lengths)
    texts = deduplicate_by_doc_id(select_text_columns(docs))
    ngrams = map_batches(
        texts, hash_ngrams, "doc_id long, n_words long, grams array<long>"
    )
    ngrams = ngrams.select(
        "doc_id", "n_words", F.posexplode_outer("grams").alias("number", "gram")
    )

    is_first = F.coalesce("number", F.lit(0)) == 0
    hits = _join_template_positions(ngrams, _build_template_index(patterns))
    hits = store(hits.filter(F.isnotnull("template") | is_first))

    votes = hits.filter(F.isnotnull("template")).repartition("doc_id")
    spans = _find_candidate_spans(
        votes.withColumn("place", F.floor(F.col("number") / len(lengths)))
    )
    verify = partial(_verify_candidates, patterns=patterns)
    matches = map_batches(
        spans.sortWithinPartitions("doc_id"),
        verify,
        f"doc_id long, matches {_MATCHES_SCHEMA}",
    )
    scanned_docs = (
        hits.filter(is_first)
        .select("doc_id", "n_words")
        .join(matches, "doc_id", "left")
    )
    return scanned_docs.withColumn(
        "matches", F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA))
    )


def _join_template_positions(ngrams: DataFrame, template_index: pa.Table) -> DataFrame:
    lookup = ngrams.sparkSession.createDataFrame(template_index)
    if template_index.num_rows <= _MAX_BROADCAST_POSITIONS:
        return ngrams.join(F.broadcast(lookup), "gram", "left")
    return join_lookup(ngrams, lookup, "gram")


def _find_candidate_spans(votes: DataFrame) -> DataFrame:
    """Group nearby `diagonals` into spans and keep the spans with enough votes to match."""
    group_keys = ("doc_id", "template", "edits", "votes_needed")
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    diagonals = votes.groupBy(*group_keys, diagonal).agg(
        F.collect_list("template_place").alias("votes")
    )
    window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "edits"
    )
    diagonals = diagonals.withColumn("is_apart", starts_new_span)
    diagonals = diagonals.withColumn("span", F.count_if("is_apart").over(window))
    spans = diagonals.groupBy(*group_keys, "span").agg(
        F.collect_list(F.struct("diagonal", "votes")).alias("diagonals")
    )
    vote_count = F.size(F.array_distinct(F.flatten("diagonals.votes")))
    return spans.filter(vote_count >= F.col("votes_needed")).select(
        "doc_id", "template", "diagonals"
    )


def _compile_template(
    template: Template, ngram_size: int, min_score_percent: int
) -> _Pattern:
    word_hashes, required_hashes = (
        _hash_words(pa.array([text]))[0] for text in (template.text, template.required)
    )
    if not len(word_hashes):
        raise ValueError(f"a template for {template.label} has no words")
    max_edits = (
        0 if template.literal else len(word_hashes) * (100 - min_score_percent) // 100
    )
    return _Pattern(
        template,
        word_hashes,
        required_hashes,
        min(ngram_size, len(word_hashes)),
        max_edits,
    )


def _build_template_index(patterns: list[_Pattern]) -> pa.Table:
    rows = [
        {
            "gram": ngram,
            "template": template_id,
            "template_place": position,
            "edits": pattern.edits,
            "votes_needed": -(
                -(len(pattern.words) - pattern.edits) // pattern.gram_words
            ),
        }
        for template_id, pattern in enumerate(patterns)
        for position, ngram in enumerate(
            _rolling_hash(pattern.words, pattern.gram_words).tolist()
        )
    ]
    return pa.Table.from_pylist(rows)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    starts, lengths, word_offsets = arrays.word_spans(data, offsets, _SEPARATORS)
    return arrays.hash_spans(arrays.lower_ascii(data), starts, lengths), word_offsets


def _rolling_hash(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full window of `ngram_size` consecutive words."""
    ngrams = np.full(max(len(word_hashes) - ngram_size + 1, 0), ngram_size, np.uint64)
    for shift in range(ngram_size):
        ngrams *= arrays.GOLDEN_RATIO
        ngrams += word_hashes[shift : shift + len(ngrams)]
    return ngrams.view(np.int64)


def _hash_ngrams(batches: Batches, lengths: list[int]) -> Batches:
    """Hash n-grams of all `lengths` at each word position, using 0 if one overruns the text."""
    for batch in arrays.split_batches_by_bytes(batches, "text", _HASH_BATCH_BYTES):
        word_hashes, word_offsets = _hash_words(batch["text"])
        word_counts = np.diff(word_offsets)
        ngrams = np.zeros((len(word_hashes), len(lengths)), np.int64)
        for column, length in enumerate(lengths):
            hashes = _rolling_hash(word_hashes, length)
            pad_lengths = np.minimum(word_counts, length - 1)
            ngrams[: len(hashes), column] = hashes
            ngrams[
                arrays.ragged_range(word_offsets[1:] - pad_lengths, pad_lengths), column
            ] = 0
        ngrams = arrays.to_list_array(ngrams.ravel(), word_offsets * len(lengths))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": word_counts, "grams": ngrams}
        )


def _verify_candidates(batches: Batches, patterns: list[_Pattern]) -> Batches:
    for batch in align_batches_by_key(batches, "doc_id"):
        matches_by_doc = {}
        for doc_id, spans in groupby(batch.to_pylist(), itemgetter("doc_id")):
            matches = (
                _match_span(patterns[span["template"]], span["diagonals"])
                for span in spans
            )
            matches_by_doc[doc_id] = list(_drop_nested_matches(filter(None, matches)))
        matches = pa.array(list(matches_by_doc.values()), pa.list_(_MATCH_TYPE))
        yield pa.record_batch({"doc_id": list(matches_by_doc), "matches": matches})


def _match_span(pattern: _Pattern, diagonals: list[dict]) -> _Match | None:
    """Reconstruct the span's words from its votes and align them with the template."""
    votes = np.array(
        [(d["diagonal"] + vote, vote) for d in diagonals for vote in d["votes"]]
    )
    span_start = votes[:, 0].min()
    span_words = np.zeros(
        votes[:, 0].max() - span_start + pattern.gram_words, np.uint64
    )
    for shift in range(pattern.gram_words):
        span_words[votes[:, 0] - span_start + shift] = pattern.words[
            votes[:, 1] + shift
        ]
    edit_distance, start, end = _align_words(pattern.words, span_words)
    if (
        edit_distance > pattern.edits
        or pattern.required.tobytes() not in span_words[start:end].tobytes()
    ):
        return None
    score = 1 - edit_distance / len(pattern.words)
    template = pattern.template
    return _Match(
        int(span_start + start),
        int(span_start + end),
        template.label,
        score,
        template.literal,
    )


def _align_words(
    template_words: np.ndarray, span_words: np.ndarray
) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the slice of `span_words` closest to the template."""
    # Each cost packs two values: edit distance * `edit_cost` + the slice's start offset.
    edit_cost = len(span_words) + 1
    costs = np.arange(edit_cost)
    insertion_costs = costs * edit_cost
    for word in template_words:
        next_costs = costs + edit_cost
        np.minimum(
            next_costs[1:],
            costs[:-1] + edit_cost * (span_words != word),
            out=next_costs[1:],
        )
        costs = np.minimum.accumulate(next_costs - insertion_costs) + insertion_costs
    end = int(costs.argmin())
    return *divmod(int(costs[end]), edit_cost), end


def _drop_nested_matches(matches: Iterator[_Match]) -> Iterator[_Match]:
    outer_span = (0, 0)
    for match in sorted(matches, key=lambda match: (match.start, -match.end, match)):
        if match.literal or match.end > outer_span[1] or match[:2] == outer_span:
            yield match
        if match.end > outer_span[1]:
            outer_span = match[:2]
