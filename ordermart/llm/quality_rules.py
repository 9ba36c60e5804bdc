"""Document-level and host-level quality filters, using only built-in Spark functions.

If most of a host's documents fail a rule, its remaining documents are rejected too. Each host's
failure rate is first shrunk towards the global rate, using a beta prior fitted across all hosts,
so that a few bad documents do not block a small host.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import store, select_text_columns
from ordermart.operators.joins import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3
_POSITION_BITS = 31
# Prior strength bounds, as document pseudo-counts. The maximum applies when host rates barely vary.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 70
    min_mean_word_chars: int = 2
    max_mean_word_chars: int = 15
    max_host_failure_rate: float = 0.5

    def broken(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the text metric columns."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        min_chars = self.min_mean_word_chars * n_words
        max_chars = self.max_mean_word_chars * n_words
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols") > self.max_symbol_percent * n_words,
            "repeated_lines": (
                100 * F.col("n_dup_lines")
                > self.max_dup_line_percent * F.col("n_lines")
            ),
            "word_length": ~n_chars.between(min_chars, max_chars),
        }


def judge_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the quality rules to each row (`doc_id`, `text` and the column named by `host`).

    Returns the columns of `compute_text_metrics`, plus `broken_rules`, `host_failure_rate`,
    `host_blocked` and `kept`, which is true if all rules pass and the host is not blocked.

    Null text has no words and fails `too_short`. Rows with a null host skip the host check. Ids
    pass through unchanged, and duplicate rows are evaluated and counted separately.
    """
    failed_rules = [
        F.when(condition, name) for name, condition in rules.broken().items()
    ]
    metrics_df = store(compute_text_metrics(docs, host))
    evaluated_df = metrics_df.withColumn(
        "broken_rules", F.array_compact(F.array(*failed_rules))
    )
    hosts_df = store(
        evaluate_hosts(evaluated_df, rules).select(
            "host", "host_failure_rate", "host_blocked"
        )
    )
    evaluated_df = join_lookup(evaluated_df, hosts_df, "host").fillna(
        {"host_blocked": False}
    )
    is_accepted = (F.size("broken_rules") == 0) & ~F.col("host_blocked")
    result_columns = (
        "broken_rules",
        "host_failure_rate",
        "host_blocked",
        is_accepted.alias("kept"),
    )
    return evaluated_df.select(*metrics_df.columns, *result_columns)


def compute_text_metrics(docs: DataFrame, host: str = "source") -> DataFrame:
    """Return `doc_id`, `host` and text metrics per document, splitting words on ASCII whitespace.

    `word_chars` counts the code points in words. `n_lines` counts non-blank lines, and
    `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words covered by
    any repeated trigram, including its first occurrence.
    """
    text_df = select_text_columns(
        docs.select("doc_id", "text", F.col(host).cast("string").alias("host")), "host"
    )
    tokenized_df = text_df.select(
        "doc_id",
        "host",
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count("text", F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words"), F.col("windows")),
        "n_lines": F.size("lines"),
    }
    tokenized_df = tokenized_df.withColumn(
        "windows", _sorted_window_hashes(F.col("words"))
    )
    return tokenized_df.select(
        "doc_id",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def evaluate_hosts(
    evaluated_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `documents`, `failures`, `host_failure_rate` and `host_blocked` per non-null `host`.

    The rate is the posterior mean. A host is blocked if its rate exceeds the threshold and is more
    than two posterior standard deviations above the global rate. The second condition preserves
    the good documents in a corpus that is low quality overall.
    """
    failures = F.count_if(F.size("broken_rules") > 0).alias("failures")
    hosts = evaluated_df.filter(F.isnotnull("host")).groupBy("host")
    hosts = store(hosts.agg(F.count("*").alias("documents"), failures))
    prior_mean, prior_strength = _fit_beta_prior(hosts)
    posterior_strength = F.col("documents") + prior_strength
    rate = (F.col("failures") + prior_mean * prior_strength) / posterior_strength
    is_outlier = (
        rate - 2 * F.sqrt(rate * (1 - rate) / (posterior_strength + 1)) > prior_mean
    )
    is_blocked = (rate > rules.max_host_failure_rate) & is_outlier
    return hosts.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked})


def _fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit the prior's mean and strength (alpha + beta) by the method of moments (Kleinman, 1973)."""
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    sums = (
        F.sum(term)
        for term in (size, size * size, failures, failures * failures / size)
    )
    n_hosts, n_docs, squared_sizes, n_failures, squared_rates = hosts_df.agg(
        F.count("*"), *sums
    ).first()
    mean = n_failures / n_docs if n_hosts else 0.0
    denominator = n_docs - squared_sizes / n_docs - (n_hosts - 1) if n_hosts else 0.0
    if denominator <= 0 or mean in (0.0, 1.0):
        return mean, _STRONGEST_PRIOR
    # Overdispersion: the variance between hosts in excess of binomial sampling noise.
    correlation = (
        (squared_rates - n_failures * mean) / (mean * (1 - mean)) - (n_hosts - 1)
    ) / denominator
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _window_at(words: Column, position: Column) -> list[Column]:
    return [
        words[position],
        *(words[position + offset] for offset in range(1, _WINDOW_WORDS)),
    ]


def _sorted_window_hashes(words: Column) -> Column:
    """Return sorted longs packing each window's (hash, position); they sort far faster than strings."""
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )

    def pack_window(first_word: Column, position: Column) -> Column:
        digest = F.xxhash64(first_word, *_window_at(words, position)[1:])
        return F.shiftleft(digest, _POSITION_BITS).bitwiseOR(position.cast("long"))

    return F.sort_array(F.transform(first_words, pack_window))


def _repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated windows, comparing text to rule out hash collisions."""

    def unpack_window(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        text = F.concat_ws(" ", *_window_at(words, position))
        return F.struct(text.alias("text"), position.alias("place"))

    def get_word_positions(window: Column) -> Column:
        return F.sequence(window["place"], window["place"] + (_WINDOW_WORDS - 1))

    def count_repeated_words(candidates: Column) -> Column:
        repeated = _filter_repeated_elements(candidates, lambda window: window["text"])
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeated, get_word_positions)))
        )

    candidates = _filter_repeated_elements(
        windows, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    # Wrap the candidates in a single-element array so they are evaluated once, not per neighbour.
    return F.transform(
        F.array(F.sort_array(F.transform(candidates, unpack_window))),
        count_repeated_words,
    )[0]


def _filter_repeated_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def has_duplicate_key(element: Column, index: Column) -> Column:
        prev_key = key(F.get(sorted_array, index - 1))
        next_key = key(F.get(sorted_array, index + 1))
        return key(element).eqNullSafe(prev_key) | key(element).eqNullSafe(next_key)

    return F.filter(sorted_array, has_duplicate_key)
