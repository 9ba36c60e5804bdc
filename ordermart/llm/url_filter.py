"""Filter pages by URL, using explicit rules and path templates learnt from labelled pages.

Each host's paths form a tree of segments, with numbers and long ids replaced by wildcards up
front. At each level, a node's rare children become the wildcard `{var}`, and children whose labels
do not differ significantly from its most labelled child's merge into `*`, along with their
subtrees. Each leaf of the merged tree is a *template*, rejected if its labelled pages are mostly
bad. The tree is a table of counts built with aggregations and joins, so hosts can be any size.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ordermart.llm.frames import store
from ordermart.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LONG_ID_PATTERN = "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
# A matched rule. Field order determines precedence when several rules match.
_RULE_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "blocks": pa.bool_(),
        "rule": pa.string(),
        "path": pa.string(),
        "verdict": pa.string(),
    }
)
_NODE_KEYS = ("host", "template")
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """Settings for generalising paths into templates and rejecting templates.

    A segment with fewer than `min_pages` pages becomes `{var}`. A branch is not merged if its
    bad-page rate is more than `distinct_z` standard errors from the main branch's. A template's
    *purity* is its bad-page rate after adding `smoothing` pseudo-counts at the crawl-wide rate,
    with that prior capped at 0.5. Segments from `max_depth` onwards are treated as one.
    """

    min_pages: int = 5
    distinct_z: float = 2.0
    smoothing: float = 4.0
    reject_purity: float = 0.7
    max_depth: int = 6


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Classify each row (`page_id`, `url`). `is_bad` is the page's label, or null if unlabelled.

    Returns `page_id`, `host`, `path`, the longest matching `rule` (block rules win ties), the
    `verdict`, and the path's `template` with its `purity`. Rules take precedence over templates.

    A URL that is null or has no `://` gets an empty host and path, is excluded from template
    learning, and is allowed. Ids pass through unchanged; duplicate rows are each classified and
    counted.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), is_bad.alias("is_bad")
    )
    parsed = store(parsed.withColumn("shape", _normalise_path(F.col("path"))))

    templates = store(_learn_templates(parsed.where(F.col("host") != ""), tree))
    scored = _with_longest_rule(join_lookup(parsed, templates, "host", "shape"), rules)
    template_verdict = F.when(F.col("purity") >= tree.reject_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fit.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def _with_longest_rule(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the longest matching rule as `fit`. Joins on host suffix to scale to many rules."""
    rules_by_label_count = defaultdict(lambda: defaultdict(list))
    for verdict, host, path in rules:
        rule_entry = (len(host + path), verdict == BLOCK, host + path, path, verdict)
        rules_by_label_count[host.count(".") + 1][host.lower()].append(rule_entry)

    pages = pages.withColumn("fit", F.lit(None).cast(from_arrow_type(_RULE_MATCH_TYPE)))
    matches = F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    for label_count, rules_by_host in rules_by_label_count.items():
        rule_lists = pa.array(list(rules_by_host.values()), pa.list_(_RULE_MATCH_TYPE))
        rules_table = pa.table({"ending": list(rules_by_host), "rules": rule_lists})
        pages = pages.withColumn("ending", F.substring_index("host", ".", -label_count))
        pages = join_lookup(
            pages, pages.sparkSession.createDataFrame(rules_table), "ending"
        )
        pages = pages.withColumn("fit", F.greatest("fit", F.array_max(matches))).drop(
            "rules"
        )
    return pages


def _normalise_path(path: Column) -> Column:
    """Replace long ids and numbers with wildcards, and drop empty path segments."""
    masked = F.regexp_replace(
        F.regexp_replace(path, _LONG_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    return F.btrim(F.regexp_replace(masked, "//+", "/"), F.lit("/"))


def _learn_templates(pages: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the `template` and its `purity` for each `host` and `shape` (normalised path)."""
    counts = (F.count("*"), F.count("is_bad"), F.count_if("is_bad"))
    shapes = (
        pages.groupBy("host", "shape")
        .agg(*counts)
        .toDF("host", "shape", *_COUNT_COLUMNS)
    )
    segments = F.split("shape", "/", tree.max_depth)
    shapes = store(shapes.withColumns({"segments": segments, "template": F.lit("")}))
    depth, labelled, bad = shapes.agg(
        F.max(F.size("segments")), *map(F.sum, _COUNT_COLUMNS[1:])
    ).first()
    for level in range(depth or 0):
        shapes = store(
            _extend_templates(
                shapes.withColumn("segment", F.get("segments", level)), tree
            )
        )

    prior = min(bad / labelled, 0.5) if labelled else 0.0
    purity = F.try_divide(
        F.sum("bad") + prior * tree.smoothing, F.sum("labelled") + tree.smoothing
    )
    purities = store(shapes.groupBy("host", "template").agg(purity.alias("purity")))
    return join_lookup(
        shapes.select("host", "shape", "template"), purities, "host", "template"
    )


def _extend_templates(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Append each shape's next `segment`, if any, to its `template` as a literal or wildcard."""
    children = _sum_counts(shapes.where(F.isnotnull("segment")), *_NODE_KEYS, "segment")
    branch = F.when(F.col("pages") >= tree.min_pages, F.col("segment")).otherwise(
        "{var}"
    )
    children = store(children.withColumn("branch", branch))

    wildcards = store(
        _find_wildcard_branches(
            store(_sum_counts(children, *_NODE_KEYS, "branch")), tree
        )
    )
    renamed = join_lookup(children, wildcards, *_NODE_KEYS, "branch")
    renamed = store(
        renamed.select(
            *_NODE_KEYS, "segment", F.coalesce("name", "branch").alias("name")
        )
    )
    extended = join_lookup(shapes, renamed, *_NODE_KEYS, "segment")
    template = F.concat_ws("/", "template", "name")
    return extended.withColumn("template", template).drop("segment", "name")


def _find_wildcard_branches(branches: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return branches that merge with their node's most labelled branch, with `name` set to `*`."""
    # An unlabelled branch has no evidence of similarity and must not inherit its siblings' verdict.
    branches = branches.where("labelled > 0")
    baselines = store(
        branches.groupBy(*_NODE_KEYS).agg(
            F.max(F.struct("labelled", "bad")).alias("main")
        )
    )
    bad = F.col("bad")
    labelled = F.col("labelled")
    main = F.col("main")
    pooled_rate = (bad + main["bad"]) / (labelled + main["labelled"])
    variance = pooled_rate * (1 - pooled_rate) * (1 / labelled + 1 / main["labelled"])
    difference = bad / labelled - main["bad"] / main["labelled"]
    similar = join_lookup(branches, baselines, *_NODE_KEYS).where(
        difference**2 <= tree.distinct_z**2 * variance
    )
    merge_nodes = store(
        similar.groupBy(*_NODE_KEYS).count().where("count > 1").select(*_NODE_KEYS)
    )
    merged = join_lookup(similar, merge_nodes, *_NODE_KEYS, how="semi")
    return merged.select(*_NODE_KEYS, "branch", F.lit("*").alias("name"))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
