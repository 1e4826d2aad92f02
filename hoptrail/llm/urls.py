"""URL filtering by explicit rules and learned per-host path templates, using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from hoptrail.llm.frames import stash_input_columns
from hoptrail.operators.joins import lookup_join, union_all
from hoptrail.session import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for learning path templates.

    Attributes:
        min_pages: A segment with fewer pages than this at its position in the tree becomes a wildcard.
        min_labels: Minimum number of labelled pages before a branch is compared with its siblings.
        z_limit: Branches within this many standard errors of the siblings' pooled bad-page rate are merged.
        levels: Maximum tree depth. The last level holds the remainder of the path as one segment.
        prior_share: Prior bad-page rate.
        prior_labels: Weight of the prior, as a pseudo-count of labels.
        max_bad_share: A template is blocked if its smoothed bad-page rate exceeds this.
    """

    min_pages: int = 5
    min_labels: int = 5
    z_limit: float = 2.0
    levels: int = 6
    prior_share: float = 0.1
    prior_labels: float = 5.0
    max_bad_share: float = 0.7


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a struct of ``rule`` (host and path) and ``verdict``, or null if none.

    Ties are broken by longer host, then by rule order.
    """
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to the labels of its path template.

    ``labels`` has ``url`` and a nullable ``is_bad``. The columns ``host``, ``path``, ``rule``, ``verdict``
    (allow or block), ``template`` and ``bad_share`` are added to ``pages``, replacing any of the same name.

    Null and malformed URLs get an empty host and path, and are classified as one group. Duplicates are kept:
    every page gets one output row and every label is counted. Empty input returns no rows.
    """
    output_cols = ["host", "path", "rule", "verdict", "template", "bad_share"]
    url = col("url")
    key_cols = [
        extract_host(url).alias("host"),
        _normalize_path_segments(extract_path(url), tree.levels).alias("shape"),
    ]
    observations = union_all(
        pages.select(*key_cols, lit(True).alias("is_page")),
        labels.select(*key_cols, "is_bad"),
    )
    templates = _learn_templates(observations, tree)

    prepared = stash_input_columns(
        pages, output_cols, *key_cols, extract_path(url).alias("path"), url
    )
    joined = lookup_join(prepared, templates, ["host", "shape"], "left", by=["url"])
    joined = joined.withColumn(
        "fit", match_longest_rule(col("host"), col("path"), rules)
    )
    template_verdict = when(col("bad_share") > tree.max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("fit.verdict", template_verdict).alias("verdict")
    return joined.select(
        "row.*", "host", "path", "fit.rule", verdict, "template", "bad_share"
    )


def _learn_templates(observations: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Map each ``host`` and ``shape`` (normalized path segments) to a ``template`` and its ``bad_share``.

    The tree is built top-down for all hosts at once. Branches that get the same name at one level
    have their subtrees merged.
    """
    counts = [
        count("is_page").alias("pages"),
        count("is_bad").alias("labels"),
        count_if("is_bad").alias("bad"),
    ]
    shapes = materialize(
        observations.groupBy("host", "shape")
        .agg(*counts)
        .withColumn("template", lit(""))
    )
    (depth,) = shapes.select(F.max(size("shape"))).first()
    for level in range(depth or 0):
        with_segment = shapes.withColumn("segment", get("shape", level))
        branches = materialize(
            _build_branches(with_segment.filter("segment IS NOT NULL"), tree)
        )
        joined = lookup_join(
            with_segment,
            branches,
            ["host", "template", "segment"],
            "left",
            by=["shape"],
        )
        branch = when(col("segment").isNotNull(), coalesce("branch", lit("*")))
        shapes = materialize(
            joined.withColumn("template", concat_ws("/", "template", branch)).drop(
                "segment", "branch"
            )
        )

    smoothed_rate = (F.sum("bad") + tree.prior_labels * tree.prior_share) / (
        F.sum("labels") + tree.prior_labels
    )
    bad_rates = materialize(
        shapes.groupBy("host", "template").agg(smoothed_rate.alias("bad_share"))
    )
    templates = shapes.select("host", "shape", "template")
    return materialize(
        lookup_join(templates, bad_rates, ["host", "template"], "inner", by=["shape"])
    )


def _build_branches(shapes: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Assign a ``branch`` name to each frequent ``segment`` under a ``template``.

    Siblings with statistically indistinguishable bad-page rates are merged into a range, such as ``{de..fr}``.
    Outliers and segments with too few labels keep their own name.
    """
    parent_keys = ["host", "template"]
    children = shapes.groupBy(*parent_keys, "segment").agg(
        *(F.sum(name).alias(name) for name in ("pages", "labels", "bad"))
    )
    children = materialize(children.filter(col("pages") >= tree.min_pages))
    pooled_rates = materialize(
        children.groupBy(*parent_keys).agg(
            try_divide(F.sum("bad"), F.sum("labels")).alias("share")
        )
    )

    expected = col("labels") * col("share")
    std_error = sqrt(expected * (1 - col("share")))
    is_mergeable = (col("labels") >= tree.min_labels) & (
        F.abs(col("bad") - expected) <= tree.z_limit * std_error
    )
    flagged = children.join(pooled_rates, parent_keys).withColumn(
        "is_alike", is_mergeable
    )
    bounds = [F.min("segment").alias("low"), F.max("segment").alias("high")]
    merged = materialize(
        flagged.filter("is_alike")
        .groupBy(*parent_keys, "is_alike")
        .agg(*bounds)
        .filter("low < high")
    )
    name = coalesce(concat(lit("{"), "low", lit(".."), "high", lit("}")), "segment")
    return flagged.join(merged, [*parent_keys, "is_alike"], "left").select(
        *parent_keys, "segment", name.alias("branch")
    )


def _normalize_path_segments(path: Column, max_segments: int) -> Column:
    """Split a path into segments, replacing long hexadecimal ids and all numbers with placeholders."""
    masked = regexp_replace(path, "[0-9a-fA-F][0-9a-fA-F-]{19,}", "{id}")
    masked = regexp_replace(masked, "[0-9]+", "{n}")
    return split(btrim(masked, lit("/")), "/", max_segments)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, group), lit(""))
