"""Main-text extraction from web pages using a site style tree (based on Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. A node whose child layout or text varies across pages has high
entropy and therefore high importance. Content shared by all pages is site boilerplate and is removed.
The tree is stored as a distributed table of per-node counts, so it scales to hosts of any size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    least,
    length,
    lit,
    log,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from hoptrail.llm.batches import Batches, map_batches, with_fields
from hoptrail.llm.frames import stash_input_columns, text_or_empty
from hoptrail.llm.page_tree import digest, parse_page
from hoptrail.llm.urls import extract_host
from hoptrail.operators.joins import lookup_join
from hoptrail.session import materialize

# Weight applied to text before a page's first heading when selecting the main text.
EARLY_TEXT_WEIGHT = 0.2

_NODE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int32(),
        "style": pa.int64(),
        "route": pa.int64(),
        "region": pa.int64(),
        "is_furniture": pa.bool_(),
        "is_heading": pa.bool_(),
    }
)
_BLOCK_TYPE = pa.struct(
    {"node": pa.int64(), "text": pa.string(), "linked": pa.float64()}
)
_PAGE_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "nodes": pa.list_(_NODE_TYPE),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


@dataclass(frozen=True)
class StyleTreeConfig:
    """Settings for scoring node importance.

    Attributes:
        threshold: A subtree is removed if its importance is below this fraction of the main text's importance.
        attenuation: Decay factor applied to the children's share of a node's importance for each additional style.
        template_pages: Text repeated at one node on this many pages is pure boilerplate, regardless of site size.
        trust_markup: Whether elements such as ``nav`` or ``class="comments"`` get zero importance up front.
            Entropy alone gives no signal for single-page hosts, and little for rotating adverts.
    """

    threshold: float = 0.3
    attenuation: float = 0.9
    template_pages: int = 16
    trust_markup: bool = True


def extract_main_text(
    pages: DataFrame, config: StyleTreeConfig = StyleTreeConfig()
) -> DataFrame:
    """Add ``text``, the non-noise blocks of each page's ``html``, and its length ``n_chars``.

    Blocks keep their page order and are separated by a blank line. Null or empty HTML yields empty text. Pages whose
    ``url`` has no host are treated as one site. Every row gets a result, including duplicates, and a site of
    identical pages keeps its text. Input columns are preserved unless an output column has the same name.
    """
    parsed = _parse_pages(pages, config)
    joined = lookup_join(
        parsed,
        materialize(_find_noise_by_layout(parsed, config)),
        ["layout"],
        "left",
        by=["page"],
    )
    content_blocks = F.filter(
        "blocks", lambda block: ~array_contains("noise", block.node)
    )
    extracted = joined.select(
        "row", array_join(content_blocks.text, "\n\n").alias("text")
    )
    return extracted.select(
        "row.*", "text", length("text").cast("long").alias("n_chars")
    )


def find_noisy_nodes(nodes: Sequence[Mapping], config: StyleTreeConfig) -> list[int]:
    """Return the ids of the nodes whose text is noise, given one page's scored nodes with parents before children.

    A subtree's importance combines its ``presentation`` score with the ``content`` score of all text in it.
    A low-importance subtree is pruned entirely unless it contains the main text or the headline. Anything before
    the headline or after the main text's region, such as reader comments, is removed regardless of its entropy.
    """
    stats = [
        (
            (0.0, 0.0)
            if node["is_furniture"]
            else (node["content"] * node["chars"], node["chars"])
        )
        for node in nodes
    ]
    scores, lengths = map(list, zip(*stats))
    headings = [
        index
        for index, node in enumerate(nodes)
        if node["is_heading"] and not node["is_furniture"]
    ]
    main = _find_main_node(nodes, scores, min(headings, default=-1))
    cutoff = config.threshold * nodes[main]["content"]
    # A heading shared by all pages is treated as the site name, unless it is in the same region as the main text.
    candidates = (
        n
        for n in headings
        if nodes[n]["content"] >= cutoff or nodes[n]["region"] == nodes[main]["region"]
    )
    headline = next(candidates, main)
    content_range = _find_main_content_range(nodes, main, headline)

    is_protected = [index in (main, headline) for index in range(len(nodes))]
    is_pruned = [False] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        content_weight = config.attenuation ** (node["styles"] - 1)
        score = (1 - content_weight) * node["presentation"] * lengths[
            index
        ] + content_weight * scores[index]
        is_pruned[index] = node["is_furniture"] or (
            score < cutoff * lengths[index] and not is_protected[index]
        )
        if (parent := node["parent"]) >= 0:
            scores[parent] += score
            lengths[parent] += lengths[index]
            is_protected[parent] |= is_protected[index]

    noise = []
    for index, node in enumerate(nodes):
        is_pruned[index] |= node["parent"] >= 0 and is_pruned[node["parent"]]
        is_low_content = node["content"] < cutoff and index != headline
        if node["chars"] and (
            is_pruned[index] or is_low_content or index not in content_range
        ):
            noise.append(node["node"])
    return noise


def _find_main_node(
    nodes: Sequence[Mapping], scores: Sequence[float], first_heading: int
) -> int:
    """Return the index of the highest-scoring node, down-weighting text before the first heading."""

    def weighted_score(index: int) -> float:
        may_follow_heading = (
            index > first_heading or index == nodes[first_heading]["parent"]
        )
        return scores[index] * (1 if may_follow_heading else EARLY_TEXT_WEIGHT)

    return max(range(len(nodes)), key=weighted_score)


def _find_main_content_range(
    nodes: Sequence[Mapping], main: int, headline: int
) -> range:
    """Return the index range from the headline through the last node of the main text's region."""
    region_indices: set[int] = set()
    for index, node in enumerate(nodes):
        if node["route"] == nodes[main]["region"] or node["parent"] in region_indices:
            region_indices.add(index)
    return range(min(*region_indices, headline), max(region_indices) + 1)


def _parse_pages(pages: DataFrame, config: StyleTreeConfig) -> DataFrame:
    """Parse each page into ``nodes`` and ``blocks``. Pages with identical nodes share a ``layout`` hash."""

    def parse_batch(markup: pa.Array, hosts: pa.Array) -> pa.StructArray:
        parsed = (
            parse_page(*page, config.trust_markup)
            for page in zip(markup.to_pylist(), hosts.to_pylist())
        )
        return pa.array(
            [(digest(repr(nodes)), nodes, blocks) for nodes, blocks in parsed],
            _PAGE_TYPE,
        )

    input_cols = text_or_empty("html").alias("html"), extract_host(
        text_or_empty("url")
    ).alias("host")
    prepared = stash_input_columns(
        pages, ["text", "n_chars"], *input_cols, xxhash64("url", "html").alias("page")
    )
    return with_fields(
        prepared,
        parse_batch,
        from_arrow_type(_PAGE_TYPE).simpleString(),
        col("html"),
        col("host"),
    )


def _find_noise_by_layout(parsed: DataFrame, config: StyleTreeConfig) -> DataFrame:
    """Return one row per ``layout`` with the ids of its ``noise`` nodes."""

    def extract_features(block: Column) -> Column:
        text_hash = xxhash64(regexp_replace(block.text, "[0-9]+", "0"))
        return (
            block.withField("wording", text_hash)
            .withField("chars", length(block.text))
            .dropFields("text")
        )

    def detect_noise(batches: Batches) -> Batches:
        for batch in batches:
            noise = [
                find_noisy_nodes(nodes.as_py(), config) for nodes in batch["nodes"]
            ]
            yield pa.record_batch(
                {
                    "layout": batch["layout"],
                    "noise": pa.array(noise, pa.list_(pa.int64())),
                }
            )

    features = materialize(
        parsed.select(
            "layout",
            "nodes",
            array_distinct(transform("blocks", extract_features)).alias("texts"),
        )
    )
    layouts = features.groupBy("layout").agg(
        count("*").alias("pages"), first("nodes").alias("nodes")
    )
    layout_nodes = (
        materialize(layouts)
        .select("layout", "pages", posexplode("nodes"))
        .select("layout", "pages", "pos", "col.*")
    )
    importance = materialize(
        _compute_node_importance(layout_nodes, features.select(inline("texts")), config)
    )
    scored = lookup_join(
        layout_nodes.drop("pages", "style"),
        importance,
        ["node"],
        "inner",
        by=["layout"],
    )
    nodes = sort_array(collect_list(struct(*scored.drop("layout").columns))).alias(
        "nodes"
    )
    return map_batches(
        scored.groupBy("layout").agg(nodes),
        detect_noise,
        "layout long, noise array<long>",
    )


def _compute_node_importance(
    layout_nodes: DataFrame, texts: DataFrame, config: StyleTreeConfig
) -> DataFrame:
    """Compute the number of ``styles``, the mean ``chars`` and two importance scores in [0, 1] for each ``node``.

    ``presentation`` is the entropy of the node's styles. ``content`` is one minus the mean entropy of its texts
    across pages, smoothed with one extra page of unique text so that small samples carry little weight. Link text
    describes another page and does not contribute.
    """
    pages, chars = col("pages"), col("chars")
    by_style = layout_nodes.groupBy("node", "style").agg(F.sum("pages").alias("pages"))
    entropy = log(F.sum(pages)) - F.sum(pages * log(pages)) / F.sum(pages)
    style_stats = by_style.groupBy("node").agg(
        F.sum(pages).alias("pages"),
        count("*").alias("styles"),
        coalesce(try_divide(entropy, log(F.sum(pages))), lit(1.0)).alias(
            "presentation"
        ),
    )

    log_pages = log(least(pages, lit(config.template_pages)))
    char_sums = [F.sum(chars).alias("chars"), F.sum("linked").alias("linked")]
    texts = texts.withColumn("linked", col("linked") * chars)
    by_text = texts.groupBy("node", "wording").agg(
        count("*").alias("pages"), *char_sums
    )
    text_stats = by_text.groupBy("node").agg(
        F.sum(chars * log_pages).alias("spread"), *char_sums
    )
    non_link_ratio = coalesce(1 - col("linked") / chars, lit(1.0))
    redundancy = least(
        coalesce(try_divide("spread", chars * log_pages), lit(0.0)), lit(1.0)
    )
    return style_stats.join(text_stats, "node", "left").select(
        "node",
        "styles",
        "presentation",
        (non_link_ratio * (1 - redundancy * pages / (pages + 1))).alias("content"),
        coalesce(chars / pages, lit(0.0)).alias("chars"),
    )
