"""Search and count queries over the enriched and raw indexes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    row_number,
    when,
)

from hoptrail.functions.time import millis_between
from hoptrail.model import TRACE_TYPES
from hoptrail.operators.joins import prefilter_by_keys, salted_join, union_all
from hoptrail.operators.ordered import (
    agg_preceding,
    agg_overall,
    agg_row_number,
    with_running_aggregates,
    agg_cumulative,
)
from hoptrail.operators.ranking import top_per_key
from hoptrail.operators.traces import (
    weighted_count_if,
    is_type,
    with_copy_count,
    filter_valid_traces,
)

ENRICHED_INDEX = "trace"
RAW_INDEX = "rawtrace"
PAGE_SIZE = 10
SEARCHABLE_FIELDS = (
    "trace_id",
    "trace_type",
    "topic",
    "correlation_id",
    "client_id",
    "group_id",
    "partition_no",
)


def count_documents(indexes: Mapping[str, DataFrame]) -> DataFrame:
    """Count the documents in each index by trace type, with OTHER for unknown types and ALL for the total."""
    counts_by_type = {
        trace_type: weighted_count_if(is_type(trace_type)) for trace_type in TRACE_TYPES
    }
    counts_by_kind = counts_by_type | {
        "OTHER": weighted_count_if() - weighted_count_if(is_type(*TRACE_TYPES)),
        "ALL": weighted_count_if(),
    }
    agg_exprs = [count.alias(kind) for kind, count in counts_by_kind.items()]
    totals = [
        with_copy_count(index).agg(lit(name).alias("index_name"), *agg_exprs)
        for name, index in indexes.items()
    ]
    unpivoted = union_all(*totals).unpivot(
        "index_name", list(counts_by_kind), "kind", "documents"
    )
    return unpivoted.filter("documents > 0 OR kind = 'ALL'")


def search(
    index: DataFrame, conditions: Sequence[tuple[str, object]], size: int = PAGE_SIZE
) -> DataFrame:
    """Return the earliest valid documents matching all (field, value) ``conditions``, numbered in ``hit``."""
    matches = index
    for field, value in conditions:
        matches = matches.filter(
            col(field) == lit(value).try_cast(index.schema[field].dataType)
        )
    sort_keys = (
        ["trace_ts", "trace_id", "seq"]
        if "seq" in index.columns
        else ["trace_ts", "trace_id"]
    )
    page = filter_valid_traces(matches).orderBy(*sort_keys).limit(size)
    return page.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("hit"), *index.columns
    )


def run_search_requests(
    requests: DataFrame, indexes: Mapping[str, DataFrame], size: int = PAGE_SIZE
) -> DataFrame:
    """Return the earliest hits for each one- or two-field search request, scanning each index once.

    Each document gets one posting per requested field combination. The top hits for each distinct
    query are selected before joining to the requests, so neither a query that matches half an
    index nor one that is requested a million times is expensive.
    """
    # Normalize single-field requests to two fields by repeating the condition.
    normalized_requests = requests.selectExpr(
        "request_id",
        "index_name",
        "field1",
        "value1",
        "coalesce(field2, field1) AS field2",
        "IF(field2 IS NULL, value1, value2) AS value2",
    )
    is_searchable = col("index_name").isin(*indexes) & col("field1").isin(
        *SEARCHABLE_FIELDS
    )
    valid_requests = normalized_requests.filter(
        is_searchable & col("field2").isin(*SEARCHABLE_FIELDS)
    )
    shape_columns = ["index_name", "field1", "field2"]
    request_terms = valid_requests.select(
        "request_id",
        _encode_search_term(*map(col, [*shape_columns, "value1", "value2"])).alias(
            "term"
        ),
    ).dropna()

    # Safe to collect: there is at most one query shape per index and pair of searchable fields.
    query_shapes = sorted(valid_requests.select(*shape_columns).distinct().collect())
    postings = union_all(
        *[
            _build_postings(index, [s for s in query_shapes if s[0] == name])
            for name, index in indexes.items()
        ]
    )
    candidates = prefilter_by_keys(
        postings, request_terms.select("term").distinct(), ["term"]
    )
    hits = top_per_key(candidates, ["term"], ["trace_ts", "trace_id"], size, "hit")
    results = salted_join(request_terms, hits, ["term"], "inner", by=["request_id"])
    return results.select("request_id", "hit", "trace_id", "trace_ts")


def _encode_search_term(
    index_name: Column, field1: Column, field2: Column, value1: Column, value2: Column
) -> Column:
    """Encode a query as a collision-free string key, or null if either value is null."""
    return concat(
        value1,
        value2,
        concat_ws(":", lit(""), octet_length(value1), index_name, field1, field2),
    )


def _build_postings(
    index: DataFrame, query_shapes: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build an inverted index with one row per valid document and ``term`` it matches for the given query shapes."""
    terms = [
        _encode_search_term(
            *map(lit, shape), *(col(field).cast("string") for field in shape[1:])
        )
        for shape in query_shapes
    ]
    exploded_terms = explode(array(*terms).cast("array<string>")).alias("term")
    return (
        filter_valid_traces(index)
        .select("trace_id", "trace_ts", exploded_terms)
        .filter("term IS NOT NULL")
    )


def run_client_searches(
    indexes: Mapping[str, DataFrame], size: int = PAGE_SIZE
) -> DataFrame:
    """Return the earliest hits per index, trace type and client, with the total match count and index size."""
    keys = ["index_name", "trace_type", "client_id"]
    tagged_indexes = [
        index.withColumn("index_name", lit(name)) for name, index in indexes.items()
    ]
    matches = (
        filter_valid_traces(union_all(*tagged_indexes))
        .filter("client_id IS NOT NULL")
        .select(*keys, "trace_id", "trace_ts")
    )
    hits = top_per_key(matches, keys, ["trace_ts", "trace_id"], size, "hit")
    hits_with_counts = hits.join(
        matches.groupBy(*keys).agg(F.count("*").alias("matches")), keys
    )
    index_sizes = [
        when(col("index_name") == name, index.count())
        for name, index in indexes.items()
    ]
    return hits_with_counts.select(
        *keys,
        "hit",
        "trace_id",
        "trace_ts",
        "matches",
        coalesce(*index_sizes).cast("long").alias("documents"),
    )


def build_timelines(index: DataFrame) -> DataFrame:
    """Number each correlation id's documents in time order, with the time since the previous and first documents."""
    detail_columns = ["trace_id", "trace_type", "topic", "client_id", "trace_ts"]
    steps = with_running_aggregates(
        filter_valid_traces(index)
        .filter("correlation_id IS NOT NULL")
        .select("correlation_id", *detail_columns),
        ["correlation_id"],
        ["trace_ts", "trace_id"],
        step_no=agg_row_number(),
        steps=agg_overall(F.sum, lit(1)),
        previous_ts=agg_preceding(F.max, "trace_ts"),
        first_ts=agg_cumulative(F.min, "trace_ts"),
    )
    return steps.select(
        "correlation_id",
        "step_no",
        "steps",
        *detail_columns,
        millis_between("previous_ts", "trace_ts").alias("gap_ms"),
        millis_between("first_ts", "trace_ts").alias("elapsed_ms"),
    )
