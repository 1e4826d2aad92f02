"""Reports on flows: causally related messages that share a correlation id across services and topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from hoptrail.functions.time import millis_between
from hoptrail.model import (
    ACK,
    EVENT_TIME_ORDER,
    CONSUME,
    GROUP_OFFSET_KEYS,
    OFFSET_KEYS,
    SEND,
)
from hoptrail.operators.graphs import connected_components, find_roots, shortest_hops
from hoptrail.operators.joins import salted_join, union_all
from hoptrail.operators.messages import get_correlated_messages, select_message_metadata
from hoptrail.operators.ordered import (
    aggregate_as_of,
    with_range_bucket,
    agg_cumulative,
)
from hoptrail.operators.traces import (
    deduplicate_traces,
    has_offset_keys,
    is_type,
    get_traces_with_offset_keys,
)
from hoptrail.rules import DEFAULT_RULES, Rules
from hoptrail.session import materialize


def _get_producers(keyed_traces: DataFrame) -> DataFrame:
    """Return the ``producer_id`` for each offset key, taken from the client of its earliest ACK."""
    earliest = F.min(struct(*EVENT_TIME_ORDER, "client_id"))
    return (
        keyed_traces.filter(is_type(ACK))
        .groupBy(*OFFSET_KEYS)
        .agg(earliest["client_id"].alias("producer_id"))
    )


def build_service_map(traces: DataFrame) -> DataFrame:
    """Aggregate traffic by producer, topic and consumer group."""
    keyed_traces = materialize(
        get_traces_with_offset_keys(traces, ACK, CONSUME).select(
            "trace_type", *GROUP_OFFSET_KEYS, *EVENT_TIME_ORDER, "client_id"
        )
    )
    reads = salted_join(
        keyed_traces.filter(is_type(CONSUME)),
        _get_producers(keyed_traces),
        OFFSET_KEYS,
        "left",
        by=["seq"],
    )
    return reads.groupBy("producer_id", "topic", "group_id").agg(
        count("*").alias("consumes"),
        count_distinct("partition_no", "record_offset").alias("records"),
        count_distinct("client_id").alias("consumers"),
        F.min("trace_ts").alias("first_at"),
        F.max("trace_ts").alias("last_at"),
    )


def compute_end_to_end_latency(traces: DataFrame) -> DataFrame:
    """Compute each flow's latency from its first send to its last delivery, ignoring redeliveries."""
    events = deduplicate_traces(traces, SEND, CONSUME).filter(
        isnotnull("correlation_id") & (is_type(SEND) | has_offset_keys())
    )
    steps = events.groupBy("correlation_id", "trace_type", *GROUP_OFFSET_KEYS).agg(
        count("*").alias("traces"),
        F.min(struct(*EVENT_TIME_ORDER, "topic")).alias("earliest"),
    )
    flows = steps.groupBy("correlation_id").agg(
        F.min(when(is_type(SEND), col("earliest"))).alias("origin"),
        F.max(when(is_type(CONSUME), col("earliest.trace_ts"))).alias("ended_at"),
        F.sum(when(is_type(SEND), col("traces"))).alias("sends"),
        count_if(is_type(CONSUME)).alias("deliveries"),
    )
    return flows.filter("sends > 0").select(
        "correlation_id",
        col("origin.topic").alias("origin_topic"),
        col("origin.trace_ts").alias("started_at"),
        "ended_at",
        "sends",
        "deliveries",
        millis_between("origin.trace_ts", "ended_at").alias("end_to_end_ms"),
    )


def summarize_routes(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize flow counts and durations by route, the sequence of topics a flow passes through."""
    sort_columns = ["record_ts", *OFFSET_KEYS]
    bucketed = with_range_bucket(
        materialize(get_correlated_messages(messages, rules)),
        ["correlation_id"],
        sort_columns,
    )

    # Reduce each bucket to a route segment first, so no task has to collect all the messages of a long flow.
    topics = col("topics")
    topic_changes = F.filter(
        topics, lambda topic, index: ~topic.eqNullSafe(get(topics, index - 1))
    )
    route_suffix = array_join(
        array_prepend(F.slice(topic_changes, 2, size(topics)), ""), " > "
    )
    segment = struct(
        "piece",
        topics[0].alias("first"),
        element_at(topics, -1).alias("last"),
        route_suffix.alias("onward"),
    )
    buckets = bucketed.groupBy("correlation_id", "piece").agg(
        sort_array(collect_list(struct(*sort_columns)))["topic"].alias("topics"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )

    def format_segment(segment: Column, index: Column) -> Column:
        prefix = when(index == 0, segment.first).when(
            segment.first == get("legs", index - 1).last, ""
        )
        return concat(
            prefix.otherwise(concat(lit(" > "), segment.first)), segment.onward
        )

    flows = buckets.groupBy("correlation_id").agg(
        sort_array(collect_list(segment)).alias("legs"),
        F.sum(size(topics)).alias("messages"),
        millis_between(F.min("first_ts"), F.max("last_ts")).alias("span_ms"),
    )
    flows = flows.withColumn("route", array_join(transform("legs", format_segment), ""))
    return flows.groupBy("route").agg(
        count("*").alias("flows"),
        F.sum("messages").alias("messages"),
        avg("span_ms").alias("avg_span_ms"),
        F.max("span_ms").alias("max_span_ms"),
    )


def build_lineage(
    traces: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each message's parent, root and depth in its lineage tree, across all topics.

    A message's parent is the latest earlier message in the same flow that its producer consumed.
    """
    forest = materialize(
        _find_parents(
            traces,
            materialize(get_correlated_messages(messages, rules.for_all_topics())),
        )
    )
    roots = forest.filter("parent IS NULL").selectExpr(
        "*", "node AS root", "0 AS depth"
    )

    def flatten_offset_key(struct_name: str) -> list[Column]:
        suffixes = ("topic", "partition_no", "offset")
        return [
            col(struct_name)[column].alias(f"{struct_name}_{suffix}")
            for column, suffix in zip(OFFSET_KEYS, suffixes)
        ]

    nodes = union_all(roots, find_roots(forest.filter("parent IS NOT NULL")))
    return nodes.select(
        "node.*", *flatten_offset_key("parent"), *flatten_offset_key("root"), "depth"
    )


def _find_parents(traces: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the offset keys of each stored message (``node``) and its ``parent``."""
    keyed_traces = materialize(
        get_traces_with_offset_keys(traces, ACK, CONSUME).select(
            "trace_type", *OFFSET_KEYS, *EVENT_TIME_ORDER, "client_id"
        )
    )
    stored_at = unix_micros("record_ts")
    consumers = materialize(
        keyed_traces.filter(is_type(CONSUME) & isnotnull("client_id"))
        .select(*OFFSET_KEYS, "client_id")
        .distinct()
    )
    candidates = salted_join(
        consumers, messages, OFFSET_KEYS, "inner", by=["client_id"]
    ).withColumn("at", stored_at)
    produced = messages.join(_get_producers(keyed_traces), OFFSET_KEYS, "left").select(
        struct(*OFFSET_KEYS).alias("node"),
        "correlation_id",
        col("producer_id").alias("client_id"),
        (stored_at - 1).alias("at"),
    )
    latest = agg_cumulative(F.max, struct("at", struct(*OFFSET_KEYS).alias("place")))
    matches = aggregate_as_of(
        produced, candidates, ["correlation_id", "client_id"], "at", latest=latest
    )
    return matches.selectExpr("node", "latest.place AS parent")


def compute_topic_reachability(traces: DataFrame) -> DataFrame:
    """Return each reachable topic pair with its minimum hop count and whether the two are in a cycle.

    There is an edge between two topics when a client consumes from one and then sends to the other with the same
    correlation id.
    """
    join_keys = ["client_id", "correlation_id"]
    topic_activity = materialize(
        deduplicate_traces(traces, SEND, CONSUME)
        .dropna(subset=[*join_keys, "topic"])
        .groupBy(*join_keys, "topic")
        .agg(
            F.min(when(is_type(CONSUME), col("trace_ts"))).alias("first_read"),
            F.max(when(is_type(SEND), col("trace_ts"))).alias("last_sent"),
        )
    )
    # With one row per client, correlation id and topic, join fan-out is bounded by topic count regardless of traffic.
    sources = topic_activity.filter("first_read IS NOT NULL").selectExpr(
        *join_keys, "topic AS source", "first_read"
    )
    targets = topic_activity.filter("last_sent IS NOT NULL").selectExpr(
        *join_keys, "topic AS target", "last_sent"
    )
    paths = shortest_hops(
        sources.join(targets, join_keys).filter("last_sent >= first_read")
    )
    reverse_paths = paths.selectExpr(
        "target AS source", "source AS target", "true AS in_loop"
    )
    return paths.join(reverse_paths, ["source", "target"], "left").selectExpr(
        "source AS source_topic",
        "target AS target_topic",
        "hops",
        "coalesce(in_loop, false) AS in_loop",
    )


def stitch_flows(
    traces: DataFrame, messages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group correlation ids that share an offset key into connected components, each labeled by its smallest id."""
    occurrences = union_all(
        get_traces_with_offset_keys(traces, CONSUME),
        select_message_metadata(messages, rules.for_all_topics()),
    )
    ids_by_offset = materialize(
        occurrences.filter("correlation_id IS NOT NULL")
        .select(*OFFSET_KEYS, "correlation_id")
        .distinct()
    )

    # Linking each id to the smallest id at its offset key gives the same components as linking all pairs.
    min_ids = (
        ids_by_offset.groupBy(*OFFSET_KEYS)
        .agg(F.min("correlation_id").alias("b"), count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = salted_join(
        ids_by_offset, min_ids, OFFSET_KEYS, "inner", by=["correlation_id"]
    ).withColumnRenamed("correlation_id", "a")
    non_root_ids = connected_components(edges).toDF("correlation_id", "flow_id")
    flow_sizes = non_root_ids.groupBy("flow_id").agg(
        (count("*") + 1).alias("flow_size")
    )
    flow_members = union_all(
        salted_join(
            non_root_ids, flow_sizes, ["flow_id"], "inner", by=["correlation_id"]
        ),
        flow_sizes.withColumn("correlation_id", col("flow_id")),
    )
    all_ids = ids_by_offset.select("correlation_id").distinct()
    return all_ids.join(flow_members, "correlation_id", "left").selectExpr(
        "correlation_id",
        "coalesce(flow_id, correlation_id) AS flow_id",
        "coalesce(flow_size, 1) AS flow_size",
    )
