"""Graph algorithms whose iteration count is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hoptrail.operators.joins import salted_join, union_all
from hoptrail.session import materialize


def find_roots(children: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to each ``node`` of a forest that has a ``parent``.

    Roots are parents that aren't listed as nodes. Uses pointer jumping: in each iteration, an unresolved
    node takes over its current ancestor's pointer, which doubles the distance covered.
    """
    current = materialize(
        children.selectExpr(
            "node", "parent", "parent AS root", "1 AS depth", "false AS settled"
        )
    )
    resolved: list[DataFrame] = []
    while not (unresolved := current.filter("NOT settled")).isEmpty():
        ancestors = union_all(*resolved, current).selectExpr(
            "node AS root", "struct(root, depth, settled) AS above"
        )
        resolved.append(current.filter("settled"))
        updated = salted_join(
            unresolved, ancestors, ["root"], "left", by=["node"]
        ).selectExpr(
            "node",
            "parent",
            "coalesce(above.root, root) AS root",
            "depth + coalesce(above.depth, 0) AS depth",
            "coalesce(above.settled, true) AS settled",
        )
        current = materialize(updated)
    return union_all(*resolved, current).drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component, given undirected edges between ``a`` and ``b``.

    The result has ``node`` and ``label`` for every node that isn't its own label. Each iteration links
    nodes to their smallest neighbour and contracts the resulting trees into their roots.
    """
    edges = materialize(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )
    if edges.isEmpty():
        return edges.toDF("node", "label")

    children = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
    roots = find_roots(children).select("node", "root")
    # The larger endpoint of an edge always has a parent; the smaller one may be a root.
    partly_contracted = salted_join(
        edges, roots.toDF("a", "root_a"), ["a"], "inner", by=["b"]
    ).select("root_a", "b")
    contracted = salted_join(
        materialize(partly_contracted.distinct()),
        roots.toDF("b", "root_b"),
        ["b"],
        "left",
        by=["root_a"],
    )
    root_labels = connected_components(
        contracted.selectExpr("root_a AS a", "coalesce(root_b, b) AS b")
    )
    relabelled = salted_join(
        roots, root_labels.toDF("root", "label"), ["root"], "left", by=["node"]
    )
    return materialize(
        union_all(
            root_labels, relabelled.selectExpr("node", "coalesce(label, root) AS label")
        )
    )


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Compute the shortest directed path length, ``hops``, from each ``source`` to every reachable ``target``.

    Once all distances up to n are known, any longer shortest path starts with one of exactly n hops.
    """
    distances = materialize(
        edges.select("source", "target").distinct().withColumn("hops", lit(1))
    )
    max_hops = 1
    while not (frontier := distances.filter(col("hops") == max_hops)).isEmpty():
        prefixes = frontier.selectExpr("source", "target AS via")
        suffixes = distances.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        extended_paths = prefixes.join(suffixes, "via").drop("via")
        distances = materialize(
            union_all(distances, extended_paths)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
    return distances
