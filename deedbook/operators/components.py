"""Connected components of a graph stored as an edge list (`links`).

Implements the alternating large-star / small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, and long chains shrink geometrically. The
small-star step is extended to merge all nodes connected within a task's batch of edges, which also
serves as a map-side combiner for high-degree nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators.joins import get_hot_key_threshold, lookup_join
from deedbook.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Given (node, parent) edges, return each node with the smallest node in its component as `parent`.

    The smallest node of a component has no row of its own. A component drops out of the loop as soon as it
    converges to a single star, so a few long chains do not force all the other edges to be reprocessed.
    """
    links = _apply_small_star(links.select("node", "parent"))
    converged = []
    while not (unfinished := _find_unconverged_parents(links)).isEmpty():
        converged.append(lookup_join(links, unfinished, ["parent"], "left_anti"))
        links = _apply_small_star(_large_stars(links, unfinished))
    return (
        materialize(reduce(DataFrame.unionByName, converged, links))
        if converged
        else links
    )


def _find_unconverged_parents(links: DataFrame) -> DataFrame:
    """Return the parents whose component is not yet a single star, each with its own smallest parent, if any.

    These are the internal nodes (nodes with a parent and at least one other edge) and their parents.
    """
    internal_nodes = (
        links.selectExpr("stack(2, node, parent, parent, NULL) AS (node, above)")
        .groupBy("node")
        .agg(F.min("above").alias("grandparent"), F.count("*").alias("links"))
        .filter("grandparent IS NOT NULL AND links > 1")
    )
    parents = links.join(internal_nodes, "node").selectExpr(
        "stack(2, node, grandparent, parent, NULL) AS (parent, grandparent)"
    )
    return materialize(
        parents.groupBy("parent").agg(F.min("grandparent").alias("grandparent"))
    )


def _large_stars(links: DataFrame, unfinished: DataFrame) -> DataFrame:
    """Apply the large-star step: repoint each unconverged edge to its parent's smallest parent, if there is one."""
    return lookup_join(links, unfinished, ["parent"]).selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _apply_small_star(links: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its smaller neighbours to the smallest of them."""
    merge = partial(_merge_batches, batch_links=max(2, get_hot_key_threshold(links)))
    # Sort for determinism, so that a retried task forms the same batches and emits the same edges.
    combined = links.sortWithinPartitions("node", "parent").mapInArrow(
        merge, links.schema
    )
    return materialize(
        combined.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge, links.schema)
    )


def _merge_batches(
    batches: Iterable[pa.RecordBatch], batch_links: int
) -> Iterator[pa.RecordBatch]:
    """Merge components in batches of about `batch_links` edges.

    The last node's edge is carried over to the next merge, so with sorted input each node ends up with one
    parent even if its edges span two batches.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= batch_links:
            merged = _merge_components(pending)
            last_index = max(len(merged) - 1, 0)
            yield merged.slice(0, last_index)
            pending = [merged.slice(last_index)]
    if pending:
        yield _merge_components(pending)


def _merge_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Collapse the edges into one star per component using union-find, sorted by node."""
    links = pa.Table.from_batches(batches)
    nodes = (
        pa.chunked_array(links["node"].chunks + links["parent"].chunks).unique().sort()
    )
    src, dst = (
        pc.index_in(links[column], nodes).to_numpy() for column in ("node", "parent")
    )
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], schema=links.schema
    )
