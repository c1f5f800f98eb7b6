"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from pairmill.llm.lanes import KeySalter
from pairmill.llm.staging import staged

LINKS_PER_TASK = 500_000


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label an in-memory graph by repeatedly linking each root to its smallest adjacent root and compressing paths."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "label": nodes[root]})


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for ``edges`` that fit in one task. The label is the component's smallest node."""
    return staged(
        edges.coalesce(1).mapInArrow(_label_partition, "node long, label long"),
        "labels",
    )


def _label_components(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    """Return ``node, label`` for the staged ``edges``. Two nodes share a label if and only if they are connected."""
    neighbours = edges.select(explode(array("a", "b")).alias("node"), "a", "b")
    hub_candidates = (
        struct(xxhash64(endpoint, lit(depth)).alias("draw"), col(endpoint).alias("hub"))
        for endpoint in "ab"
    )
    hubs = neighbours.groupBy("node").agg(
        F.min(least(*hub_candidates))["hub"].alias("hub"), count("*").alias("count")
    )
    hubs = staged(hubs, "hubs")
    node_salter = KeySalter(hubs.select("node", "count"), links_per_task)
    edges = edges.withColumn("link", xxhash64("a", "b"))
    for endpoint, other_endpoint in ("ab", "ba"):
        edges_with_hub = node_salter.join(
            edges.withColumnRenamed(endpoint, "node"),
            hubs.drop("count"),
            spread_by=["link"],
        )
        edges = edges_with_hub.select(
            col("hub").alias(endpoint), other_endpoint, "link"
        )
    contracted = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    contracted = staged(contracted, "contracted")
    fits_in_task = contracted.count() <= links_per_task
    hub_labels = (
        _label_in_single_task(contracted)
        if fits_in_task
        else _label_components(contracted, links_per_task, depth + 1)
    ).toDF("hub", "label")
    labelled = KeySalter(hubs.groupBy("hub").count(), links_per_task).join(
        hubs, hub_labels, "left", spread_by=["node"]
    )
    return staged(
        labelled.select("node", coalesce("label", "hub").alias("label")), "labels"
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``node, component`` for every node in ``edges (a, b)``. A component's id is its smallest node.

    Each pass contracts every node into the neighbour with the lowest hash, which removes a constant fraction of
    the nodes regardless of graph shape. To handle skew, a hub's edges are aggregated before the shuffle and salted
    in joins. Once at most ``links_per_task`` edges remain, they are labelled in a single task.
    ``edges`` is read several times, so it should be materialized.
    """
    edges = edges.select("a", "b")
    if edges.count() <= links_per_task:
        return _label_in_single_task(edges).withColumnRenamed("label", "component")
    labels = _label_components(edges, links_per_task, 0)
    component_ids = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("count")
    )
    component_ids = staged(component_ids, "component-names")
    label_salter = KeySalter(component_ids.select("label", "count"), links_per_task)
    return label_salter.join(
        labels, component_ids.drop("count"), spread_by=["node"]
    ).select("node", "component")
