"""Find connected components of a duplicate graph without collecting a component into one task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least, lit

from crosswake.llm.arrays import columns
from crosswake.llm.batches import coalesce_batches
from crosswake.llm.frames import checkpoint

_STAR_SCHEMA = "node long, root long, at_home boolean, changed boolean"


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`left`, `right`) to its component's smallest node, `root`.

    Root nodes are omitted from the output. Each iteration partitions edges by their larger
    endpoint, contracts each task's edges into stars, and repoints every edge to its root's root
    (pointer jumping). Edges are keyed by root only in a join that Spark can split, so a very large
    star never lands in one task. Paths shrink geometrically, and there is no iteration limit.
    """
    edges = edges.select(
        greatest("left", "right").alias("node"),
        least("left", "right").alias("root"),
        lit(True).alias("changed"),
    ).mapInArrow(_contract_to_stars, _STAR_SCHEMA)
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        stars = checkpoint(
            by_node.mapInArrow(
                lambda batches: _contract_to_stars(batches, "node"), _STAR_SCHEMA
            )
        )
        if stars.filter("changed").isEmpty():
            return stars.select("node", "root")
        parents = stars.filter("at_home").selectExpr("node AS root", "root AS above")
        edges = stars.join(parents.hint("merge"), "root", "left").selectExpr(
            "node",
            "coalesce(above, root) AS root",
            "above IS NOT NULL OR NOT at_home AS changed",
        )


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to the union-find array `roots`; return each index's smallest connected index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_to_stars(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars, preserving connectivity.

    `at_home` flags nodes that were the larger endpoint of an input edge.
    """
    for batch in coalesce_batches(batches, *keys):
        larger, smaller, changed = columns(batch, "node", "root", "changed")
        nodes, endpoints = np.unique(
            np.concatenate([larger, smaller]), return_inverse=True
        )
        left, right = endpoints.reshape(2, -1)
        roots = nodes[union_components(np.arange(len(nodes)), left, right)]
        stars = {
            "node": nodes,
            "root": roots,
            "at_home": np.bincount(left, minlength=len(nodes)) > 0,
            "changed": np.full(len(nodes), changed.any()),
        }
        yield pa.record_batch(stars).filter(nodes != roots)
