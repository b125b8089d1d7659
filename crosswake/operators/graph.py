"""Connected components and PageRank over an edge table with `source` and `target` columns.

Each iteration uses aggregations and joins, without collecting adjacency lists. Iterations are
checkpointed to shared storage to truncate lineage and tolerate executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from crosswake.operators.frames import union_all
from crosswake.sources.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    Root nodes have no row of their own. Alternating large-star and small-star steps (Kiveris et
    al., 2014) flatten a chain in a logarithmic number of iterations. There is no iteration limit.
    """
    links = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    )
    links = materialize(links.distinct())
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's root with that root's own minimum root, if it has one."""
    grandparents = _min_root_per_node(links).withColumnRenamed("node", "root")
    return links.join(grandparents, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node, and all its other roots, to its minimum root."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        links.join(_min_root_per_node(links), "node")
        .select(relinked_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one link."""
    endpoints = links.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").isEmpty()


def page_rank(
    edges: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's `in_degree` and PageRank `score` after exactly `num_iterations` steps.

    Scores start uniform and propagate in proportion to edge `weight`. The remaining mass,
    including that of dangling nodes, teleports uniformly. The result is linear in the teleported
    mass, so it is enough to propagate one uniform vector and sum its iterations, weighted by
    their teleport factors. Each iteration contains only the nodes still receiving mass.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = materialize(
        edges.join(out_weights, "source").select(
            col("source").alias("node"),
            "target",
            (col("weight") / col("total") * damping).alias("flow"),
        )
    )
    nodes = (
        edges.select(posexplode(array("source", "target")).alias("arrives", "node"))
        .groupBy("node")
        .agg(F.sum("arrives").alias("in_degree"))
    )

    mass_vectors = [nodes.select("node", lit(1.0).alias("mass"))]
    while len(mass_vectors) <= num_iterations and not mass_vectors[-1].isEmpty():
        contributions = (
            mass_vectors[-1]
            .join(transitions, "node")
            .groupBy(col("target").alias("node"))
        )
        mass_vectors.append(
            materialize(
                contributions.agg(F.sum(col("mass") * col("flow")).alias("mass"))
            )
        )

    mass_history = union_all(
        df.withColumn("age", lit(age)) for age, df in enumerate(mass_vectors)
    )
    mass_by_age = dict(mass_history.groupBy("age").agg(F.sum("mass")).collect())
    factors = array(*map(lit, _compute_teleport_factors(mass_by_age, num_iterations)))
    scores = mass_history.groupBy("node").agg(
        F.sum(col("mass") * factors[col("age")]).alias("score")
    )
    return scores.join(nodes, "node")


def _compute_teleport_factors(
    mass_by_age: dict[int, float], num_iterations: int
) -> list[float]:
    """Return the per-node teleport mass that restores each iteration's total score to 1.

    The list is indexed by age, the number of iterations since that mass was added.
    """
    node_count = mass_by_age.get(0, 1.0)
    factors: list[float] = []
    for _ in range(num_iterations + 1):
        propagated_mass = sum(
            factor * mass_by_age.get(age, 0.0)
            for age, factor in enumerate(factors, start=1)
        )
        factors.insert(0, (1 - propagated_mass) / node_count)
    return factors
