"""Co-occurrence and lead-lag analysis of pumps. Coins are keyed by `coin_code` only."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    size,
    sort_array,
    zeroifnull,
)

from crosswake.functions.clock import period_number
from crosswake.operators.graph import find_connected_components, page_rank
from crosswake.operators.overlap import (
    find_overlapping_pairs,
    find_minhash_pairs,
    mutual_containment_threshold,
    jaccard_threshold,
)
from crosswake.sources.scratch import materialize

MIN_SHARED_SLOTS = 3
MIN_SHARE = Fraction(1, 4)

_PAIR_NAMES = {
    "id_a": "coin_a",
    "id_b": "coin_b",
    "size_a": "slots_a",
    "size_b": "slots_b",
    "shared": "shared_slots",
}


def pump_slots(pumps: DataFrame) -> DataFrame:
    """Return distinct (coin code, pump slot) pairs as columns `id` and `element`."""
    slot = period_number("created_time").alias("element")
    valid_pumps = pumps.filter("coin_code IS NOT NULL")
    return valid_pumps.select(col("coin_code").alias("id"), slot).distinct()


def _jaccard_similarity() -> Column:
    return col("shared") / (col("size_a") + col("size_b") - col("shared"))


def co_pumping_pairs(
    pumps: DataFrame,
    min_similarity: Fraction = MIN_SHARE,
    min_shared: int = MIN_SHARED_SLOTS,
) -> DataFrame:
    """Find the exact set of coin pairs whose pump slots meet the Jaccard and overlap thresholds."""
    pairs = find_overlapping_pairs(
        pump_slots(pumps), None, jaccard_threshold(min_similarity), min_shared
    )
    return pairs.withColumn("similarity", _jaccard_similarity()).withColumnsRenamed(
        _PAIR_NAMES
    )


def find_co_pumping_pairs_approx(
    pumps: DataFrame, min_similarity: float = 0.25, min_slots: int = 5
) -> DataFrame:
    """Find strongly co-pumping pairs with MinHash. A few may be missed; similarities are exact."""
    return (
        find_minhash_pairs(pump_slots(pumps), min_slots)
        .withColumn("similarity", _jaccard_similarity())
        .filter(col("similarity") >= min_similarity)
        .drop("shared")
        .withColumnsRenamed(_PAIR_NAMES)
    )


def co_pump_groups(
    pumps: DataFrame,
    min_similarity: Fraction = MIN_SHARE,
    min_shared: int = MIN_SHARED_SLOTS,
) -> DataFrame:
    """Group coins into connected components of the co-pumping graph.

    Coins with identical slot sets have the same neighbors. They are collapsed into one
    representative, so the pairs among them are counted without being enumerated.
    """
    coin_slots = materialize(
        pump_slots(pumps)
        .groupBy(col("id").alias("coin_code"))
        .agg(sort_array(collect_list("element")).alias("slots"))
        .filter(size("slots") >= min_shared)
    )
    representatives = materialize(
        coin_slots.groupBy("slots").agg(
            F.min("coin_code").alias("id"), count("*").alias("twins")
        )
    )
    exploded_slots = representatives.select("id", explode("slots").alias("element"))
    edges = materialize(
        find_overlapping_pairs(
            exploded_slots, None, jaccard_threshold(min_similarity), min_shared
        ).select(col("id_a").alias("source"), col("id_b").alias("target"))
    )
    external_degrees = (
        edges.select(expr("stack(2, source, target, target, source) AS (own, id)"))
        .join(representatives, "id")
        .groupBy(col("own").alias("id"))
        .agg(F.sum("twins").alias("outside"))
    )
    grouped = (
        representatives.join(external_degrees, "id", "left")
        .withColumn("partner_count", zeroifnull("outside") + col("twins") - 1)
        .filter("partner_count > 0")
        .join(
            find_connected_components(edges).withColumnRenamed("node", "id"),
            "id",
            "left",
        )
        .withColumn("group_code", coalesce("root", "id"))
    )
    group_sizes = grouped.groupBy("group_code").agg(F.sum("twins").alias("group_size"))
    return (
        coin_slots.join(grouped, "slots")
        .join(group_sizes, "group_code")
        .select("coin_code", "group_code", "group_size", "partner_count")
    )


def rank_pump_leaders(
    pumps: DataFrame,
    min_share: Fraction = MIN_SHARE,
    min_shared: int = MIN_SHARED_SLOTS,
) -> DataFrame:
    """Rank coins by PageRank, with an edge from B to A if B often pumps one slot after A."""
    slots = pump_slots(pumps)
    next_slots = slots.withColumn("element", col("element") + 1)
    lead_lag_pairs = find_overlapping_pairs(
        slots, next_slots, mutual_containment_threshold(min_share), min_shared
    )
    edges = lead_lag_pairs.filter("id_a <> id_b").select(
        col("id_a").alias("source"),
        col("id_b").alias("target"),
        col("shared").alias("weight"),
    )
    return page_rank(edges).withColumnsRenamed(
        {"node": "coin_code", "in_degree": "follower_count"}
    )
