"""Set similarity joins that avoid enumerating every pair with a common element.

Inputs have one row per distinct (`id`, `element`), where `element` is a bigint. Each set is
collected into one array, so set sizes must be bounded (for example, a coin's time slots). An
element's frequency (`holders`, the number of sets containing it) may be arbitrarily large.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_min,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from crosswake.operators.frames import repartition_by_keys, union_all
from crosswake.sources.scratch import materialize

# Number of 64-bit words in each set's bitmap sketch, used to prune pairs during the join.
SKETCH_WORDS = 16

# Skewed join keys are salted into buckets (tiles) of roughly this many sets.
TILE_SETS = 2048

# Maximum element frequency at which comparing all sets containing the element is still cheap.
CROWD_SETS = 64

# Maps two set sizes to the minimum required intersection size.
OverlapThreshold = Callable[[Column, Column], Column]


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    return call_function(
        "div", count * ratio.numerator + ratio.denominator - 1, lit(ratio.denominator)
    )


def mutual_containment_threshold(ratio: Fraction) -> OverlapThreshold:
    """Return a threshold requiring the intersection to cover at least `ratio` of each set."""
    return lambda size_a, size_b: _ceil_fraction(greatest(size_a, size_b), ratio)


def jaccard_threshold(ratio: Fraction) -> OverlapThreshold:
    """Return a threshold requiring a Jaccard similarity of at least `ratio`."""
    return lambda size_a, size_b: greatest(
        _ceil_fraction(size_a + size_b, ratio / (1 + ratio)),
        mutual_containment_threshold(ratio)(size_a, size_b),
    )


def find_overlapping_pairs(
    left: DataFrame,
    right: DataFrame | None,
    threshold: OverlapThreshold,
    min_overlap: int = 1,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return exactly the pairs that meet `threshold`, as id_a, id_b, size_a, size_b and shared.

    If `right` is None, `left` is self-joined and `id_a` is the smaller ID.

    A set that must share t elements is joined on all but its t - 1 most frequent ones, so very
    common elements generate no candidates (prefix filtering; Bayardo et al., 2007). The smaller
    set in a pair can use a shorter prefix, since the other set is at least as large. Pairs that
    match on a prefix element are pruned using an overlap upper bound from their bitmap sketches
    (Sandes et al., 2020), and the remaining candidates are verified against their full arrays.
    """

    def get_required_overlap(size_a: Column, size_b: Column) -> Column:
        return greatest(threshold(size_a, size_b), lit(min_overlap))

    frequencies = left.groupBy("element").agg(F.count("*").alias("holders"))
    suffix_length = get_required_overlap(col("size"), lit(0)) - 1
    sets_a = _summarise_sets(left, frequencies, suffix_length)
    sets_b = (
        sets_a if right is None else _summarise_sets(right, frequencies, suffix_length)
    )

    common_bits = [
        bit_count(col("sketch_a")[n].bitwiseAND(col("sketch_b")[n]))
        for n in range(SKETCH_WORDS)
    ]
    overlap_upper_bound = reduce(add, common_bits) + least("unseen_a", "unseen_b")
    required_overlap = get_required_overlap(col("size_a"), col("size_b"))
    smaller_set_suffix_length = get_required_overlap(col("size"), col("size")) - 1

    def build_prefix_index(sets: DataFrame, smaller_set_pass: int) -> DataFrame:
        """Explode set prefixes for each join pass (`turn`).

        Pass 0 pairs a smaller `a` with a larger `b`. Pass 1 is the reverse; self-joins skip it.
        """
        return union_all(
            _explode_prefixes(
                sets,
                smaller_set_suffix_length if n == smaller_set_pass else suffix_length,
                n,
            )
            for n in range(1 if right is None else 2)
        )

    a_is_smaller = struct("size_a", "id_a") < struct("size_b", "id_b")
    is_eligible = (a_is_smaller == (col("turn_a") == 0)) & (
        least("size_a", "size_b") >= required_overlap
    )
    prefix_matches = _meet(
        build_prefix_index(sets_a, 0), build_prefix_index(sets_b, 1), tile_sets, "turn"
    ).filter(is_eligible & (overlap_upper_bound >= required_overlap))

    # Any overlap beyond the prefix matches must lie in one side's suffix.
    min_prefix_matches = required_overlap - greatest("held_back_a", "held_back_b")
    candidates = (
        prefix_matches.groupBy("id_a", "id_b", min_prefix_matches.alias("to_meet"))
        .count()
        .filter(col("count") >= col("to_meet"))
    )
    if right is None:
        ordered_ids = least("id_a", "id_b").alias("id_a"), greatest(
            "id_a", "id_b"
        ).alias("id_b")
        candidates = candidates.select(*ordered_ids)
    return _count_shared_elements(candidates, sets_a, sets_b).filter(
        col("shared") >= required_overlap
    )


def find_minhash_pairs(
    members: DataFrame,
    min_size: int,
    target: Fraction = Fraction(2, 5),
    num_bands: int = 80,
    hashes_per_band: int = 3,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Find candidate pairs using MinHash LSH and return their exact sizes and overlap.

    The result includes nearly all pairs with similarity of at least `target`, and some below it.
    A pair with Jaccard similarity s collides in at least one band with a probability of about
    1 - (1 - s ** hashes_per_band) ** num_bands: by default 99% at 0.4 and 1% at 0.05. The hash
    functions are fixed, so results are deterministic.

    Frequent elements that are too few to reach `target` on their own must not generate
    candidates, so bands that select only those elements are dropped. So are bands whose hashes
    all select the same element. The first rule only affects pairs that share frequent elements,
    so sets containing any are also searched exactly. Recall for their pairs is 100% at or above
    `target`, and lower than the formula predicts below it.
    """
    frequencies = members.groupBy("element").agg(F.count("*").alias("holders"))
    sets = _summarise_sets(
        members, frequencies, _ceil_fraction(col("size"), target) - 1
    )
    sets = sets.filter(col("size") >= min_size)
    in_prefix = col("place") < col("size") - col("held_back")
    is_selective = (in_prefix | (col("entry.holders") <= CROWD_SETS)).alias(
        "is_telling"
    )
    hashes = [xxhash64("element", "band", lit(n)) for n in range(hashes_per_band)]
    minhash_elements = [min_by("element", hash_expr) for hash_expr in hashes]
    any_selective = reduce(
        or_, (min_by("is_telling", hash_expr) for hash_expr in hashes)
    )
    signatures = materialize(
        repartition_by_keys(sets, "id")
        .select("id", "size", "held_back", posexplode("ranked").alias("place", "entry"))
        .select("id", "size", "entry.element", is_selective)
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("id", "size", "band")
        .agg(array(*minhash_elements).alias("picks"), any_selective.alias("is_telling"))
        .filter(col("is_telling") & (array_min("picks") < array_max("picks")))
        .select("id", "size", xxhash64("band", "picks").alias("element"))
    )
    collisions = (
        signatures.groupBy("element")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    buckets = signatures.join(collisions, "element")
    size_filter = least("size_a", "size_b") >= mutual_containment_threshold(target)(
        "size_a", "size_b"
    )
    candidates = (
        _meet(buckets, buckets, tile_sets).filter("id_a < id_b").filter(size_filter)
    )
    frequent_element_sets = sets.filter(array_max("ranked.holders") > CROWD_SETS)
    frequent_element_sets = frequent_element_sets.select(
        "id", explode("elements").alias("element")
    )
    exact_pairs = find_overlapping_pairs(
        frequent_element_sets, None, jaccard_threshold(target), tile_sets=tile_sets
    )
    candidates = union_all(
        pairs.select("id_a", "id_b") for pairs in (candidates, exact_pairs)
    )
    return _count_shared_elements(candidates.distinct(), sets, sets)


def _summarise_sets(
    members: DataFrame, frequencies: DataFrame, held_back: Column
) -> DataFrame:
    """Aggregate each set into a bitmap sketch and an array sorted by ascending frequency.

    `unseen` counts the elements lost to sketch collisions. `held_back` is the length of the
    suffix excluded by prefix filtering.
    """
    bit_position = pmod(xxhash64("element"), 64 * SKETCH_WORDS).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("place") % 64)
    words = [
        bit_or(when(shiftright("place", 6) == n, bit_mask).otherwise(0))
        for n in range(SKETCH_WORDS)
    ]
    bits_set = aggregate("sketch", lit(0), lambda acc, word: acc + bit_count(word))
    sort_key = struct(zeroifnull("holders").alias("holders"), "element")
    return materialize(
        members.join(frequencies, "element", "left")
        .withColumn("place", bit_position)
        .groupBy("id")
        .agg(
            sort_array(collect_list(sort_key)).alias("ranked"),
            array(*words).alias("sketch"),
        )
        .withColumn("size", size("ranked").cast("long"))
        .withColumns({"unseen": col("size") - bits_set, "held_back": held_back})
        .filter(col("size") > col("held_back"))
    ).withColumn("elements", col("ranked.element"))


def _explode_prefixes(sets: DataFrame, held_back: Column, turn: int) -> DataFrame:
    sets = sets.withColumns({"held_back": held_back, "turn": lit(turn)})
    prefix = F.slice("ranked", 1, (col("size") - col("held_back")).cast("int"))
    return (
        sets.select("*", inline(prefix))
        .filter("holders > 0")
        .drop("ranked", "elements")
    )


def _add_column_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    return rows.toDF(*(f"{name}_{suffix}" for name in rows.columns))


def _meet(
    side_a: DataFrame, side_b: DataFrame, tile_sets: int, *keys: str
) -> DataFrame:
    """Join on `element` and `keys`, salting frequent elements to spread them across tasks."""
    num_salts = ceil(col("holders") / tile_sets)
    side_a = side_a.withColumn("tile", pmod(xxhash64("id"), num_salts))
    side_a = repartition_by_keys(side_a, "element", "tile", *keys)
    side_b = side_b.withColumn("tile", explode(sequence(lit(0), num_salts - 1)))
    return _add_column_suffix(side_a, "a").join(
        _add_column_suffix(side_b, "b"),
        [col(f"{key}_a") == col(f"{key}_b") for key in ("element", "tile", *keys)],
    )


def _count_shared_elements(
    candidates: DataFrame, sets_a: DataFrame, sets_b: DataFrame
) -> DataFrame:
    intersection_size = size(array_intersect("elements_a", "elements_b")).cast("long")
    return (
        repartition_by_keys(candidates, "id_a")
        .join(_add_column_suffix(sets_a.select("id", "size", "elements"), "a"), "id_a")
        .join(_add_column_suffix(sets_b.select("id", "size", "elements"), "b"), "id_b")
        .select("id_a", "id_b", "size_a", "size_b", intersection_size.alias("shared"))
    )
