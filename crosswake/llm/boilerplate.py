"""Remove boilerplate lines that appear on many sites, such as cookie notices and share buttons.

Boilerplate is defined by the number of distinct sites a line appears on, regardless of how often
one site repeats it. Each task builds a HyperLogLog sketch of the sites per line hash and the
aggregation merges them, so even the most frequent line costs one small sketch per task. Exact
counts are computed only for lines whose estimate is close to the threshold.

Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage
returns. Blank lines are never boilerplate. Null sites are not counted, but their documents are
still cleaned. Null text stays null. Duplicate rows do not affect site counts and get the same
result. Long texts are not truncated, extra columns have no effect regardless of their names, and
empty input produces empty output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    broadcast,
    btrim,
    col,
    collect_set,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from crosswake.llm.arrays import from_lists, offsets_to_row_indices, to_lists
from crosswake.llm.frames import (
    join_by_document_key,
    checkpoint,
    document_key,
    unique_column_name,
)


@dataclass(frozen=True)
class BoilerplateRule:
    """A line is boilerplate if it appears with at least `min_sites` distinct values of `site`.

    With `count_copies_once`, documents with identical lines count toward a single site, so an
    article mirrored on many sites is not classified as boilerplate and removed from all of them.
    Up to `max_broadcast_lines` line hashes (8 bytes each) are broadcast; larger sets use a
    sort-merge join.
    """

    min_sites: int = 10
    site: str = "source"
    count_copies_once: bool = False
    sketch_bits: int = 10
    max_broadcast_lines: int = 4_000_000

    @property
    def doubtful_estimates(self) -> tuple[int, int]:
        """The bounds of the estimate range within six standard errors of the threshold."""
        margin = 6 * 1.04 / math.sqrt(2**self.sketch_bits)
        return math.floor(self.min_sites * (1 - margin)), math.ceil(
            self.min_sites * (1 + margin)
        )


def find_boilerplate_lines(
    documents: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return `line_hash` and `n_sites` per boilerplate line, with `is_exact` for exact counts."""
    pages = documents.select(
        col(rule.site).cast("string").alias("site"),
        array_distinct(array_compact(_line_hashes())).alias("hashes"),
    ).filter("site IS NOT NULL")
    pages = pages.withColumn("site", xxhash64("site"))
    if rule.count_copies_once:
        pages = pages.groupBy("hashes").agg(
            min_by("site", xxhash64("hashes", "site")).alias("site")
        )
    occurrences = checkpoint(pages).select("site", explode("hashes").alias("line_hash"))

    low, high = rule.doubtful_estimates
    estimate = hll_sketch_estimate(hll_sketch_agg("site", rule.sketch_bits))
    estimates = occurrences.groupBy("line_hash").agg(estimate.alias("n_sites"))
    estimates = checkpoint(estimates.filter(col("n_sites") >= low))
    borderline = estimates.filter(col("n_sites") <= high).select("line_hash")
    if borderline.count() <= rule.max_broadcast_lines:
        borderline = broadcast(borderline)
    else:
        # Deduplicate before the join to avoid skew from lines that a few sites repeat heavily.
        occurrences = occurrences.distinct()
        borderline = borderline.hint("merge")
    exact_counts = (
        occurrences.join(borderline, "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("n_sites"), lit(True).alias("is_exact"))
        .filter(col("n_sites") >= rule.min_sites)
    )
    approx_counts = estimates.filter(col("n_sites") > high).withColumn(
        "is_exact", lit(False)
    )
    return checkpoint(approx_counts.union(exact_counts))


def remove_boilerplate(
    documents: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove boilerplate lines from `text`, preserving all rows and columns."""
    positions_col = unique_column_name(documents, "removed")
    with_positions = _add_boilerplate_positions(documents, positions_col, rule)
    return with_positions.withColumn("text", _remove_lines_at(col(positions_col))).drop(
        positions_col
    )


def boilerplate_report(
    documents: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed` and the cleaned `text` for each row."""
    positions_col = unique_column_name(documents, "removed")
    return _add_boilerplate_positions(documents, positions_col, rule).select(
        "doc_id",
        zeroifnull(array_size(_split_lines())).cast("long").alias("n_lines"),
        zeroifnull(array_size(positions_col)).cast("long").alias("n_removed"),
        _remove_lines_at(col(positions_col)).alias("text"),
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hashes() -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(" \t\r")))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _add_boilerplate_positions(
    documents: DataFrame, output_col: str, rule: BoilerplateRule
) -> DataFrame:
    """Add the positions of each document's boilerplate lines as `output_col`."""
    boilerplate = find_boilerplate_lines(documents, rule).select("line_hash")
    if boilerplate.count() > rule.max_broadcast_lines:
        lines = documents.select(
            document_key().alias("document_key"), _line_hashes().alias("hashes")
        )
        positions = (
            lines.select(
                "document_key", posexplode("hashes").alias("position", "line_hash")
            )
            .join(boilerplate.hint("merge"), "line_hash")
            .groupBy("document_key")
            .agg(collect_set("position").alias("value"))
        )
        return join_by_document_key(documents, output_col, positions.hint("merge"))

    sorted_hashes = np.sort(boilerplate.toArrow()["line_hash"].to_numpy())
    hashes_bc = documents.sparkSession.sparkContext.broadcast(sorted_hashes)

    @arrow_udf("array<int>")
    def find_positions(hash_lists: pa.Array) -> pa.Array:
        hashes, offsets = from_lists(hash_lists)
        is_match = hashes_bc.value.searchsorted(
            hashes, "right"
        ) > hashes_bc.value.searchsorted(hashes)
        match_indices = np.flatnonzero(is_match)
        line_positions = (
            match_indices - offsets[offsets_to_row_indices(offsets)[match_indices]]
        )
        return to_lists(
            line_positions.astype(np.int32), match_indices.searchsorted(offsets)
        )

    return documents.withColumn(
        output_col, find_positions(transform(_line_hashes(), zeroifnull))
    )


def _remove_lines_at(positions: Column) -> Column:
    # Bind the lines as a lambda argument so the text is split once, not once per retained line.
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining, lambda position: lines[position]), "\n")

    cleaned_text = transform(array(_split_lines()), join_remaining_lines)[0]
    return when(array_size(positions) > 0, cleaned_text).otherwise(col("text"))
