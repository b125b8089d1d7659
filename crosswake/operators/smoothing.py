"""Compute exponential moving averages (EMAs) using window sums.

The recurrence `ema = decay * ema + (1 - decay) * value` unrolls into a running sum of values
weighted by `decay ** -step`. These weights would overflow over a long history, so the step counter
resets in each block, and the EMA carried into a block is computed from the final partial EMAs of
the preceding blocks. History is never truncated, so every earlier value contributes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    when,
    zeroifnull,
)

from crosswake.operators.frames import join_null_safe

# At the minimum span, the largest weight is 3 ** 512 (about 1e244), well within double range.
BLOCK_ROWS = 512


def with_exponential_means(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_column: str,
    spans: Mapping[str, int],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based `position` within each key and one EMA column per entry in `spans`.

    Each EMA is initialized to the key's first value and uses a smoothing factor of
    2 / (span + 1).
    """
    if min(spans.values()) < 2:
        raise ValueError("an exponential mean needs a span of at least 2")
    decay_factors = {name: (span - 1) / (span + 1) for name, span in spans.items()}
    position, step = col("position"), col("_step")
    intra_block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inter_block_window = Window.partitionBy(*keys).orderBy("_block")

    def compute_partial_ema(decay: float) -> Column:
        alpha = when(position == 1, 1.0).otherwise(1 - decay)
        return F.sum(alpha * col(value_column) * F.pow(decay, -step)).over(
            intra_block_window
        ) * F.pow(decay, step)

    def compute_carryover(name: str, decay: float) -> Column:
        block_end_emas = collect_list(name).over(inter_block_window)
        return aggregate(
            block_end_emas, lit(0.0), lambda acc, x: acc * decay**block_rows + x
        )

    partial_df = (
        df.withColumn(
            "position", row_number().over(Window.partitionBy(*keys).orderBy(order_by))
        )
        .withColumn("_block", floor((position - 1) / block_rows))
        .withColumn("_step", position - col("_block") * block_rows)
        .withColumns(
            {name: compute_partial_ema(decay) for name, decay in decay_factors.items()}
        )
    )
    carryover_df = partial_df.filter(step == block_rows).select(
        *keys,
        (col("_block") + 1).alias("_block"),
        *(
            compute_carryover(name, decay).alias(f"_inherited_{name}")
            for name, decay in decay_factors.items()
        ),
    )
    ema_columns = [
        (col(name) + zeroifnull(f"_inherited_{name}") * F.pow(decay, step)).alias(name)
        for name, decay in decay_factors.items()
    ]
    joined_df = join_null_safe(partial_df, carryover_df, [*keys, "_block"], "left")
    return joined_df.select(*df.columns, "position", *ema_columns)
