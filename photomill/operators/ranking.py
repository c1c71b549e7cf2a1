"""Row numbers, ranks and running sums over groups of any size.

A window function processes each group in a single task. These operators instead range-partition
each group into blocks, apply the window within each block, and add the total of the preceding
blocks as an offset. The only window that spans a whole group processes one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from photomill.functions.draws import KeyedRandom
from photomill.session import get_parallelism

# Blocks are hash-partitioned across tasks, so several per task are needed to balance the load.
BLOCKS_PER_TASK = 4

# Range boundaries are embedded in the query plan, so their number is capped.
MAX_RANGES = 2048


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    block_id: Column,
    order_cols: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running sum and a group total, ``<name>_total``, for each of ``sum_exprs``.

    Rows are ordered by ``block_id``, then ``order_cols``. ``group_cols`` and ``block_id`` must not
    contain nulls.
    """
    block_keys = [*group_cols, "_block"]
    blocks_df = df.withColumn("_block", block_id)
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals_df = blocks_df.groupBy(block_keys).agg(
        *(F.sum(sum_exprs[name]).alias(name) for name in sum_exprs)
    )
    offsets_df = block_totals_df.select(
        *block_keys,
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(f"_{name}")
            for name in sum_exprs
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in sum_exprs),
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = blocks_df.withColumns(
        {name: F.sum(expr).over(block_window) for name, expr in sum_exprs.items()}
    )
    running_sums_df = local_sums_df.join(offsets_df, block_keys).withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in sum_exprs}
    )
    return running_sums_df.select(
        *df.columns, *sum_exprs, *(f"{name}_total" for name in sum_exprs)
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    block_id: Column,
    order_cols: Sequence[Column | str],
) -> DataFrame:
    """Add ``position``, the zero-based row number within the group, and ``group_size``."""
    numbered_df = with_running_sums(
        df, group_cols, block_id, order_cols, {"position": F.lit(1)}
    )
    numbered_df = numbered_df.withColumn("position", F.col("position") - 1)
    return numbered_df.withColumnRenamed("position_total", "group_size")


def with_random_row_numbers(
    df: DataFrame, group_cols: Sequence[str], key_col: str, rng: KeyedRandom
) -> DataFrame:
    """Number each group's rows in random order, using ``rng`` keyed on the unique ``key_col``."""
    randomized_df = df.withColumn("_draw", rng.unit())
    block_id = F.floor(F.col("_draw") * _get_num_blocks(df))
    return with_row_numbers(
        randomized_df, group_cols, block_id, ["_draw", key_col]
    ).drop("_draw")


def assign_range_block(df: DataFrame, value_col: str) -> Column:
    """Return a block ID that splits a numeric column into ascending ranges of similar row count.

    Scans the column once to estimate the range boundaries.
    """
    n_blocks = min(_get_num_blocks(df), MAX_RANGES)
    probabilities = [i / n_blocks for i in range(1, n_blocks)]
    bounds = sorted(set(df.approxQuantile(value_col, probabilities, 0.25 / n_blocks)))
    return search_sorted(
        F.lit(bounds).cast("array<double>"), F.col(value_col).cast("double")
    )


def search_sorted(bounds: Column, value: Column) -> Column:
    """Count the elements of ascending ``bounds`` that are <= ``value``, using binary search."""
    highest_bit = F.floor(F.log2(F.size(bounds) + 1)).cast("int")

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(bounds, candidate - 1) <= value, candidate).otherwise(count)

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), advance)


def rank_descending(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    block_id: Column,
    rank_col: str,
) -> DataFrame:
    """Return one row per group and distinct ``value_col``, with its rank in ``rank_col``.

    The rank is 1 plus the number of rows with a higher value. ``block_id`` must be non-decreasing
    in ``value_col``. Equal values are pre-aggregated, so ties add no ranking cost.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_tied"))
    cumulative_df = with_running_sums(
        counts_df,
        group_cols,
        -block_id,
        [F.desc(value_col)],
        {rank_col: F.col("_tied")},
    )
    return cumulative_df.select(
        *group_cols, value_col, (F.col(rank_col) - F.col("_tied") + 1).alias(rank_col)
    )


def _get_num_blocks(df: DataFrame) -> int:
    return BLOCKS_PER_TASK * get_parallelism(df.sparkSession)
