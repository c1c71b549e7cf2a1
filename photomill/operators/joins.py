"""A lookup join that tolerates skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup_table(
    df: DataFrame, lookup_table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_table`` with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits skewed partitions across tasks. Skew handling only applies when both sides
    come directly from a shuffle and nothing downstream relies on the join's partitioning, which
    rules out a plain join adjacent to an aggregation on the same key. A null-safe join is
    partitioned on different expressions than such an aggregation, so it always qualifies. Null
    keys match each other.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_table.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
