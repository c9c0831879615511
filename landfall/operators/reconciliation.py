"""Reconciliation of a target table against its source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count, count_if, struct

from landfall.functions.columns import quoted_cols


def reconcile(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Count each side's rows per partition, and those ``missing``, ``extra`` or ``differing`` in the target.

    Keys must be unique on each side. Comparisons are null-safe, and a row that changed partition is counted in both.
    """
    join_keys = [*partition_by, *key]
    attributes = struct(
        *quoted_cols(name for name in source_df.columns if name not in join_keys)
    )

    def to_key_value(df: DataFrame, value_alias: str) -> DataFrame:
        return df.select(
            struct(*quoted_cols(join_keys)).alias("place"),
            attributes.alias(value_alias),
        )

    joined_df = to_key_value(source_df, "in_source").join(
        to_key_value(target_df, "in_copy"), "place", "full"
    )
    source_values = col("in_source")
    target_values = col("in_copy")
    return joined_df.groupBy(
        *(col("place")[name].alias(name) for name in partition_by)
    ).agg(
        count(source_values).alias("source_rows"),
        count(target_values).alias("bronze_rows"),
        count_if(target_values.isNull()).alias("missing"),
        count_if(source_values.isNull()).alias("extra"),
        count_if(source_values != target_values).alias("differing"),
        bool_and(source_values.eqNullSafe(target_values)).alias("in_sync"),
    )
