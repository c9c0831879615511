"""Row-level validation that quarantines invalid rows instead of dropping or loading them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, least, lit, nullif, when

from landfall.functions.columns import quoted_cols
from landfall.operators.joins import skew_join
from landfall.tables.bronze import BronzeTable
from landfall.tables.loads import WriteTransaction
from landfall.workspace import staged

FAULTS_COLUMN = "faults"


def flag_unmatched_keys(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true where all key columns are non-null and have no match in ``reference_df``."""
    reference_keys_df = reference_df.select(
        *quoted_cols(keys), lit(False).alias(flag_column)
    ).distinct()
    keys_not_null = least(
        lit(True), *(column.isNotNull() for column in quoted_cols(keys))
    )
    joined_df = skew_join(df, reference_keys_df, keys, "left")
    return joined_df.select(
        *quoted_cols(df.columns),
        coalesce(flag_column, keys_not_null).alias(flag_column)
    )


def apply_validation_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``faults``: the comma-separated names of violated rules (those whose condition is true), or null if valid."""
    violations = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    return df.withColumn(FAULTS_COLUMN, nullif(violations, lit("")))


def append_or_quarantine(
    validated_df: DataFrame,
    bronze: BronzeTable,
    quarantine: BronzeTable,
    step: WriteTransaction | None = None,
) -> None:
    """Append rows without ``faults`` to bronze, and the rest, with all their columns, to quarantine.

    The source is read only once, so each row is written to exactly one table even if the source changes concurrently.
    """
    with staged(validated_df) as (staged_df, _):
        quarantine.write(staged_df.filter(col(FAULTS_COLUMN).isNotNull()), step=step)
        bronze.write(
            staged_df.filter(col(FAULTS_COLUMN).isNull()).drop(FAULTS_COLUMN), step=step
        )
