"""Parse the grant list and build an access control list (ACL) document for each object."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    from_json,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    upper,
    when,
)

from landfall.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    materialize_range_slices,
    with_running_aggregates,
)

_OBJECT_KEY = ["object_name"]
# Sorting by kind puts groups before users, since "group" < "user".
_GRANT_SORT_COLUMNS = ["kind", "principal", "permission_level"]


def explode_grants(object_grants: DataFrame) -> DataFrame:
    """Explode the grant list into rows of ``object_name``, ``kind``, ``principal`` and ``permission``.

    Grants without a principal are dropped. If a grant names both a user and a group, the user takes precedence.
    """
    grants = object_grants.select("object_name", inline("permissions"))
    return grants.select("object_name", *_principal_columns(), "permission").dropna(
        subset=["principal"]
    )


def permission_level(permission: Column) -> Column:
    """Uppercase a permission. It is not trimmed or validated, since only the enforcing system knows all levels."""
    return upper(permission)


def get_valid_grants(object_grants: DataFrame) -> DataFrame:
    """Return the distinct ``(object_name, kind, principal, permission_level)`` grants with no null fields."""
    return _explode_grants_with_level(object_grants).distinct()


def build_access_lists(object_grants: DataFrame) -> DataFrame:
    """Return the valid grants, each with its zero-based ``position`` in the object's ACL document."""
    grants = materialize_range_slices(
        get_valid_grants(object_grants), _OBJECT_KEY, _GRANT_SORT_COLUMNS
    )
    return with_running_aggregates(
        grants,
        _OBJECT_KEY,
        _GRANT_SORT_COLUMNS,
        position=RunningAggregate(F.sum, lit(1)),
    ).fillna({"position": 0})


def build_acl_documents(object_grants: DataFrame) -> DataFrame:
    """Build ``grant_count`` and ``acl_json`` per object. Grants are sorted groups first, then by name and level."""
    return grants_to_documents(_explode_grants_with_level(object_grants))


def grants_to_documents(grants: DataFrame) -> DataFrame:
    """Build ACL documents from rows with the ``get_valid_grants`` schema. Duplicates share a partition and count once.

    An object with many grants spans several range partitions, which are sorted and serialized in parallel. Only the
    final concatenation of JSON fragments runs in a single task, which is unavoidable when producing one value.
    """
    grants = grants.repartitionByRange(*_OBJECT_KEY, *_GRANT_SORT_COLUMNS).distinct()
    grants = grants.withColumns(
        {SLICE_COLUMN: spark_partition_id(), "text": _grant_json()}
    )
    fragments = grants.groupBy(*_OBJECT_KEY, SLICE_COLUMN).agg(
        count("*").alias("grants"), _concat_sorted_texts(_GRANT_SORT_COLUMNS)
    )
    return fragments.groupBy(_OBJECT_KEY).agg(
        F.sum("grants").alias("grant_count"),
        concat(
            lit('{"access_control_list":['),
            _concat_sorted_texts([SLICE_COLUMN]),
            lit("]}"),
        ).alias("acl_json"),
    )


def documents_to_grants(documents: DataFrame) -> DataFrame:
    """Parse ACL documents into rows with the ``get_valid_grants`` schema."""
    schema = "access_control_list array<struct<user_name string, group_name string, permission_level string>>"
    acl_entries = documents.select(
        "object_name", inline(from_json("acl_json", schema)["access_control_list"])
    )
    return acl_entries.select("object_name", *_principal_columns(), "permission_level")


def _principal_columns() -> tuple[Column, Column]:
    kind = when(col("user_name").isNotNull(), "user").otherwise("group")
    return kind.alias("kind"), coalesce("user_name", "group_name").alias("principal")


def _explode_grants_with_level(object_grants: DataFrame) -> DataFrame:
    grants = explode_grants(object_grants).dropna(subset=["object_name", "permission"])
    return grants.withColumn(
        "permission_level", permission_level(col("permission"))
    ).drop("permission")


def _grant_json() -> Column:
    name_columns = (
        when(col("kind") == kind, col("principal")).alias(f"{kind}_name")
        for kind in ("user", "group")
    )
    return to_json(
        struct(*name_columns, "permission_level"), {"ignoreNullFields": "true"}
    )


def _concat_sorted_texts(sort_columns: Sequence[str]) -> Column:
    return array_join(
        sort_array(collect_list(struct(*sort_columns, "text")))["text"], ","
    ).alias("text")
