"""Build the SCIM 2.0 requests (RFC 7643 and 7644) that apply changes to a directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

from landfall.functions.columns import alias_columns

# SCIM schema URNs for users, groups and patch requests.
USER_SCHEMA = "urn:ietf:params:scim:schemas:core:2.0:User"
GROUP_SCHEMA = "urn:ietf:params:scim:schemas:core:2.0:Group"
PATCH_SCHEMA = "urn:ietf:params:scim:api:messages:2.0:PatchOp"
# SCIM placeholder prefix for the id of a resource created by an earlier request.
PENDING_ID_PREFIX = "bulkId:"


def build_change_requests(changes: DataFrame) -> DataFrame:
    """Build the request ``endpoint`` and ``body`` for each change from ``plan_sync_changes``.

    Requests in ``phase`` 1 create users and groups and must be sent before those in phase 2, which add members.
    """
    email = col("email")
    group_name = col("group_name")
    add_op = struct(
        lit("add").alias("op"),
        lit("members").alias("path"),
        _values(_id_or_pending("user_id", email)).alias("value"),
    )
    return changes.select(
        "action",
        email,
        group_name,
        _case_by_action(
            create_user=lit("Users"),
            create_group=lit("Groups"),
            add_member=concat(lit("Groups/"), _id_or_pending("group_id", group_name)),
        ).alias("endpoint"),
        _case_by_action(
            create_user=_request_body(
                USER_SCHEMA, userName=email, emails=_values(email)
            ),
            create_group=_request_body(GROUP_SCHEMA, displayName=group_name),
            add_member=_request_body(PATCH_SCHEMA, Operations=array(add_op)),
        ).alias("body"),
        _case_by_action(
            create_user=lit(1), create_group=lit(1), add_member=lit(2)
        ).alias("phase"),
    )


def build_removal_requests(memberships: DataFrame) -> DataFrame:
    """Build the request ``endpoint`` and ``body`` to remove each ``member_id`` from its ``group_id``."""
    quoted_id = btrim(to_json(array("member_id")), lit("[]"))
    remove_op = struct(
        lit("remove").alias("op"),
        format_string("members[value eq %s]", quoted_id).alias("path"),
    )
    endpoint = concat(lit("Groups/"), "group_id")
    body = _request_body(PATCH_SCHEMA, Operations=array(remove_op))
    return memberships.select(
        "group_id", "member_id", endpoint.alias("endpoint"), body.alias("body")
    )


def _case_by_action(**cases: Column) -> Column:
    return coalesce(
        *(when(col("action") == action, value) for action, value in cases.items())
    )


def _request_body(schema: str, **fields: Column) -> Column:
    return to_json(struct(array(lit(schema)).alias("schemas"), *alias_columns(fields)))


def _values(value: Column) -> Column:
    return array(struct(value.alias("value")))


def _id_or_pending(id_column: str, name: Column) -> Column:
    return coalesce(id_column, concat(lit(PENDING_ID_PREFIX), name))
