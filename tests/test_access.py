"""All users, groups and grants in this module are synthetic test data."""

import hashlib
import json
from urllib.parse import unquote, unquote_plus

import pytest
from pyspark.sql.functions import count, count_distinct, lit

from landfall.access.acl import build_acl_documents
from landfall.access.directory import (
    Directory,
    get_effective_permissions,
    plan_sync_changes,
)
from landfall.access.offboarding import offboard
from landfall.access.publishing import AclStore, publish_acls
from landfall.access.reach import user_grants
from landfall.access.roles import mine_roles
from landfall.access.sync import DirectoryStore, apply_access_files
from landfall.errors import SourceError
from landfall.queries.access.grants import role_mining
from landfall.queries.inputs import SCHEMAS, read_directory, read_table
from landfall.session import session_settings
from landfall.sources.access_lists import (
    OBJECT_GRANTS_SCHEMA,
    DESIRED_USERS_SCHEMA,
    read_access_files,
)
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    get_data_file_mtimes,
    get_data_dir,
)

DESIRED_USERS = [
    ("ann@x.example", ["Staff", "Empty"]),
    ("new@x.example", ["Fresh", "Fresh"]),
    ("lone@x.example", None),
]


@pytest.fixture
def export(frame):
    users = [("u2", "ann@x.example"), ("u1", "ann@x.example"), ("u3", "bob@x.example")]
    groups = [("g1", "Staff", [("u1",), ("u3",)]), ("g2", "Empty", None)]
    return Directory.from_export(
        frame(users, "user_id string, user_name string"),
        frame(groups, SCHEMAS["directory_groups"]),
    )


@pytest.fixture
def wanted(frame):
    return frame(DESIRED_USERS, DESIRED_USERS_SCHEMA)


def collect_store_rows(store):
    return [
        sorted(df.collect(), key=str) for df in (*store.read(), store.outbox.read())
    ]


def test_sync_only_adds_missing_users_groups_and_memberships(
    spark, wanted, export, tmp_path
):
    store = DirectoryStore(spark, str(tmp_path))
    store.sync(wanted, export)
    assert_rows_equal(
        store.outbox.read().select("phase", "action", "email", "endpoint"),
        [
            (1, "create_user", "new@x.example", "Users"),
            (1, "create_user", "lone@x.example", "Users"),
            (1, "create_group", None, "Groups"),
            (2, "add_member", "ann@x.example", "Groups/g2"),
            (2, "add_member", "new@x.example", "Groups/bulkId:Fresh"),
        ],
    )
    synced = store.read()
    members_df = (
        synced.user_memberships()
        .join(synced.groups, "group_id")
        .select("group_name", "user_name")
    )
    existing_members = [("Staff", "ann@x.example"), ("Staff", "bob@x.example")]
    assert_rows_equal(
        members_df,
        [*existing_members, ("Empty", "ann@x.example"), ("Fresh", "new@x.example")],
    )
    assert synced.users.select("user_id").distinct().count() == 5
    assert plan_sync_changes(wanted, synced).isEmpty()


def test_sync_is_idempotent_and_recovers_from_interruption(
    spark, wanted, export, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    baseline = DirectoryStore(spark, f"{tmp_path}/a")
    interrupted = DirectoryStore(spark, f"{tmp_path}/b")
    baseline.sync(wanted, export)
    monkeypatch.setattr(interrupted.groups, "publish", raise_interrupted)
    with pytest.raises(InterruptedError):
        interrupted.sync(wanted, export)
    for _ in range(2):
        restarted = DirectoryStore(spark, f"{tmp_path}/b")
        restarted.sync(wanted, export)
        assert collect_store_rows(restarted) == collect_store_rows(baseline)


def test_sync_replaces_placeholders_with_ids_from_later_export(spark, frame, tmp_path):
    def make_export(users, groups):
        users = frame(users, "user_id string, user_name string")
        return Directory.from_export(users, frame(groups, SCHEMAS["directory_groups"]))

    store = DirectoryStore(spark, str(tmp_path))
    desired_df = frame([("new@x.example", ["Fresh"])], DESIRED_USERS_SCHEMA)
    store.sync(desired_df, make_export([], []))
    store.sync(
        desired_df, make_export([("u9", "new@x.example")], [("g9", "Fresh", [("u9",)])])
    )
    assert collect_store_rows(store) == [
        [("u9", "new@x.example", False)],
        [("g9", "Fresh", False)],
        [("g9", "u9", True)],
        [],
    ]


def test_one_invalid_access_file_aborts_sync_without_writing(spark, export, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "sound.yaml").write_text("users: [{email: ann@x.example}]")
    (tmp_path / "files" / "unsound.yaml").write_text("groups: [{nane: Staff}]")
    with pytest.raises(SourceError, match="unsound.yaml"):
        apply_access_files(spark, f"{tmp_path}/files", export, f"{tmp_path}/store")
    assert not (tmp_path / "store").exists()


def test_offboarding_revokes_memberships_and_grants_idempotently(
    spark, frame, export, tmp_path
):
    export = export._replace(users=export.users.withColumn("is_active", lit(True)))
    directory = DirectoryStore(spark, f"{tmp_path}/directory")
    acls = AclStore(spark, f"{tmp_path}/acls")
    desired_df = frame([("ann@x.example", None)], DESIRED_USERS_SCHEMA)
    directory.sync(desired_df, export)
    object_grants = [
        ("own", [("bob@x.example", None, "read")]),
        ("kept", [(None, "Staff", "read")]),
    ]
    acls.publish(frame(object_grants, OBJECT_GRANTS_SCHEMA))

    assert offboard(
        frame([(None, None)], DESIRED_USERS_SCHEMA), export, directory, acls
    ).isEmpty()
    changes_df = offboard(desired_df, export, directory, acls)
    assert_rows_equal(
        changes_df,
        [("group", "g1", "updated", 1, 1), ("object", "own", "withdrawn", 1, 0)],
    )
    assert offboard(desired_df, export, directory, acls).isEmpty()
    assert acls.fetch("own") is None
    request = directory.removals.read().first()
    assert json.loads(request.body)["Operations"] == [
        {"op": "remove", "path": 'members[value eq "u3"]'}
    ]


def test_dry_run_writes_only_the_outbox(spark, wanted, export, tmp_path):
    store = DirectoryStore(spark, str(tmp_path))
    store.plan(wanted, export)
    assert [folder.name for folder in tmp_path.iterdir()] == ["outbox"]
    body = store.outbox.read().filter("endpoint = 'Groups/g2'").first().body
    assert json.loads(body)["Operations"] == [
        {"op": "add", "path": "members", "value": [{"value": "u1"}]}
    ]


def test_resolves_effective_permissions_from_single_yaml_file(spark, tmp_path):
    file = tmp_path / "access.yml"
    file.write_text(
        "users: [{email: ann@x.example, groups: [Staff, 2025]}, {email: lone@x.example}]\n"
        "groups: [{name: Staff, permissions: [view]}, {name: 2025, permissions: [view, plan]}, {name: Idle}]"
    )
    permissions_df = get_effective_permissions(*read_access_files(spark, str(file)))
    assert_rows_equal(
        permissions_df,
        [("ann@x.example", "view", 2, "2025"), ("ann@x.example", "plan", 1, "2025")],
    )


def test_acl_document_spanning_many_partitions_is_complete_and_sorted(spark, frame):
    names = [f'ü"{number}' for number in range(200)]
    grants = [(name, "ignored", "straße") for name in names] + [
        (None, name, "Read") for name in names
    ]
    grants_df = frame(
        [
            ("hot", grants),
            ("hot", grants[::-1]),
            ("useless", [None, (None, None, "read")]),
        ],
        OBJECT_GRANTS_SCHEMA,
    )
    acl_entries = [
        {"group_name": name, "permission_level": "READ"} for name in sorted(names)
    ]
    acl_entries += [
        {"user_name": name, "permission_level": "STRASSE"} for name in sorted(names)
    ]
    document = json.dumps(
        {"access_control_list": acl_entries}, ensure_ascii=False, separators=(",", ":")
    )
    with session_settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(build_acl_documents(grants_df), [("hot", 400, document)])


def test_republish_updates_only_changed_documents(spark, frame, tmp_path):
    store = AclStore(spark, str(tmp_path), shards=1)
    initial = [("same", [("ann", None, "read")]), ("changed", [("ann", None, "read")])]
    store.publish(frame(initial, OBJECT_GRANTS_SCHEMA))
    original_rows = store.documents().filter("object_name = 'same'").collect()

    updated = [
        ("same", [("ann", None, "READ")]),
        ("changed", [("bob", None, "read")]),
        ("new", initial[0][1]),
    ]
    report_df = store.publish(frame(updated, OBJECT_GRANTS_SCHEMA))
    assert_rows_equal(
        report_df,
        [
            ("same", "unchanged", 1, 1),
            ("changed", "replaced", 1, 1),
            ("new", "created", 0, 1),
        ],
    )
    assert_rows_equal(store.documents().filter("object_name = 'same'"), original_rows)
    assert "bob" in store.fetch("changed")

    mtimes_before = get_data_file_mtimes(tmp_path)
    store.publish(frame(updated, OBJECT_GRANTS_SCHEMA))
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_revoking_last_grant_removes_acl_document(spark, frame, tmp_path):
    store = AclStore(spark, str(tmp_path))
    store.publish(
        frame(
            [(name, [("bob", None, "admin")]) for name in "abc"], OBJECT_GRANTS_SCHEMA
        )
    )
    assert store.publish(frame([], OBJECT_GRANTS_SCHEMA)).isEmpty()
    report_df = store.publish(
        frame([("a", [("bob", None, "admin")]), ("b", [])], OBJECT_GRANTS_SCHEMA)
    )
    assert_rows_equal(
        report_df,
        [("a", "unchanged", 1, 1), ("b", "withdrawn", 1, 0), ("c", "withdrawn", 1, 0)],
    )
    assert [store.fetch(name) is None for name in "abc"] == [False, True, True]


def test_fetch_and_export_handle_any_object_name_without_path_traversal(
    spark, frame, tmp_path
):
    escaped = ["../../up", "/root", "a b/é=%", ".."]
    hashed = ["", "é" * 200]
    store = AclStore(spark, f"{tmp_path}/store")
    store.publish(
        frame(
            [(name, [(name, None, "read")]) for name in escaped + hashed],
            OBJECT_GRANTS_SCHEMA,
        )
    )
    store.export(f"{tmp_path}/export")
    assert store.fetch("absent") is None
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["export", "store"]

    files = (tmp_path / "export").glob("*/part-*")
    exported = {
        unquote_plus(unquote(file.parent.name)): file.read_text().strip()
        for file in files
    }
    keys = escaped + [
        "@" + hashlib.sha256(name.encode()).hexdigest() for name in hashed
    ]
    assert exported == {
        f"object={key}": store.fetch(name)
        for key, name in zip(keys, escaped + hashed, strict=True)
    }


@pytest.mark.parametrize("text", [None, "", "- {object: [", "- {objekt: orders}"])
def test_missing_or_invalid_grant_list_publishes_nothing(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "grants.yaml").write_text(text)
    with pytest.raises(SourceError):
        publish_acls(spark, f"{tmp_path}/grants.yaml", f"{tmp_path}/store")
    assert not (tmp_path / "store").exists()


def test_empty_grant_list_publishes_nothing(spark, tmp_path):
    (tmp_path / "grants.yaml").write_text("[]")
    assert (
        publish_acls(spark, f"{tmp_path}/grants.yaml", f"{tmp_path}/store")
        .documents()
        .isEmpty()
    )
    assert not (tmp_path / "store").exists()


def test_role_mining_finds_seeded_roles_among_unrelated_grants(frame):
    seeded_roles = {("a", "b", "c"): range(6), ("d", "e"): range(6, 10)}
    grants = [
        (name, user)
        for names, user_ids in seeded_roles.items()
        for name in names
        for user in user_ids
    ]
    grants += [(f"own {user}", user) for user in range(12)]
    grants_df = frame(
        [(name, [(f"user {user}", None, "read")]) for name, user in grants],
        OBJECT_GRANTS_SCHEMA,
    )
    users_df = frame(
        [(f"u{user}", f"user {user}") for user in range(12)],
        "user_id string, user_name string",
    )
    groups_df = frame(
        [("g", "Analysts", [(f"u{user}",) for user in range(6)])],
        SCHEMAS["directory_groups"],
    )

    roles_df, replaced_grants_df = mine_roles(
        grants_df, Directory.from_export(users_df, groups_df)
    )
    assert_rows_equal(
        roles_df.drop("role_id"), [(6, 3, 15, "g", 1.0), (4, 2, 6, None, None)]
    )
    assert replaced_grants_df.count() == 6 * 3 + 4 * 2


def test_role_mining_finds_all_roles_despite_overlapping_users_and_common_grants(frame):
    # Each role has three users: one belongs to four roles, and the other two each have a different common grant first.
    members = {
        role: [f"busy {role // 4}", f"left {role}", f"right {role}"]
        for role in range(60)
    }
    grants = [
        (f"{role} {suffix}", user)
        for role, users in members.items()
        for user in users
        for suffix in "xyz"
    ]
    grants += [
        (f"common {side}", f"{side} {role}")
        for role in members
        for side in ("left", "right")
    ]
    grants_df = frame(
        [(name, [(user, None, "read")]) for name, user in grants], OBJECT_GRANTS_SCHEMA
    )
    users_df = frame(
        [(user, user) for user in {user for _, user in grants}],
        "user_id string, user_name string",
    )

    roles_df, replaced_grants_df = mine_roles(
        grants_df,
        Directory.from_export(users_df, frame([], SCHEMAS["directory_groups"])),
    )
    assert_rows_equal(
        roles_df.select("users", "entitlements"), [(3, 3)] * 60 + [(60, 1)] * 2
    )
    assert_rows_equal(replaced_grants_df.select("object_name", "user_id"), grants)


def test_mined_roles_grant_no_additional_access(spark):
    data_dir = get_data_dir("sf0.01")
    replaced_grants_df = role_mining(spark, data_dir)
    direct_grants_df = user_grants(
        read_table(spark, data_dir, "object_grants"), read_directory(spark, data_dir)
    )
    assert (
        replaced_grants_df.select(direct_grants_df.columns)
        .exceptAll(direct_grants_df)
        .isEmpty()
    )
    is_complete = count("*") == count_distinct("user_id") * count_distinct(
        "object_name", "permission_level"
    )
    assert {
        complete
        for _, complete in replaced_grants_df.groupBy("role_id")
        .agg(is_complete)
        .collect()
    } == {True}
