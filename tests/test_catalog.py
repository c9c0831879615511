from itertools import groupby

import pytest

from landfall.tables.bronze import BronzeTable
from landfall.tables.catalog import CHANGE_FEED_PROPERTY, CatalogEntry
from landfall.tables.compaction import compact
from landfall.tables.formats import FILE_FORMATS
from landfall.tables.merge import upsert
from tests.support import assert_rows_equal

SCHEMA = "id int, part string"


@pytest.fixture
def entry(spark, table_name):
    return CatalogEntry(spark, table_name)


@pytest.fixture
def table(spark, tmp_path):
    return BronzeTable(
        spark, f"{tmp_path}/table", partition_by=["part"], evolve_schema=True
    )


def test_register_tracks_appends_and_overwrites_with_special_partition_values(
    table, entry, frame
):
    rows = list(
        enumerate(
            [
                None,
                "a",
                "A",
                " a ",
                "x/y=%",
                "o'k\\",
                "${env:HOME}",
                "null",
                "007",
                "a+b",
                "%41",
            ]
        )
    )
    table.write(frame(rows[:3], SCHEMA))
    entry.register(table)
    table.write(frame(rows[3:], SCHEMA))
    entry.register(table)
    assert_rows_equal(entry.read(), rows)
    assert_rows_equal(table.read(), rows)

    table.write(frame([(20, "gone")], SCHEMA))
    table.write(frame([(21, "a")], SCHEMA), "overwrite")
    entry.register(table)
    assert_rows_equal(entry.read(), [(21, "a")])


def test_interrupted_registration_leaves_no_stale_rows(
    table, entry, frame, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    table.write(frame([(0, "a")], SCHEMA))
    entry.register(table)
    table.write(frame([(1, "a")], SCHEMA), "overwrite")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(entry, "set_properties", raise_interrupted)
        entry.register(table)
    table.write(frame([(2, "a")], SCHEMA), "overwrite")
    entry.register(table)
    assert_rows_equal(entry.read(), [(2, "a")])


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_every_format_can_be_registered(spark, entry, frame, tmp_path, file_format):
    table = BronzeTable(spark, f"{tmp_path}/a table", file_format=file_format)
    table.write(
        frame(
            [(1, "a")], "id int, `the part` string" if file_format != "avro" else SCHEMA
        )
    )
    entry.register(table)
    assert_rows_equal(entry.read(), [(1, "a")])


def test_register_adds_new_columns_and_nested_fields_to_catalog(table, entry, frame):
    table.write(frame([({"x": 1}, "a")], "place struct<x: int>, part string"))
    entry.register(table, {"owner": "ingest"})
    table.write(
        frame(
            [({"x": 2, "y": 3}, "b", "n")],
            "place struct<x: int, y: int>, part string, note string",
        )
    )
    entry.register(table)
    assert_rows_equal(
        entry.read().select("place", "part", "note"),
        [((1, None), "a", None), ((2, 3), "b", "n")],
    )
    assert_rows_equal(entry.tags(), [("owner", "ingest")])


def test_set_tags_preserves_special_characters_and_other_properties(
    table, entry, frame
):
    table.write(frame([(1, "a")], SCHEMA))
    entry.register(table, {"owner": "ingest", "stage": "raw"}, change_feed=True)
    entry.set_properties({"steward": "someone"})
    updated_tags = {
        "stage": "bronze",
        "it's": 'o\'k "\\n" ${env:HOME}\n',
        "location": "",
    }
    entry.set_tags(updated_tags)
    entry.set_tags({})
    assert_rows_equal(entry.tags(), {"owner": "ingest", **updated_tags}.items())
    assert {
        "steward": "someone",
        CHANGE_FEED_PROPERTY: "true",
    }.items() <= entry.properties().items()


def test_register_skips_name_used_by_another_table(
    spark, table, entry, frame, tmp_path
):
    other_table = BronzeTable(spark, f"{tmp_path}/other")
    for i, bronze_table in enumerate([other_table, table]):
        bronze_table.write(frame([(i, "a")], SCHEMA))
    assert entry.register(other_table)
    assert not entry.register(table, {"owner": "ingest"})
    assert_rows_equal(entry.read(), [(0, "a")])
    assert entry.tags().isEmpty()


def test_tags_resembling_secrets_are_not_redacted(spark, entry, frame, tmp_path):
    table = BronzeTable(spark, f"{tmp_path}/hourly_tokens [1]")
    table.write(frame([(1, "a")], SCHEMA))
    tags = {"classification": "secret", "team": "token-service", "docs_url": "wiki"}
    assert entry.register(table, tags) and entry.register(table)
    assert_rows_equal(entry.tags(), tags.items())
    assert_rows_equal(entry.read(), [(1, "a")])


def test_registration_is_atomic_for_catalog_readers(
    spark, table, entry, frame, monkeypatch
):
    def execute_and_snapshot(statement, execute_sql=spark.sql):
        result = execute_sql(statement)
        snapshots.append([row.asDict() for row in spark.table(entry.name).collect()])
        return result

    snapshots = []
    table.write(frame([(1, "a")], SCHEMA))
    entry.register(table)
    table.write(frame([(2, "b")], SCHEMA), "overwrite")
    monkeypatch.setattr(spark, "sql", execute_and_snapshot)
    entry.register(table)
    assert [rows for rows, _ in groupby(snapshots)] == [
        [{"id": 1, "part": "a"}],
        [{"id": 2, "part": "b"}],
    ]


def test_catalog_hides_compaction_and_upsert_until_reregistered(table, entry, frame):
    rows = [(i, "a") for i in range(8)]
    for batch in (rows[:4], rows[4:]):
        table.write(frame(batch, SCHEMA))
    for operation in (
        lambda: compact(table),
        lambda: upsert(table, frame([(0, "b")], SCHEMA), ["id"]),
    ):
        entry.register(table)
        assert operation()
        entry.spark.catalog.refreshTable(entry.name)
        entry.refresh(table)
        assert_rows_equal(entry.read(), rows)
    entry.register(table)
    assert_rows_equal(entry.read(), [(0, "b"), *rows[1:]])
