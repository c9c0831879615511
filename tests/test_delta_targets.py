"""Tests for Delta Lake targets. Parquet is substituted because the tests run without the Delta connector."""

import pytest
from pyspark.sql import functions as F

from landfall.plans.destinations import EMPTY_WRITE_RESULT, WriteBatch, DeltaDestination
from landfall.plans.spec import Target
from landfall.queries.loads.snapshots import transactional_retention
from landfall.tables.catalog import CatalogEntry
from landfall.tables.loads import WriteTransaction
from landfall.tables.retention import RetentionPolicy
from tests.support import get_data_file_mtimes


@pytest.fixture
def destination(spark, tmp_path, table_name):
    class ParquetBackedDestination(DeltaDestination):
        provider = "parquet"

        def version(self):
            return len(get_data_file_mtimes(tmp_path)) or None

    catalog = {"table": table_name, "tags": {"owner": "ingest"}, "change_feed": True}
    return ParquetBackedDestination(
        spark,
        Target(
            path=f"{tmp_path}/table", format="delta", mode="ignore", catalog=catalog
        ),
    )


def test_write_reports_metrics_and_skipped_write_does_not_block(spark, destination):
    batch = WriteBatch(
        spark.range(5), WriteTransaction("job", 1), measures={"peak": F.max("id")}
    )
    assert destination.mark("job", "id") is None
    write_result = destination.land(batch)
    assert (
        write_result.rows,
        write_result.notes["peak"],
        destination.mark("job", "id"),
    ) == (5, 4, "4")
    assert destination.land(batch) == EMPTY_WRITE_RESULT


def test_tags_change_feed_and_retention_become_table_properties(
    spark, destination, table_name
):
    destination.declare(spark.range(0).schema)
    (statement,) = destination.maintain(RetentionPolicy(hours=200)).pending
    assert (
        statement == f"VACUUM delta.`file:{destination.target.path}` RETAIN 200 HOURS"
    )
    assert CatalogEntry(spark, table_name).properties() == {
        "tag.owner": "ingest",
        "delta.enableChangeDataFeed": "true",
        "delta.deletedFileRetentionDuration": "interval 200 hours",
    }


def test_retention_reports_completion_or_rejection_reason(spark, odd_tables):
    reports = {
        row[:2]: row for row in transactional_retention(spark, odd_tables).collect()
    }
    assert (
        reports["parquet", "hours"].cleanup
        == reports["parquet", "versions"].cleanup
        == "done"
    )
    assert (
        reports["parquet", "hours"].stored_bytes
        < reports["parquet", "versions"].stored_bytes
    )
    assert "would have no effect" in reports["delta", "versions"].detail
