"""Publish ACL documents for the systems that enforce them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    current_timestamp,
    length,
    lit,
    pmod,
    sha2,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)

from landfall.access.acl import (
    build_acl_documents,
    grants_to_documents,
    documents_to_grants,
)
from landfall.frames import create_empty_df
from landfall.functions.columns import first_matching_label
from landfall.operators.joins import semi_join, anti_join
from landfall.sources.access_lists import read_object_grants
from landfall.tables.bronze import BronzeTable
from landfall.tables.merge import upsert
from landfall.workspace import materialize, materialize_with_metrics

_ACL_SCHEMA = (
    "object_name string, grant_count bigint, acl_json string, published_at timestamp"
)
# Folder names are limited to 255 bytes, and Spark escapes the percent signs in a URL-encoded key again.
_MAX_FOLDER_KEY_LENGTH = 140


class AclStore:
    """A table of published ACL documents, hash-partitioned by object name.

    Fetching a document scans one partition, and object names never appear in paths, so any name is safe. The number
    of ``shards`` must not change for the lifetime of a store.
    """

    def __init__(self, spark: SparkSession, path: str, shards: int = 16):
        self.shards = shards
        self._shard_column = f"shard_of_{shards}"
        self.table = BronzeTable(spark, path, partition_by=[self._shard_column])

    def documents(self) -> DataFrame:
        """Return all published documents: ``object_name``, ``grant_count``, ``acl_json`` and ``published_at``."""
        if not self.table.exists():
            return create_empty_df(self.table.spark, _ACL_SCHEMA)
        return self.table.read().drop(self._shard_column)

    def fetch(self, object_name: str) -> str | None:
        """Return an object's ACL document, or ``None`` if it has none."""
        if not self.table.exists():
            return None
        shard = self.table.read().filter(
            col(self._shard_column) == self._shard(lit(object_name))
        )
        row = shard.filter(col("object_name") == object_name).first()
        return row.acl_json if row else None

    def publish(self, object_grants: DataFrame) -> DataFrame:
        """Upsert new and changed documents, and delete those of objects with no valid grants in the grant list.

        Other documents are left unchanged. Returns the ``action``, ``grants_before`` and ``grants_after`` for each
        object. As a safeguard, an empty grant list is treated as bad input and changes nothing.
        """
        existing = self.documents()
        if self.table.exists() and object_grants.isEmpty():
            existing = existing.limit(0)
        return self._bring_in_line(existing, build_acl_documents(object_grants))

    def revoke(self, users: DataFrame) -> DataFrame:
        """Remove the direct grants of each ``user_name`` from the published documents, deleting any left empty.

        Returns the number of grants ``removed`` and ``remaining`` in the store for each changed ``object_name``.
        """
        join_keys = ["kind", "principal"]
        revoked = users.select(lit("user"), "user_name").toDF(*join_keys)
        existing = self.documents()
        affected = materialize(
            semi_join(
                existing,
                semi_join(documents_to_grants(existing), revoked, join_keys),
                ["object_name"],
            )
        )
        changes = self._bring_in_line(
            affected,
            grants_to_documents(
                anti_join(documents_to_grants(affected), revoked, join_keys)
            ),
        )
        updated = changes.join(self.documents(), "object_name", "left").withColumn(
            "remaining", zeroifnull("grant_count")
        )
        return updated.select(
            "object_name",
            (col("grants_before") - col("remaining")).alias("removed"),
            "remaining",
        )

    def export(self, output_dir: str) -> None:
        """Export the documents to a new folder, each as a single text file under ``object=<key>``.

        The key is the URL-encoded object name. If that is empty or too long, it is ``@`` plus the name's SHA-256 hash.
        """
        encoded_name = url_encode("object_name")
        hashed_name = concat(lit("@"), sha2("object_name", 256))
        partition_key = when(
            length(encoded_name).between(1, _MAX_FOLDER_KEY_LENGTH), encoded_name
        ).otherwise(hashed_name)
        self.documents().select(
            partition_key.alias("object"), "acl_json"
        ).write.partitionBy("object").text(output_dir)

    def _bring_in_line(self, existing: DataFrame, desired: DataFrame) -> DataFrame:
        """Reconcile ``existing`` documents with ``desired`` ones, shuffling digests instead of the existing JSON."""
        digest = sha2("acl_json", 256)
        stored_digest = col("stored_digest")
        action = col("action")
        existing = existing.select(
            "object_name", "grant_count", digest.alias("stored_digest")
        )
        existing = existing.withColumnRenamed("grant_count", "grants_before")
        action_conditions = {
            "created": stored_digest.isNull(),
            "withdrawn": col("acl_json").isNull(),
            "replaced": stored_digest != digest,
            "unchanged": lit(True),
        }
        is_changed = action != "unchanged"
        diff = desired.join(existing, "object_name", "full").withColumn(
            "action", first_matching_label(action_conditions)
        )
        diff = diff.withColumn("acl_json", when(is_changed, col("acl_json"))).drop(
            "stored_digest"
        )
        diff, metrics = materialize_with_metrics(
            diff.fillna(0), changes=count_if(is_changed)
        )
        if metrics["changes"]:
            metadata_columns = {
                "published_at": current_timestamp(),
                self._shard_column: self._shard(col("object_name")),
            }
            changes = diff.filter(is_changed).withColumns(metadata_columns)
            merge_keys = [self._shard_column, "object_name"]
            upsert(
                self.table,
                changes,
                merge_keys,
                deleted=action == "withdrawn",
                drop=["action", "grants_before"],
            )
        return diff.select(
            "object_name",
            "action",
            "grants_before",
            col("grant_count").alias("grants_after"),
        )

    def _shard(self, object_name: Column) -> Column:
        return pmod(xxhash64(object_name), lit(self.shards))


def publish_acls(spark: SparkSession, grants_path: str, store_path: str) -> AclStore:
    """Publish ACLs from a grant list in a YAML file or Parquet table. Nothing is published if it cannot be read."""
    store = AclStore(spark, store_path)
    store.publish(read_object_grants(spark, grants_path))
    return store
