"""Catalog registration and tags for bronze tables.

Each table is registered as a view over an external table on the current generation's files. The external table uses
partition discovery, so appends need no catalog update. Any other load switches the view in a single statement.
"""

import hashlib
import logging
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from landfall.frames import small_frame
from landfall.functions.columns import quoted, sql_text
from landfall.session import session_settings
from landfall.storage import escape_glob
from landfall.tables.bronze import BronzeTable
from landfall.tables.formats import FILE_FORMATS
from landfall.tables.loads import KIND_COLUMN, LOAD_COLUMN, Load

log = logging.getLogger(__name__)

# Spark reserves property names such as "owner", so tags are stored under a prefix.
TAG_PREFIX = "tag."
CHANGE_FEED_PROPERTY = "landfall.changeFeed"
PATH_PROPERTY = "landfall.path"
_FILES_SUFFIX = "__files_"


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
    )


class CatalogEntry:
    """A named table or view in the session catalog."""

    def __init__(self, spark: SparkSession, table: str, database: str = "default"):
        self.spark = spark
        self.name = f"{quoted(database)}.{quoted(table)}"
        self._state = spark._jsparkSession.sessionState()

    def exists(self) -> bool:
        return self._state.catalog().tableExists(self._identifier(self.name))

    def read(self) -> DataFrame:
        """Read the table or view registered under this name."""
        return self.spark.table(self.name)

    def properties(self) -> dict[str, str]:
        """Return the table properties, including the prefixed tags.

        They are read from the catalog metadata because ``SHOW TBLPROPERTIES`` redacts values that look like secrets.
        """
        java_properties = self.spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            self._metadata().properties()
        )
        return {
            key: java_properties[key]
            for key in java_properties
            if not key.startswith("view.")
        }

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update properties in a single statement."""
        if properties:
            object_type = "VIEW" if self._metadata().viewText().isDefined() else "TABLE"
            self.spark.sql(
                f"ALTER {object_type} {self.name} SET TBLPROPERTIES ({_format_properties(properties)})"
            )

    def tags(self) -> DataFrame:
        """Return the tags as ``tag_key`` and ``tag_value`` columns, excluding other table properties."""
        properties = self.properties().items()
        tags = [
            (key.removeprefix(TAG_PREFIX), value)
            for key, value in properties
            if key.startswith(TAG_PREFIX)
        ]
        return small_frame(self.spark, tags, "tag_key string, tag_value string")

    def set_tags(self, tags: Mapping[str, str]) -> None:
        """Add or update tags in a single statement. Other tags and properties are unchanged."""
        self.set_properties({TAG_PREFIX + key: value for key, value in tags.items()})

    def register(
        self,
        table: BronzeTable,
        tags: Mapping[str, str] | None = None,
        change_feed: bool | None = None,
    ) -> bool:
        """Register the table under this name, or sync the existing entry with its current data, schema and tags.

        Returns ``False`` without making changes if the name belongs to a different table or view.
        """
        load = table.current()
        desired_properties = {PATH_PROPERTY: table.location.path} | {
            TAG_PREFIX + key: value for key, value in (tags or {}).items()
        }
        if change_feed is not None:
            desired_properties[CHANGE_FEED_PROPERTY] = str(change_feed).lower()
        external_table = self._files_name(_hash_table_layout(table, load))
        # A later non-append load needs a new view definition, so filter it out until the table is registered again.
        visibility_predicate = (
            f"{LOAD_COLUMN} <= {load.last_non_append} OR {KIND_COLUMN} = 'append'"
        )
        query = load.select_sql(
            f"(SELECT * FROM {external_table} WHERE {visibility_predicate})"
        )
        if not self.exists():
            self._create_files_table(external_table, table, load)
            self.spark.sql(
                f"CREATE VIEW {self.name} TBLPROPERTIES ({_format_properties(desired_properties)}) AS {query}"
            )
            return True

        current_properties = self.properties()
        if current_properties.get(PATH_PROPERTY) != table.location.path:
            log.warning(
                "%s already names another table, so %s was not registered",
                self.name,
                table.location.path,
            )
            return False
        self.refresh(table)
        if (existing_query := self._metadata().viewText().get()) != query:
            self._create_files_table(external_table, table, load)
            self.spark.sql(f"ALTER VIEW {self.name} AS {query}")
            if (
                old_external_table := self._files_name(
                    re.search(rf"{_FILES_SUFFIX}(\w+)` WHERE", existing_query)[1]
                )
            ) != external_table:
                # The table is external, so dropping it does not delete any files.
                self.spark.sql(f"DROP TABLE IF EXISTS {old_external_table}")
        self.set_properties(
            dict(desired_properties.items() - current_properties.items())
        )
        return True

    def refresh(self, table: BronzeTable) -> None:
        """Invalidate this session's cached file listing so that appends become visible. Makes no metastore call."""
        external_table = self._files_name(_hash_table_layout(table, table.current()))
        self._state.catalog().invalidateCachedTable(self._identifier(external_table))

    def _identifier(self, name: str):
        return self._state.sqlParser().parseTableIdentifier(name)

    def _metadata(self):
        return self._state.catalog().getTableMetadata(self._identifier(self.name))

    def _files_name(self, layout_hash: str) -> str:
        return f"{self.name[:-1]}{_FILES_SUFFIX}{layout_hash}`"

    def _create_files_table(self, name: str, table: BronzeTable, load: Load) -> None:
        provider, options = FILE_FORMATS[load.file_format]
        options = {
            **options,
            "path": escape_glob(table.generation_folder(load.generation).path),
        }
        partition_by = ", ".join(
            map(quoted, [LOAD_COLUMN, KIND_COLUMN, *load.partition_by])
        )
        # A table created with this setting disabled does not track its partitions in the metastore.
        with session_settings(
            self.spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        ):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({load.stored_schema.toDDL()}, {KIND_COLUMN} STRING) "
                f"USING {provider} OPTIONS ({_format_properties(options)}) PARTITIONED BY ({partition_by})"
            )


def _hash_table_layout(table: BronzeTable, load: Load) -> str:
    layout = table.generation_folder(load.generation).path + load.stored_schema.json()
    return hashlib.sha256(layout.encode()).hexdigest()[:12]
