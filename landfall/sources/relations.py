"""Batch sources that read a table or query from a database or from files."""

import re
from typing import Self

from pydantic import model_validator
from pyspark.sql import DataFrame, SparkSession

from landfall.errors import SourceError
from landfall.operators.cursor import Watermark
from landfall.settings import Settings
from landfall.sources.files import FileTable, query_files
from landfall.sources.jdbc import JdbcSource
from landfall.storage import Location

# Matches SQL written for Spark's dbtable option, e.g. "(SELECT ...) AS q".
_ALIASED_SUBQUERY = re.compile(r"(\(.*\))\s*(?:as\s+)?\w+", re.DOTALL | re.IGNORECASE)


class Relation(Settings):
    """A batch source (``jdbc`` or ``files``) and the ``table``, ``query`` or ``query_file`` to read from it."""

    jdbc: JdbcSource | None = None
    files: dict[str, FileTable] = {}
    table: str | None = None
    query: str | None = None
    query_file: str | None = None

    @model_validator(mode="after")
    def _check(self) -> Self:
        self.require_one_of("jdbc", "files")
        self.require_one_of("table", "query", "query_file")
        if self.files and self.table and self.table not in self.files:
            raise ValueError(f"table {self.table} is not among files")
        return self

    def read(
        self,
        spark: SparkSession,
        *,
        past: Watermark | None = None,
        database_stamp: bool = False,
    ) -> DataFrame:
        """Read all rows, or only those above the watermark ``past``.

        The watermark is applied as a typed filter on the result, so it is safe to use with any query.
        """
        if self.jdbc:
            # The newline stops a trailing SQL comment from commenting out the closing parenthesis.
            relation = (
                _strip_subquery_alias(self.table)
                if self.table
                else f"({self.sql(spark)}\n)"
            )
            return self.jdbc.read(spark, relation, past=past, stamp=database_stamp)
        df = (
            self.files[self.table].read(spark)
            if self.table
            else query_files(spark, self.files, self.sql(spark))
        )
        return past.rows_above(df) if past else df

    def sql(self, spark: SparkSession) -> str:
        """Return the SQL text, normalized for use as a subquery."""
        query = self.query
        if self.query_file:
            file = Location(spark, self.query_file)
            query = file.read_text() if file.exists() else ""
        if not (query := query.strip().rstrip(";")):
            raise SourceError(
                f"{self.query_file or 'the query'} is missing or holds no SQL"
            )
        return f"SELECT * FROM {query}" if _ALIASED_SUBQUERY.fullmatch(query) else query


def _strip_subquery_alias(table: str) -> str:
    subquery_match = _ALIASED_SUBQUERY.fullmatch(table.strip())
    return subquery_match[1] if subquery_match else table
