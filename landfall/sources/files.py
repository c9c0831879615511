"""File-based source tables and SQL queries over them."""

from collections.abc import Mapping
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from landfall.errors import SourceError
from landfall.functions.columns import quoted
from landfall.settings import Settings
from landfall.storage import Location
from landfall.tables.bronze import BronzeTable
from landfall.tables.formats import FILE_FORMATS


class FileTable(Settings):
    """A source table backed by files in a single format or by another bronze table.

    ``columns`` is a DDL schema for files with no embedded schema. ``where`` is a Spark SQL predicate that filters the
    job's input, for example to replay an export as of an earlier date.
    """

    path: str
    format: Literal["parquet", "orc", "json", "avro", "bronze"] = "parquet"
    columns: str | None = None
    where: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. Raise ``SourceError`` if the path has no data in this format."""
        if self.format == "bronze":
            df = BronzeTable(spark, self.path).read()
        else:
            provider, options = FILE_FORMATS[self.format]
            try:
                df = spark.read.load(self.path, provider, self.columns, **options)
            except (AnalysisException, Py4JJavaError) as error:
                raise SourceError(
                    f"no {self.format} data can be read at {self.path}"
                ) from error
        return df.filter(self.where) if self.where else df


def query_files(
    spark: SparkSession, tables: Mapping[str, FileTable], sql: str
) -> DataFrame:
    """Run a SELECT over named file tables, without leaving temp views with those names in the session."""
    dataframes = {
        f"table_{index}": table.read(spark)
        for index, table in enumerate(tables.values())
    }
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{table_{index}}})"
        for index, name in enumerate(tables)
    )
    escaped_sql = sql.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_sql}\n)", **dataframes)


def infer_avro_schema(
    spark: SparkSession, folder: str, save_as: str | None = None
) -> StructType:
    """Infer the schema of the Avro files in a folder, optionally saving it as Spark schema JSON."""
    schema = FileTable(path=folder, format="avro").read(spark).schema
    if save_as:
        Location(spark, save_as).write_text(schema.json())
    return schema


def read_avro_writer_schema(file: Location) -> str:
    """Read the writer schema from an Avro file's header, for decoding messages written with the same schema."""
    avro = file.spark._jvm.org.apache.avro
    with file.open() as stream:
        return (
            avro.file.DataFileStream(stream, avro.generic.GenericDatumReader())
            .getSchema()
            .toString()
        )
