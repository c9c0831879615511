"""Profiling and ingestion of a folder of Avro files with an unknown schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from landfall.operators.profiling import profile_columns
from landfall.sources.files import FileTable, infer_avro_schema
from landfall.tables.bronze import BronzeTable, Load

SCHEMA_FILE = "_source_schema.json"


def describe_avro_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the profile and ``column_type`` of each column found in the Avro files."""
    df = FileTable(path=folder, format="avro").read(spark)
    column_types = map_from_arrays(
        lit(df.columns), lit([column_type for _, column_type in df.dtypes])
    )
    return profile_columns(df).withColumn(
        "column_type", column_types[col("column_name")]
    )


def load_avro_folder(
    spark: SparkSession, folder: str, table: BronzeTable, mode: str = "append"
) -> Load | None:
    """Infer the schema from the files, save it as JSON in the table's folder, and write all rows to the table."""
    schema = infer_avro_schema(
        spark, folder, save_as=f"{table.location.path}/{SCHEMA_FILE}"
    )
    return table.write(
        FileTable(path=folder, format="avro", columns=schema.toDDL()).read(spark), mode
    )
