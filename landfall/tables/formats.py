"""Supported table file formats and the options they need for lossless round trips."""

from typing import NamedTuple


class FileFormat(NamedTuple):
    """The data source provider and options passed to Spark's reader and writer."""

    provider: str
    options: dict[str, str]


FILE_FORMATS = {
    "parquet": FileFormat("parquet", {}),
    "orc": FileFormat("orc", {}),
    # Spark's default patterns would truncate timestamps to milliseconds.
    "json": FileFormat(
        "json",
        {
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        },
    ),
    # The class ships with Spark itself; the short name "avro" resolves only with the separate connector.
    "avro": FileFormat("org.apache.spark.sql.avro.AvroFileFormat", {}),
}
