"""Payload decoding and dead-letter queue settings for message streams."""

from typing import Literal, Self

from pydantic import Field, model_validator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    length,
    lit,
    struct,
    when,
)

from landfall.errors import SourceError
from landfall.functions.avro_payloads import (
    SchemaVersion,
    decode_avro,
    decode_framed_avro,
)
from landfall.functions.json_payloads import (
    PAYLOAD_COLUMN,
    TYPE_MISMATCH_COLUMN,
    decode_json,
    decode_utf8,
)
from landfall.settings import Settings
from landfall.sources.files import FileTable, read_avro_writer_schema
from landfall.sources.registry import (
    fetch_subject_versions,
    parse_schema,
    read_subject_versions,
)
from landfall.storage import Location


class PayloadFormat(Settings):
    """The message format and its schema, given inline, in a file, or as a ``subject`` in a registry table or service.

    JSON accepts DDL or Spark schema JSON. Avro accepts an Avro schema, or a sample ``.avro`` data file as
    ``schema_file``. ``keep`` lists the record columns to write alongside the payload fields.
    """

    format: Literal["json", "avro", "framed_avro", "text"]
    schema_text: str | None = Field(None, alias="schema")
    schema_file: str | None = None
    registry: FileTable | None = None
    registry_url: str | None = None
    subject: str | None = None
    keep: list[str] = []

    @model_validator(mode="after")
    def _check(self) -> Self:
        if self.format != "text":
            self.require_one_of(
                "schema_text", "schema_file", "registry", "registry_url"
            )
        elif self.schema_text or self.schema_file or self.subject:
            raise ValueError("format text takes no schema")
        if bool(self.registry or self.registry_url) != bool(self.subject):
            raise ValueError("set both a registry and a subject, or neither")
        if self.format == "framed_avro" and not self.subject:
            raise ValueError("format framed_avro needs a registry")
        if self.schema_file and self.schema_file.endswith(".py"):
            raise ValueError(
                "schema_file is read, not executed; save the schema as DDL or with StructType.json()"
            )
        return self

    def decode(self, df: DataFrame) -> DataFrame:
        """Load the schema once and add the ``payload`` struct, which is null for messages that cannot be decoded."""
        spark = df.sparkSession
        match self.format:
            case "json":
                return decode_json(df, parse_schema(self._schema(spark)))
            case "avro":
                return decode_avro(df, self._schema(spark))
            case "framed_avro":
                return decode_framed_avro(df, self._versions(spark))
        return df.withColumn(
            PAYLOAD_COLUMN, struct(decode_utf8(col("msg_value")).alias("payload"))
        )

    def _versions(self, spark: SparkSession) -> list[SchemaVersion]:
        if self.registry_url:
            return fetch_subject_versions(self.registry_url, self.subject)
        return read_subject_versions(self.registry.read(spark), self.subject)

    def _schema(self, spark: SparkSession) -> str:
        if not self.schema_file:
            return self.schema_text or self._versions(spark)[-1].schema_text
        file = Location(spark, self.schema_file)
        if not file.exists():
            raise SourceError(f"there is no schema file at {file.path}")
        if file.is_folder():
            return "".join((file / part).read_text() for part in file.glob("part-*"))
        return (
            read_avro_writer_schema(file)
            if file.path.endswith(".avro")
            else file.read_text()
        )


class DeadLetterQueue(Settings):
    """Destination for invalid messages, which would otherwise be written with null fields.

    ``check_types`` lists the JSON fields to check for type mismatches. ``require`` maps each required field to the
    rejection reason recorded when it is null.
    """

    path: str = Field(min_length=1)
    check_types: list[str] = []
    require: dict[str, str] = {}

    def reason(self, payload: PayloadFormat) -> Column:
        """Return the first rejection reason for a decoded record, or null if it is valid."""
        reasons = [
            when(coalesce(length("msg_value"), lit(0)) == 0, "no_value"),
            (
                col("fault")
                if payload.format == "framed_avro"
                else when(col(PAYLOAD_COLUMN).isNull(), "malformed")
            ),
        ]
        if self.check_types:
            reasons.append(
                when(
                    arrays_overlap(TYPE_MISMATCH_COLUMN, lit(self.check_types)),
                    "wrong_type",
                )
            )
        reasons += (
            when(col(PAYLOAD_COLUMN)[name].isNull(), reason)
            for name, reason in self.require.items()
        )
        return coalesce(*reasons)
