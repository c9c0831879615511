from datetime import datetime
from decimal import Decimal

import pytest

from landfall.errors import SourceError
from landfall.plans.avro_files import SCHEMA_FILE, load_avro_folder
from landfall.sources.registry import parse_schema
from landfall.tables.bronze import BronzeTable
from landfall.tables.formats import FILE_FORMATS
from tests.support import assert_rows_equal


def test_load_infers_saves_and_applies_schema(spark, frame, tmp_path):
    rows = [
        ("é", Decimal("1.50"), datetime(2025, 3, 9, 2, 30, 0, 1)),
        ("", None, None),
        (None, None, None),
    ]
    source_df = frame(rows, "note string, price decimal(12,2), changed timestamp_ntz")
    source_df.write.save(f"{tmp_path}/files", FILE_FORMATS["avro"].provider)
    table = BronzeTable(spark, f"{tmp_path}/table")
    load_avro_folder(spark, f"{tmp_path}/files", table)
    assert (
        parse_schema((tmp_path / "table" / SCHEMA_FILE).read_text())
        == table.read().schema
        == source_df.schema
    )
    assert_rows_equal(table.read(), rows)


@pytest.mark.parametrize("files", [[], ["notes.txt"]])
def test_folder_without_avro_data_raises(spark, tmp_path, files):
    (tmp_path / "files").mkdir()
    for name in files:
        (tmp_path / "files" / name).write_text("no Avro here")
    with pytest.raises(SourceError, match="no avro data"):
        load_avro_folder(
            spark, f"{tmp_path}/files", BronzeTable(spark, f"{tmp_path}/table")
        )
    assert not (tmp_path / "table").exists()
