"""JDBC read tests against a Derby database embedded in Spark's JVM. All credentials are fake."""

import uuid
from contextlib import closing
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from landfall.operators.cursor import Watermark
from landfall.plans.batch import run_batch
from landfall.plans.job_files import parse_job
from landfall.sources.relations import Relation
from landfall.tables.bronze import BronzeTable
from tests.support import assert_rows_equal, get_executed_plan

PASSWORD = "made-up-secret"
START = datetime(2025, 3, 9, 12)
ORDERS = [
    *(
        (
            n,
            date(2025, 3, n),
            START + timedelta(microseconds=n),
            Decimal(n) / 4,
            f"é {n} ",
        )
        for n in range(1, 25)
    ),
    (25, None, None, None, ""),
    (None, None, None, None, None),
]


class Derby:
    def __init__(self, spark):
        self.jvm = spark._jvm
        self.jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        self.settings = {
            "url": f"jdbc:derby:memory:{uuid.uuid4().hex}",
            "user": "app",
            "password": PASSWORD,
        }
        self.execute(
            "CREATE TABLE orders (id INT, placed DATE, changed TIMESTAMP, price DECIMAL(9,2), note CLOB)"
        )

    def insert(self, rows):
        def to_sql_literal(value):
            return (
                "NULL"
                if value is None
                else f"'{value}'" if isinstance(value, str | date) else str(value)
            )

        for row in rows:
            self.execute(
                f"INSERT INTO orders VALUES ({', '.join(map(to_sql_literal, row))})"
            )

    def execute(self, sql):
        with closing(
            self.jvm.java.sql.DriverManager.getConnection(
                f"{self.settings['url']};create=true"
            )
        ) as conn:
            conn.createStatement().execute(sql)

    def relation(self, query=None, **settings):
        return Relation(
            jdbc=self.settings | settings,
            query=query,
            table=None if query else "orders",
        )


@pytest.fixture(scope="module")
def derby(spark):
    database = Derby(spark)
    database.insert(ORDERS)
    return database


def count_rows_per_partition(df):
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize(
    ("split", "tasks"),
    [
        (None, 1),
        ({"column": "id", "ranges": 4}, 4),
        ({"column": "price", "ranges": 3}, 3),
        (
            {
                "column": "placed",
                "ranges": 3,
                "lower": date(2025, 3, 9),
                "upper": date(2025, 3, 15),
            },
            3,
        ),
        ({"column": "changed", "ranges": 3}, 3),
        ({"column": "id", "cuts": [20, 3, 3]}, 3),
        ({"column": "placed", "cuts": [date(2025, 3, 5)]}, 2),
        ({"column": "changed", "cuts": [START + timedelta(microseconds=9)]}, 2),
    ],
)
def test_partitioned_read_returns_each_row_exactly_once(spark, derby, split, tasks):
    df = derby.relation(split=split).read(spark)
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "date",
        "timestamp_ntz",
        "decimal(9,2)",
        "string",
    ]
    assert_rows_equal(df, ORDERS)
    assert len(count_rows_per_partition(df)) == tasks


@pytest.mark.parametrize("times_as_text", [None, True])
def test_watermark_filter_is_pushed_down_to_query_with_where_clause(
    spark, derby, times_as_text
):
    query = "SELECT id, changed FROM orders WHERE id < 3 OR id > 22 -- the ends"
    watermark = Watermark("changed", "2025-03-09T12:00:00.000001")
    df = derby.relation(query, times_as_text=times_as_text).read(spark, past=watermark)
    assert_rows_equal(df, [(n, START + timedelta(microseconds=n)) for n in (2, 23, 24)])
    assert "*GreaterThan(CHANGED" in get_executed_plan(df)


def test_partition_bounds_are_computed_from_incremental_rows_only(spark, derby):
    source = derby.relation(split={"column": "id", "ranges": 2})
    assert sorted(
        count_rows_per_partition(
            source.read(spark, past=Watermark("changed", "2025-03-09 12:00:00.000019"))
        )
    ) == [2, 3]
    assert source.read(spark, past=Watermark("id", "25")).isEmpty()


def test_rows_inserted_during_partitioned_read_are_deferred_to_next_run(spark):
    database = Derby(spark)
    database.insert(ORDERS[:4])
    df = database.relation(split={"column": "id", "cuts": [2]}).read(
        spark, past=Watermark("changed", str(START))
    )
    database.insert(ORDERS[4:5])
    assert_rows_equal(df, ORDERS[:4])


@pytest.mark.parametrize("key", ["table", "query"])
def test_aliased_subquery_is_accepted_as_table_or_query(spark, derby, key):
    source = Relation(
        jdbc=derby.settings, **{key: "(SELECT id FROM orders WHERE id = 7) AS seventh"}
    )
    assert_rows_equal(source.read(spark), [(7,)])


def test_ingestion_timestamp_matches_read_time(spark, derby):
    before_read = datetime.now() - timedelta(seconds=1)
    df = derby.relation().read(spark, database_stamp=True)
    assert df.dtypes[-1] == ("Ingested_At", "timestamp")
    assert all(before_read <= row.Ingested_At <= datetime.now() for row in df.collect())
    assert_rows_equal(df.drop("Ingested_At"), ORDERS)


def test_timestamps_and_watermarks_are_independent_of_jvm_time_zone(spark, derby):
    time_zone = spark._jvm.java.util.TimeZone
    original_zone = time_zone.getDefault()
    time_zone.setDefault(time_zone.getTimeZone("America/Los_Angeles"))
    try:
        df = derby.relation().read(
            spark, past=Watermark("changed", "2025-03-09 12:00:00.000023")
        )
        assert_rows_equal(
            df.select(col("changed").cast("string")), [("2025-03-09 12:00:00.000024",)]
        )
    finally:
        time_zone.setDefault(original_zone)


def test_incremental_loads_reproduce_source_without_persisting_credentials(
    spark, tmp_path
):
    database = Derby(spark)
    job = parse_job(
        {
            "name": "orders",
            "kind": "incremental",
            "source": {
                "jdbc": {**database.settings, "split": {"column": "id", "ranges": 2}},
                "table": "orders",
            },
            "cursor": {"column": "changed", "start": "2021-01-01T00:00:00"},
            "target": {
                "path": str(tmp_path),
                "partition_by": ["placed"],
                "stamp": "database",
            },
        }
    )
    for new_rows in ([], ORDERS[:4], ORDERS[4:7], []):
        database.insert(new_rows)
        assert run_batch(spark, job).rows_written == len(new_rows)
    assert_rows_equal(
        BronzeTable(spark, str(tmp_path)).read().drop("Ingested_At"), ORDERS[:7]
    )
    assert not any(
        PASSWORD.encode() in file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    )
