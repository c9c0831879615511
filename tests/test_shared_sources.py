import pytest

from landfall.plans.batch import run_batch, sharing_source
from landfall.plans.job_files import load_job
from landfall.queries.loads import JOBS_DIR
from landfall.queries.loads.snapshots import bronze_scan, write_format
from landfall.session import session_settings
from landfall.tables.bronze import BronzeTable
from tests.support import (
    SMALL_PARTITIONS_CONF,
    assert_rows_equal,
    get_data_file_mtimes,
    measure_shuffle_bytes,
)

FORMATS = ("parquet", "orc", "json")
EDGE_CASE_ROWS = [
    (1, "a", ""),
    (1, "a", ""),
    (None, None, None),
    (2, None, "null"),
    (2, "b", ' "é"\n'),
]


def build_copy_jobs(source_df, base_dir):
    source_df.write.parquet(f"{base_dir}/shipment_revisions.parquet")
    paths = {"data": str(base_dir), "lake": str(base_dir)}
    return [
        load_job(JOBS_DIR / "shipments_copy.yaml", file_format=file_format, **paths)
        for file_format in FORMATS
    ]


def test_writing_three_formats_shuffles_no_more_than_writing_one(spark, odd_tables):
    single_format_bytes = measure_shuffle_bytes(
        spark, lambda: bronze_scan(spark, odd_tables)
    )
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: write_format(spark, odd_tables))
        <= single_format_bytes
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_each_copy_job_writes_and_counts_all_rows(spark, frame, tmp_path, rows):
    jobs = build_copy_jobs(
        frame(rows, "id int, ship_date string, remarks string"), tmp_path
    )
    with sharing_source(spark, jobs[0]):
        assert [run_batch(spark, job).rows_written for job in jobs] == [
            len(rows)
        ] * len(jobs)
    for job in jobs:
        assert_rows_equal(BronzeTable(spark, job.target.path).read(), rows)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "IF(id % 500 = 0, 1, 0) AS ship_date"
    )
    jobs = build_copy_jobs(skewed_df, tmp_path)
    with session_settings(spark, SMALL_PARTITIONS_CONF), sharing_source(spark, jobs[0]):
        for job in jobs:
            run_batch(spark, job)
    for file_format in FORMATS:
        files = get_data_file_mtimes(tmp_path / f"shipments_{file_format}")
        assert sum("ship_date=0" in file for file in files) > 1
        assert sum("ship_date=1" in file for file in files) == 1


def test_shared_source_is_persisted_to_disk_only_and_unpersisted_on_failure(
    spark, frame, tmp_path
):
    job, *_ = build_copy_jobs(
        frame(EDGE_CASE_ROWS, "id int, ship_date string, remarks string"), tmp_path
    )
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    with pytest.raises(InterruptedError), sharing_source(spark, job):
        run_batch(spark, job)
        (new_rdd_id,) = set(get_persistent_rdds()) - rdd_ids_before
        assert not get_persistent_rdds()[new_rdd_id].getStorageLevel().useMemory()
        raise InterruptedError
    assert new_rdd_id not in get_persistent_rdds()
