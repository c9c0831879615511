import re
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import col

from landfall.llm.queries import NUM_SHARDS, hilbert_shards
from landfall.llm.sharding import (
    assign_shards,
    hilbert_index,
    get_shard_ranges,
    write_shards,
)
from landfall.session import session_settings
from tests.llm.odd_corpus import read_rows
from tests.support import NO_COALESCE_CONF, assert_rows_equal, get_executed_plan


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(frame, dimensions, bits):
    cells_df = frame(
        [(list(cell),) for cell in product(range(2**bits), repeat=dimensions)],
        "cell array<int>",
    )
    curve = sorted(
        cells_df.select(hilbert_index(col("cell"), dimensions, bits), "cell").collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    assert {
        sum(abs(a - b) for a, b in zip(prev, curr))
        for (_, prev), (_, curr) in pairwise(curve)
    } == {1}


def test_documents_get_contiguous_slots_in_shards_balanced_by_row_count(
    spark, corpus_dir
):
    with session_settings(spark, NO_COALESCE_CONF):
        sharded_df = hilbert_shards(spark, corpus_dir)
    contents = [
        (doc_id, (text or "").encode())
        for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        sharded_df.select(sharded_df.columns[:3]),
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in contents],
    )

    rows = sharded_df.orderBy("shard", "slot").collect()
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(NUM_SHARDS)]
    assert max(counts) - min(counts) <= 1
    assert slots_by_shard == {
        shard: list(range(count)) for shard, count in enumerate(counts)
    }
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows))


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "exp(id % 101) AS skewed", "md5(string(id)) AS name"
    )
    ranges_df = get_shard_ranges(
        write_shards(df, f"{tmp_path}/shards", ["skewed", "name"], 64),
        ["skewed", "name"],
    )
    assert ranges_df.count() == 64
    assert ranges_df.where("exp(30) BETWEEN skewed.min AND skewed.max").count() <= 12
    assert ranges_df.where("'5' BETWEEN name.min AND name.max").count() <= 12


def test_shard_sizes_are_balanced_with_skewed_data(spark):
    size_expr = "if(id % 9 = 0, NULL, id % 50) AS size"
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, id, 0) AS shard", size_expr
    )
    with session_settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(df, ["shard"], 7, law="bytes")
    shard_sizes = [
        size for _, size in sharded_df.groupBy("shard").sum("size").collect()
    ]
    assert len(shard_sizes) == 7
    assert all(abs(size - sum(shard_sizes) / 7) < 50 for size in shard_sizes)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))
