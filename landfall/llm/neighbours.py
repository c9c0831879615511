"""Approximate maximum inner product search using a permutation index.

Each vector is represented by a ranked list of its nearest pivots. Vectors with similar directions rank the pivots
similarly, so Spearman's footrule distance between two rankings is a proxy for their angle (Amato and Savino, 2008).
Each pivot has a posting list of the vectors that rank it. A query reads the posting lists of its own pivots, sorts the
candidates by footrule distance, and reranks the top ones by exact inner product.

The index is split into equal-sized segments, each with its own posting lists, so neither a hot pivot nor many duplicate
vectors can cause task skew. Segments are range-partitioned by norm, so within a segment the angle largely determines
the inner product. Every query block is searched against every segment.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    percentile,
    sequence,
    size,
    xxhash64,
)

from landfall.functions.columns import quoted_col
from landfall.llm.rows import bounded_sample, rank_globally, store
from landfall.llm.tasks import map_rows
from landfall.workspace import ship_library

NUM_PIVOTS = 1024
PIVOTS_PER_VECTOR = 64
SEGMENT_SIZE = 8192
QUERIES_PER_BLOCK = 4096
TARGET_RECALL = 0.98
TUNING_QUERIES = 100

_SEGMENT_SCHEMA = "segment long, ids binary, vectors binary, file_starts binary, members binary, closeness binary"
_BLOCK_SCHEMA = (
    "block long, numbers binary, query_ids binary, queries binary, query_pivots binary"
)
_HIT_SCHEMA = "query long, query_id long, vec_id long, score double, footrule_rank int"


@dataclass(frozen=True)
class PermutationIndex:
    """A segmented index. ``segments`` is materialised, one row per segment. ``pivots`` is a matrix of unit vectors."""

    pivots: Broadcast
    pivots_per_vector: int
    segments: DataFrame
    segment_count: int

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        depth: int | None,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        queries_per_block: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id``, ``score`` and ``footrule_rank``.

        The top ``depth`` candidates by footrule distance in each segment are reranked; ``None`` reranks all of them,
        giving an exact search. ``rank`` is one-based, and ``footrule_rank`` is a hit's position in its segment before
        reranking. ``score`` is the double-precision inner product, and ties go to the smaller id. Rows with the query's
        own id are excluded. Queries that would be invalid for indexing return no hits, and duplicate queries each get
        their own results.
        """
        blocks_df, block_count = self._query_blocks(
            _filter_valid_vectors(queries_df, id_column, vector_column),
            queries_per_block,
        )
        join_keys = ["segment", "block"]
        num_partitions = self.segment_count * block_count
        segments_df = self.segments.withColumn(
            "block", _explode_range(block_count)
        ).repartition(num_partitions, *join_keys)
        blocks_df = blocks_df.withColumn(
            "segment", _explode_range(self.segment_count)
        ).repartition(num_partitions, *join_keys)
        tiles_df = segments_df.join(blocks_df.hint("merge"), join_keys).drop(*join_keys)

        def search_tiles(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                hit
                for row in rows
                for hit in _Segment(*row[:5]).search_block(*row[5:], k, depth)
            )

        rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        ranked_df = map_rows(tiles_df, search_tiles, _HIT_SCHEMA).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return ranked_df.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score", "footrule_rank"
        )

    def depth_for_recall(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        tuning_queries: int = TUNING_QUERIES,
    ) -> int:
        """Return the minimum rerank depth that reaches ``recall`` on a sample of ``tuning_queries`` queries."""
        sample_df = store(
            bounded_sample(
                _filter_valid_vectors(queries_df, id_column, vector_column),
                col("id"),
                tuning_queries,
            )
        ).rows
        exact_hits_df = self.search(
            sample_df, k, None, id_column="id", vector_column="vector"
        )
        return max(
            k,
            math.ceil(
                exact_hits_df.agg(percentile("footrule_rank", recall)).first()[0] or 0
            ),
        )

    def _query_blocks(
        self, queries_df: DataFrame, block_size: int
    ) -> tuple[DataFrame, int]:
        pivots_bc = self.pivots
        prefix_length = self.pivots_per_vector

        def pack_block(block: pa.Table) -> pa.Table:
            vectors = _to_matrix(block["vector"], pivots_bc.value.shape[1])
            query_pivots = _find_nearest_pivots(vectors, pivots_bc.value, prefix_length)
            arrays = [
                block["number"].to_numpy(),
                block["id"].to_numpy(),
                vectors,
                query_pivots,
            ]
            return _pack_row(_BLOCK_SCHEMA, block["block"], arrays)

        ranked = rank_globally(queries_df, [col("id"), xxhash64("vector")])
        numbered_df = ranked.rows.withColumns(
            {"number": ranked.rank, "block": floor(ranked.rank / block_size)}
        )
        return numbered_df.groupBy("block").applyInArrow(
            pack_block, _BLOCK_SCHEMA
        ), max(1, math.ceil(ranked.count / block_size))


def build_index(
    vectors_df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = NUM_PIVOTS,
    pivots_per_vector: int = PIVOTS_PER_VECTOR,
    segment_size: int = SEGMENT_SIZE,
) -> PermutationIndex:
    """Build a permutation index. Only the pivot sample, at most ``pivots`` rows, is collected to the driver.

    A row is skipped if its id is null, or its vector is null, empty, all zeros, or has a null or non-finite component.
    Shorter vectors are zero-padded. Rows are not deduplicated, and other columns are ignored.
    """
    ship_library(vectors_df.sparkSession)
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = _filter_valid_vectors(vectors_df, id_column, vector_column).withColumn(
        "norm", squared_norm
    )
    ranked = rank_globally(valid_df, [col("norm"), col("id")])
    dimensions = ranked.rows.agg(F.max(size("vector"))).first()[0] or 1
    sample = _to_matrix(
        bounded_sample(ranked.rows, col("id"), pivots)
        .select("vector")
        .toArrow()["vector"],
        dimensions,
    )
    sample /= np.abs(sample).max(axis=1, keepdims=True)
    unit_pivots = np.unique(
        sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0
    )
    pivots_bc = vectors_df.sparkSession.sparkContext.broadcast(unit_pivots)
    prefix_length = min(pivots_per_vector, len(unit_pivots))

    def index_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("id")
        matrix = _to_matrix(segment["vector"], dimensions)
        pivot_ids = _find_nearest_pivots(matrix, pivots_bc.value, prefix_length).ravel()
        members, positions = np.divmod(
            np.argsort(pivot_ids, kind="stable").astype(np.int32), prefix_length
        )
        posting_offsets = np.append(
            0, np.cumsum(np.bincount(pivot_ids, minlength=len(pivots_bc.value)))
        )
        arrays = [
            segment["id"].to_numpy(),
            matrix,
            posting_offsets,
            members,
            (prefix_length - positions).astype(np.int16),
        ]
        return _pack_row(_SEGMENT_SCHEMA, segment["segment"], arrays)

    by_segment = ranked.rows.withColumn(
        "segment", floor(ranked.rank / segment_size)
    ).groupBy("segment")
    segments_df = store(by_segment.applyInArrow(index_segment, _SEGMENT_SCHEMA)).rows
    return PermutationIndex(
        pivots_bc,
        prefix_length,
        segments_df,
        max(1, math.ceil(ranked.count / segment_size)),
    )


class _Segment:
    """The inverted index of one segment.

    Each posting holds a vector's row index and its ``closeness`` to the pivot, a reverse rank: 1 for the vector's last
    ranked pivot, 2 for the one before, and so on.
    """

    def __init__(
        self,
        ids: bytes,
        vectors: bytes,
        posting_offsets: bytes,
        members: bytes,
        closeness: bytes,
    ):
        self._ids = np.frombuffer(ids, np.int64)
        self._vectors = np.frombuffer(vectors).reshape(len(self._ids), -1)
        bounds = np.frombuffer(posting_offsets, np.int64)[1:-1]
        self._members = np.split(
            np.frombuffer(members, np.int32).astype(np.intp), bounds
        )
        self._closeness = np.split(np.frombuffer(closeness, np.int16), bounds)

    def search_block(
        self,
        row_numbers: bytes,
        ids: bytes,
        vectors: bytes,
        pivots: bytes,
        k: int,
        depth: int | None,
    ) -> Iterator[tuple]:
        row_numbers, ids = (
            np.frombuffer(column, np.int64).tolist() for column in (row_numbers, ids)
        )
        vectors = np.frombuffer(vectors).reshape(len(ids), -1)
        pivots = np.frombuffer(pivots, np.int32).reshape(len(ids), -1).tolist()
        for row_number, query_id, vector, query_pivots in zip(
            row_numbers, ids, vectors, pivots, strict=True
        ):
            candidates = self._by_footrule(query_pivots)
            candidates = candidates[self._ids[candidates] != query_id][:depth]
            # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
            scores = (self._vectors[candidates] * vector).sum(axis=1)
            for position in np.lexsort((candidates, -scores))[:k].tolist():
                yield row_number, query_id, int(self._ids[candidates[position]]), float(
                    scores[position]
                ), position + 1

    def _by_footrule(self, pivots: list[int]) -> np.ndarray:
        """Return all row indices in the segment, sorted by ascending footrule distance and then by id.

        A pivot missing from a ranking is treated as ranked just after the last one. The distance then equals a
        constant minus twice the sum of the smaller closeness over the pivots common to both rankings.
        """
        posting_lists = [self._members[pivot] for pivot in pivots]
        query_closeness = np.repeat(
            np.arange(len(pivots), 0, -1, dtype=np.int16), list(map(len, posting_lists))
        )
        member_closeness = np.concatenate([self._closeness[pivot] for pivot in pivots])
        similarity = np.bincount(
            np.concatenate(posting_lists),
            np.minimum(query_closeness, member_closeness),
            len(self._ids),
        )
        max_similarity = len(pivots) * (len(pivots) + 1) // 2
        return np.argsort(
            (max_similarity - similarity).astype(np.min_scalar_type(max_similarity)),
            kind="stable",
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        quoted_col(id_column).cast("long"),
        quoted_col(vector_column).cast("array<double>"),
    ).toDF("id", "vector")
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return df.filter(
        col("id").isNotNull()
        & is_finite
        & exists("vector", lambda component: component != 0)
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each row to ``dimensions``.

    Truncation does not affect inner products, since the extra components would only be multiplied by zeros.
    """
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each vector's ``count`` nearest pivots by angle, nearest first."""
    chunks = np.array_split(vectors, math.ceil(len(vectors) / 1024))
    return np.concatenate(
        [
            np.argsort(chunk @ -pivots.T, axis=1)[:, :count].astype(np.int32)
            for chunk in chunks
        ]
    )


def _pack_row(schema: str, key: pa.ChunkedArray, arrays: list[np.ndarray]) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.table(
        [key[:1], *(pa.array([array.tobytes()], pa.binary()) for array in arrays)],
        names,
    )
