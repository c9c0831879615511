"""Token ids in raw binary shards, with a minimal perfect hash index for lookup by document key.

A store is a directory containing:

- ``shards/``: raw little-endian token ids, with documents concatenated in ascending key order;
- ``index/``: for each key partition, the pilots of a perfect hash function and one ``INDEX_ENTRY_DTYPE`` per slot;
- ``keys-*/``: the keys as Parquet, since the index holds only their fingerprints;
- ``store.json``: a manifest of the id dtype and the committed files. It is written last, so the commit is atomic.

Fetching a document takes three reads regardless of store size: a pilot, an index entry and the token ids.
"""

import json
import math
from collections import OrderedDict
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from landfall.errors import TableExistsError
from landfall.frames import small_frame
from landfall.functions.columns import quoted_col
from landfall.llm import perfect_hash
from landfall.llm.files import create_file, open_file, unique_name
from landfall.llm.rows import store, utf8_of
from landfall.llm.subwords import Vocabulary, with_subwords
from landfall.llm.tasks import map_rows
from landfall.operators.joins import skew_join
from landfall.storage import Location, escape_glob

SHARD_BYTES = 1 << 30
KEYS_PER_PARTITION = 500_000
# ``shard`` is the shard number; the document's ``offset`` and ``length`` are measured in tokens.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)

_MANIFEST = "store.json"
_MAX_OPEN_FILES = 64


class StoredDocument(NamedTuple):
    """A document's token ids. ``start`` is its global offset: the total token count of all preceding documents."""

    start: int
    ids: np.ndarray


class TokenReader:
    """Key lookups on a store at a fully qualified path. Needs no Spark session, so data loaders can use it."""

    def __init__(self, path: str):
        self._path = path
        self._files: OrderedDict[str, pa.NativeFile] = OrderedDict()
        with open_file(f"{path}/{_MANIFEST}") as file:
            manifest = json.loads(file.read())
        self._id_type = np.dtype(manifest["id_type"])
        self._shards = manifest["shards"]
        self._parts = manifest["index"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        while self._files:
            self._files.popitem()[1].close()

    def get(self, key: str | int | None, copy: int = 0) -> StoredDocument | None:
        """Return the document for ``key``. ``copy`` selects among documents with duplicate keys.

        An unknown key returns ``None``, unless its 64-bit fingerprint collides with the one in its slot.
        """
        high, low = _key_hash(key, copy)
        file_name, num_slots = self._parts[_partition_for_hash(high, len(self._parts))]
        if not num_slots:
            return None
        num_buckets = perfect_hash.bucket_count(num_slots)
        pilot_dtype = perfect_hash.PILOT_DTYPE
        pilot = self._read(
            file_name, high % num_buckets * pilot_dtype.itemsize, pilot_dtype
        ).item()
        entry_offset = (
            num_buckets * pilot_dtype.itemsize
            + perfect_hash.compute_slot(high, low, pilot, num_slots)
            * INDEX_ENTRY_DTYPE.itemsize
        )
        fingerprint, shard, offset, length = self._read(
            file_name, entry_offset, INDEX_ENTRY_DTYPE
        ).item()
        if fingerprint != low:
            return None
        file_name, start = self._shards[shard]
        return StoredDocument(
            start + offset,
            self._read(
                file_name, offset * self._id_type.itemsize, self._id_type, length
            ),
        )

    def _read(
        self, file_name: str, byte_offset: int, dtype: np.dtype, count: int = 1
    ) -> np.ndarray:
        if file_name not in self._files:
            if len(self._files) >= _MAX_OPEN_FILES:
                self._files.popitem(last=False)[1].close()
            self._files[file_name] = open_file(f"{self._path}/{file_name}")
        self._files.move_to_end(file_name)
        return np.frombuffer(
            self._files[file_name].read_at(count * dtype.itemsize, byte_offset),
            dtype,
            count,
        )


class TokenStore:
    """Spark interface for writing and reading a token store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self.path = self._folder.path

    def write(
        self,
        documents_df: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        *,
        key_column: str = "doc_id",
        text_column: str = "text",
        shard_bytes: int = SHARD_BYTES,
        keys_per_part: int = KEYS_PER_PARTITION,
    ) -> Self:
        """Tokenize each text, append ``eos_id``, and write the shards and index. Fail if the store already exists.

        Keys are integers or strings. A null or empty text is stored as just the EOS token. Null keys are valid and
        sort first. Rows with duplicate keys are all stored, ordered by text hash, as copies 0, 1 and so on. A shard
        rolls over after the document that brings it to ``shard_bytes``. Empty input produces an empty store.
        """
        if (self._folder / _MANIFEST).exists():
            raise TableExistsError(f"there is a token store at {self.path} already")
        vocabulary = Vocabulary(self._spark, tokenizer_path)
        texts_df = documents_df.select(
            quoted_col(key_column).alias("key"), utf8_of(text_column).alias("text")
        )
        locations_df, shards = self._write_shards(
            texts_df, vocabulary, eos_id, shard_bytes
        )

        # Duplicate keys are adjacent, so the copy number is the row number minus the key's first row number.
        locations_df = locations_df.withColumn("boxed_key", struct("key"))
        first_rows_df = locations_df.groupBy("boxed_key").agg(
            F.min("number").alias("first")
        )
        numbered_df = skew_join(locations_df, first_rows_df, ["boxed_key"]).withColumn(
            "copy", col("number") - col("first")
        )
        entries_df, metrics = store(
            numbered_df.select("key", "copy", "number", "shard", "offset", "length"),
            keys=F.count("*"),
        )

        index = self._write_index(
            entries_df, max(1, math.ceil(metrics["keys"] / keys_per_part))
        )
        entries_df.select("key", "copy", "number").write.parquet(
            (keys_dir := self._folder.new_folder("keys")).path
        )
        manifest = {
            "id_type": vocabulary.id_type.str,
            "shards": shards,
            "index": index,
            "keys": keys_dir.name,
        }
        (self._folder / _MANIFEST).create_text(json.dumps(manifest))
        return self

    def fetch(
        self,
        requests_df: DataFrame,
        key_column: str = "doc_id",
        copy_column: str | None = None,
    ) -> DataFrame:
        """Return ``key``, ``copy``, ``start`` and ``ids`` for each request. The last two are null for unknown keys.

        ``ids`` holds little-endian unsigned 32-bit integers, regardless of the on-disk dtype.
        """
        path, key = self.path, quoted_col(key_column)
        copy = coalesce(quoted_col(copy_column), lit(0)) if copy_column else lit(0)
        keys_df = requests_df.select(key.alias("key"), copy.cast("long").alias("copy"))

        def fetch_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            with TokenReader(path) as reader:
                for row in rows:
                    doc = reader.get(*row)
                    yield (
                        (*row, doc.start, doc.ids.astype("<u4").tobytes())
                        if doc
                        else (*row, None, None)
                    )

        return map_rows(
            keys_df,
            fetch_partition,
            f"key {keys_df.dtypes[0][1]}, copy long, start long, ids binary",
        )

    def read(self) -> DataFrame:
        """Fetch every stored document. Each task gets a contiguous range, so shard reads are sequential."""
        manifest = json.loads((self._folder / _MANIFEST).read_text())
        keys_df = self._spark.read.parquet(
            escape_glob((self._folder / manifest["keys"]).path)
        )
        sorted_df = keys_df.repartitionByRange(
            max(1, len(manifest["shards"])), "number"
        ).sortWithinPartitions("number")
        return self.fetch(sorted_df, "key", "copy")

    def _write_shards(
        self, texts_df: DataFrame, vocabulary: Vocabulary, eos_id: int, shard_bytes: int
    ) -> tuple[DataFrame, list[tuple[str, int]]]:
        """Write the shards and return the document locations and each shard's file name and global token offset.

        Collects one row per shard to the driver.
        """
        path = self.path
        bytes_per_token = vocabulary.id_type.itemsize
        eos_bytes = np.array([eos_id], vocabulary.id_type).tobytes()

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            partition_id = TaskContext.get().partitionId()
            for shard_number, first_row in enumerate(rows):
                file_name = unique_name(
                    f"shards/{partition_id:08d}-{shard_number:08d}", ".bin"
                )
                file_size = 0
                with create_file(f"{path}/{file_name}") as shard:
                    for row_number, (key, ids) in enumerate(chain([first_row], rows)):
                        bytes_written = shard.write(ids + eos_bytes)
                        yield key, file_name, row_number, file_size // bytes_per_token, bytes_written // bytes_per_token
                        file_size += bytes_written
                        if file_size >= shard_bytes:
                            break

        sort_keys = [col("key"), xxhash64("text")]
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = f"key {texts_df.dtypes[0][1]}, file string, number long, offset long, length long"
        locations_df = store(
            map_rows(
                with_subwords(sorted_df, vocabulary).drop("text"),
                write_partition,
                schema,
            )
        ).rows

        shard_stats = sorted(
            locations_df.groupBy("file")
            .agg(F.count("*").alias("rows"), F.sum("length").alias("ids"))
            .collect()
        )
        files = [stats.file for stats in shard_stats]
        row_offsets = zip(
            files,
            range(len(files)),
            accumulate((stats.rows for stats in shard_stats), initial=0),
            strict=False,
        )
        locations_df = locations_df.join(
            small_frame(
                self._spark, row_offsets, "file string, shard long, earlier long"
            ),
            "file",
        )
        token_offsets = accumulate((stats.ids for stats in shard_stats), initial=0)
        return locations_df.withColumn("number", col("number") + col("earlier")), list(
            zip(files, token_offsets, strict=False)
        )

    def _write_index(
        self, entries_df: DataFrame, num_partitions: int
    ) -> list[tuple[str | None, int]]:
        """Write the index and return each partition's file and key count. Keys are hash-partitioned to avoid skew."""
        path = self.path

        def hash_keys(rows: Iterator[tuple]) -> Iterator[tuple]:
            for key, copy, *location in rows:
                high, low = _key_hash(key, copy)
                yield _partition_for_hash(high, num_partitions), high.to_bytes(
                    8, "little"
                ) + low.to_bytes(8, "little"), *location

        def write_partition(keys: pa.Table) -> pa.Table:
            high, low = (
                np.frombuffer(b"".join(keys["hash"].to_pylist()), "<u8")
                .reshape(-1, 2)
                .T
            )
            pilots, slots = perfect_hash.build(high, low)
            entries = np.zeros(len(slots), INDEX_ENTRY_DTYPE)
            entries["fingerprint"][slots] = low
            for field in ("shard", "offset", "length"):
                entries[field][slots] = keys[field].to_numpy()
            file_name = unique_name("index/part", ".mph")
            with create_file(f"{path}/{file_name}") as file:
                file.write(pilots.tobytes() + entries.tobytes())
            return pa.table(
                {"part": keys["part"][:1], "file": [file_name], "slots": [len(slots)]}
            )

        locations_df = entries_df.select("key", "copy", "shard", "offset", "length")
        hashed_df = map_rows(
            locations_df,
            hash_keys,
            "part long, hash binary, shard long, offset long, length long",
        )
        index_files_df = hashed_df.groupBy("part").applyInArrow(
            write_partition, "part long, file string, slots long"
        )
        files_by_partition = {
            partition_id: (file, num_slots)
            for partition_id, file, num_slots in index_files_df.collect()
        }
        return [
            files_by_partition.get(partition_id, (None, 0))
            for partition_id in range(num_partitions)
        ]


def _key_hash(key: str | int | None, copy: int) -> tuple[int, int]:
    """Return the hash's high 64 bits, which select the partition and bucket, and its low 64 bits, the fingerprint."""
    return divmod(
        xxhash.xxh3_128_intdigest(
            (f"{copy}" if key is None else f"{copy}:{key}").encode()
        ),
        1 << 64,
    )


def _partition_for_hash(high: int, num_partitions: int) -> int:
    return high * num_partitions >> 64
