"""Deduplicate messages across micro-batches using Spark's state store.

No watermark is set because duplicates can arrive arbitrarily late, so the state grows by one key per unique message.
State is stored in RocksDB and accessed only by key, so the cost of a micro-batch depends only on its own size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, concat_ws, length, lit, sha2, unhex


def message_digest() -> Column:
    """Return a 32-byte SHA-256 digest of the message key and value, independent of delivery metadata."""
    lengths = concat_ws(
        ":",
        *(coalesce(length(name), lit(-1)) for name in ("msg_key", "msg_value")),
        lit("")
    )
    contents = (coalesce(name, lit(b"")) for name in ("msg_key", "msg_value"))
    return unhex(sha2(concat(lengths.cast("binary"), *contents), 256))


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, across micro-batches and restarts.

    Spark shuffles each row to its key's state partition, so a heavily duplicated message would overload one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )["_place_min"]
            yield batch.take(first_indices.combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
