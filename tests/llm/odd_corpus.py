"""A small edge-case corpus with nulls, duplicates and extreme values. All text is synthetic test data."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_SYLLABLES = ["an", "er", "th", "ou", "ing", "st", "le", "ü", "ción", "re", "o", "ka"]
_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMNS = "key word row position count score shard fingerprint ids document rank n_hit".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


BENCHMARK_ITEMS = [
    (10, generate_text(900, 25)),
    (9, generate_text(900, 12)),
    (2, "Short, Answer!"),
    (3, None),
    (4, "?!"),
    (2, "Short, Answer!"),
]
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "It's  Élan   vital   x 📦,\r\n\r\n<|endoftext|> a<|endoftext|>'ll 12,345.6 \a \x00\x1c\x85 é ΟΔΟΣ ",
    "the SHORT answer is short answers",
    f"«é» {BENCHMARK_ITEMS[0][1].upper()} {generate_text(1, 30)} {BENCHMARK_ITEMS[0][1]}",
    generate_text(2, 30_000),
    "x" * 5000,
    *[generate_text(3, 400)] * 3,
    generate_text(3, 400) + " changed",
    *(generate_text(seed, 20 + seed) for seed in range(20, 50)),
]
DOCUMENTS = [
    (
        index * 3 - 6,
        text,
        [None, "en", "de"][index % 3],
        ["a", "b", None, "c"][index % 4],
        len(text or "") or None,
    )
    for index, text in enumerate(TEXTS)
]
DOCUMENTS += [DOCUMENTS[20], DOCUMENTS[0]]
DOCUMENTS += [
    (DOCUMENTS[21][0], generate_text(60, 50), "en", "a", 1),
    (None, generate_text(61, 50), None, None, None),
]
PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://a.example/é x\r\nWARC-Type: forged", "é" * 500),
    (4, "http://b.example/", "é" * 500),
    (None, "http://c.example/", "é" * 500),
    (5, "http://d.example/", "s" * 999),
    (6, "http://e.example/", "s" * 999),
    (
        7,
        "http://f.example/",
        "\r\n\r\n0\r\n\r\nWARC/1.1\r\n" + generate_text(7, 20_000),
    ),
    *[(8, "http://g.example/", generate_text(8, 10_000))] * 2,
    (-8, "http://h.example/", generate_text(8, 10_000)),
]
_rng = random.Random(4)
VECTORS = [
    (index * 5, [_rng.randint(-8, 8) / 4 for _ in range(6)]) for index in range(12)
]
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 6,
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
]
EMBEDDINGS = [
    *VECTORS,
    (7, VECTORS[1][1]),
    *((100 + 20 * index, vector) for index, vector in enumerate(INVALID_VECTORS)),
]
LABELS = [
    *((row[0], int(len(row[1] or "") > 50)) for row in DOCUMENTS),
    (0, None),
    (10**6, 0),
]


def write_corpus(folder: Path, empty: bool = False) -> str:
    """Write the five corpus tables, adding ``CONFLICTING_COLUMNS`` to each to expose column name collisions."""
    rows_by_table = {
        "documents": DOCUMENTS,
        "labels": LABELS,
        "benchmark": BENCHMARK_ITEMS,
        "pages": PAGES,
        "embeddings": EMBEDDINGS,
    }
    for name, columns in _SCHEMAS.items():
        rows = (
            []
            if empty
            else [dict(zip(columns, row, strict=True)) for row in rows_by_table[name]]
        )
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, "string"))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet",
            row_group_size=8,
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in _SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
