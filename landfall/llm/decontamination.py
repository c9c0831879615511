"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Text is normalised into words: A-Z is lowercased, and every non-alphanumeric ASCII character is a separator. The
automaton holds every sliding window of benchmark words, so a document is scanned once regardless of the item count.
"""

import math
import string
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, pmod, struct, xxhash64

from landfall.functions.columns import quoted_col
from landfall.llm.rows import temp_column_name, store, utf8_of
from landfall.llm.tasks import map_rows, with_computed_columns

WINDOW_WORDS = 10
# The automaton uses about 50 bytes of Python worker memory per byte of window text.
AUTOMATON_BYTES = 8 << 20

_SPANS_TYPE = "array<struct<first_word long, end_word long, start long, `end` long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text_column: str = "text",
    item_column: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to each document.

    Each of an item's ``item_texts``, such as its question and answer, is split into sliding windows of ``window_words``
    words. Shorter text forms a single window, and null or empty text forms none. A document word counts as a hit if
    any window match covers it. ``spans`` are the maximal runs of hit words, as word indices and character offsets into
    the original text, both zero-based and end-exclusive. ``item_ids`` are distinct and sorted as strings; an item with
    a null id still matches but is not listed. A null or empty document has no words, and an empty benchmark matches
    nothing.

    Each broadcast holds up to roughly ``automaton_bytes`` of windows. Larger benchmarks are matched in multiple passes,
    with the same result.
    """
    items = benchmark.select(
        quoted_col(item_column).cast("string"),
        explode(array(*map(utf8_of, item_texts))),
    )

    def extract_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (window, item)
            for item, text in rows
            for window in _iter_word_windows(text, window_words)
        )

    distinct_windows = map_rows(
        items.toDF("item", "text"), extract_windows, "window binary, item string"
    ).distinct()
    windows, metrics = store(distinct_windows, bytes=F.sum(length("window")))
    num_passes = max(1, math.ceil((metrics["bytes"] or 0) / automaton_bytes))

    # The text column may share its name with an output column, so copy it to a temporary column for later passes.
    temp_text_column = temp_column_name("text")
    scanned = documents.withColumn(temp_text_column, utf8_of(text_column))
    previous_results = []
    for pass_index in range(num_passes):
        if pass_index:
            scanned = store(scanned).rows
            previous_results = [col("item_ids"), col("spans")]
        scanned = _scan(
            scanned,
            [col(temp_text_column), *previous_results],
            windows.filter(pmod(xxhash64("window"), num_passes) == pass_index),
        )
    return scanned.drop(temp_text_column).withColumn("contaminated", col("n_hit") > 0)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, *, text_column: str = "text", **options
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    packed = documents.select(
        struct("*").alias("document"), quoted_col(text_column).alias("text")
    )
    return (
        find_contamination(packed, benchmark, **options)
        .filter(~col("contaminated"))
        .select("document.*")
    )


def _scan(documents: DataFrame, inputs: list[Column], windows: DataFrame) -> DataFrame:
    items_by_window: dict[bytes, list[str | None]] = {}
    for window, item in windows.collect():
        items_by_window.setdefault(bytes(window), []).append(item)
    broadcast_windows = documents.sparkSession.sparkContext.broadcast(items_by_window)
    return with_computed_columns(
        documents,
        inputs,
        lambda: _ContaminationScanner(broadcast_windows.value).scan,
        _FINDINGS_SCHEMA,
    )


def _iter_word_windows(text: bytes, window_words: int) -> Iterator[bytes]:
    words = text.translate(_NORMALISATION_TABLE).split()
    for start in range(max(len(words) - window_words + 1, 1) if words else 0):
        yield b" ".join(words[start : start + window_words])


def _to_automaton_string(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


class _ContaminationScanner:
    def __init__(self, items_by_window: dict[bytes, list[str | None]]):
        self._items = list(items_by_window.values())
        self._lengths = np.array(
            [window.count(b" ") + 1 for window in items_by_window], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, window in enumerate(items_by_window):
            self._automaton.add_word(_to_automaton_string(window), window_id)
        self._automaton.make_automaton()

    def scan(
        self,
        text: bytes,
        previous_items: Sequence[str] = (),
        previous_spans: Sequence[dict] = (),
    ) -> tuple:
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        matches = (
            self._automaton.iter(_to_automaton_string(b" ".join(words)))
            if self._items
            else ()
        )
        match_ends, window_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        if not len(window_ids) and not previous_spans:
            return len(words), 0, [], []

        word_starts, word_ends = _find_true_runs(
            np.frombuffer(normalised, np.uint8) != ord(" ")
        )
        end_words = (
            np.searchsorted(np.cumsum(word_ends - word_starts + 1), match_ends) + 1
        )
        start_counts = np.bincount(
            end_words - self._lengths[window_ids], minlength=len(words) + 1
        )
        is_hit = (
            np.cumsum(start_counts - np.bincount(end_words, minlength=len(words) + 1))
            > 0
        )
        for span in previous_spans:
            is_hit[span["first_word"] : span["end_word"]] = True
        span_starts, span_ends = _find_true_runs(is_hit)

        # Normalisation preserves byte offsets. Subtract the preceding UTF-8 continuation bytes to get character offsets.
        continuations = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
        char_offsets = [
            offsets - np.searchsorted(continuations, offsets)
            for offsets in (word_starts[span_starts], word_ends[span_ends - 1])
        ]
        spans = list(
            zip(
                *(
                    column.tolist()
                    for column in (span_starts, span_ends, *char_offsets)
                ),
                strict=True,
            )
        )
        items = {
            item
            for window_id in np.unique(window_ids)
            for item in self._items[window_id]
        }.union(previous_items)
        return len(words), int(is_hit.sum()), sorted(items - {None}), spans


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
