"""Tests for benchmark decontamination. All questions, answers and documents are synthetic."""

from landfall.llm.corpus import read_corpus_table
from landfall.llm.decontamination import decontaminate, find_contamination
from landfall.llm.queries import benchmark_contamination
from landfall.llm.sql import BENCHMARK_CONTAMINATION
from tests.llm.odd_corpus import run_sql
from tests.support import assert_rows_equal


def test_contamination_matches_brute_force_sql(spark, corpus_dir):
    assert_rows_equal(
        benchmark_contamination(spark, corpus_dir),
        run_sql(BENCHMARK_CONTAMINATION, corpus_dir),
    )


def test_question_and_answer_spans_use_original_text_offsets(frame):
    text = "📦é… so: WHAT is -- the café's name? Hm. (Chez Zoë) Chez Zoëtrope"
    benchmark_df = frame(
        [("q1", "What is the café's name?", "Chez Zoë"), (None, None, "hm")],
        "id string, q string, a string",
    )
    options = {"item_column": "id", "item_texts": ["q", "a"], "window_words": 3}
    result = find_contamination(
        frame([(text,)], "spans string"), benchmark_df, text_column="spans", **options
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT is -- the café's name? Hm. (Chez Zoë"
    ]
    assert (result.n_words, result.n_hit, result.item_ids) == (13, 9, ["q1"])


def test_result_is_unchanged_when_benchmark_exceeds_automaton_size_limit(
    spark, odd_corpus
):
    documents_df, benchmark_df = (
        read_corpus_table(spark, odd_corpus, name)
        for name in ("documents", "benchmark")
    )
    expected = find_contamination(documents_df, benchmark_df).collect()
    assert sum(row.contaminated for row in expected) == 2
    assert_rows_equal(
        find_contamination(documents_df, benchmark_df, automaton_bytes=500), expected
    )


def test_decontaminate_keeps_clean_documents_with_all_columns(frame):
    rows = [
        ("a leaked answer", "mine"),
        ("clean", "mine"),
        ("clean", "mine"),
        (None, None),
    ]
    documents_df = frame(rows, "text string, contaminated string")
    assert_rows_equal(
        decontaminate(
            documents_df, frame([(1, "Leaked answer.")], "item_id int, text string")
        ),
        rows[1:],
    )
    assert_rows_equal(
        decontaminate(documents_df, frame([], "item_id int, text string")), rows
    )
