"""The injected documents are synthetic test data."""

import pytest

import corpus_pipeline
from landfall.llm.corpus import read_corpus_table
from landfall.llm.rows import store
from tests.llm.odd_corpus import read_rows
from tests.support import get_data_dir


def test_each_stage_drops_expected_documents_and_output_is_tokenized(spark, frame):
    data_dir = get_data_dir("sf0.01")
    labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    high_quality_docs = [
        text.split()
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
        if labels.get(doc_id)
    ]
    clean_text, other_text = (
        " ".join(words[::-1]) for words in sorted(high_quality_docs, key=len)[-40::20]
    )
    injected_docs = {
        -1: " ".join(f"{word}###" for word in other_text.split()),
        -2: clean_text.replace(" ", "\t", 1),
        -3: clean_text,
        -4: f"{other_text} {read_rows(data_dir, 'benchmark', 'text')[0][0]}",
    }
    documents_df = read_corpus_table(spark, data_dir, "documents")
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_docs.items()
    ]
    documents_df = documents_df.union(frame(rows, documents_df.schema.toDDL()))

    columns = documents_df.columns
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert documents_df.columns == columns
        documents_df = store(stage(spark, documents_df, data_dir)).rows
        remaining_ids_by_stage.append(
            {
                row.doc_id
                for row in documents_df.select("doc_id").filter("doc_id < 0").collect()
            }
        )
    assert remaining_ids_by_stage == [{-2, -3, -4}, {-3, -4}, {-3}, {-3}]
    assert (
        documents_df.count()
        == documents_df.filter("round_trips AND n_tokens = size(ids)").count()
        > 700
    )


@pytest.mark.parametrize(("corpus", "least"), [("odd_corpus", 25), ("empty_corpus", 0)])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, corpus, least):
    rows = corpus_pipeline.run(spark, request.getfixturevalue(corpus)).collect()
    assert len(rows) >= least
    assert all(row.round_trips for row in rows)
    assert len({tuple(row.ids) for row in rows}) == len(rows)
