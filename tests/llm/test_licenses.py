"""Tests for license detection. All documents and copyright holders are fictional."""

import re

import pytest

from landfall.llm.licenses import scan_licenses, train_license_model
from landfall.llm.queries import document_licenses
from tests.llm.odd_corpus import generate_text, read_rows
from tests.support import assert_rows_equal, get_data_dir, get_executed_plan

# Statements that do not appear in the training templates.
LICENSE_BY_STATEMENT = {
    "The photo is licenced under CC BY-SA 3.0 (Unported).": "cc-by-sa",
    "Slides licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "LICENSED UNDER CC BY-NC-SA 2.5": "cc-by-nc",
    "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
    "Our server is released under the GNU Affero General Public License v3.": "agpl",
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General\n"
    "# Public License as published by the Free Software Foundation; either version 2": "gpl",
    "Copyright 2031 Example Ltd. All Rights Reserved": "proprietary",
    f"{generate_text(1, 5000).replace('.', '')} distributed under the MIT license {generate_text(2, 50)}": "mit",
    "A licence to fish is issued under the county's terms.": "unknown",
    "The Apache helicopter was released to the public.": "unknown",
    "Er kam mit der Bahn.": "unknown",
    "Reserved seats: all rights go to members.": "unknown",
    "Licensed under the Fantasy Charter.": "unknown",
}
INJECTED_LICENSES = {
    "GNU General Public": "gpl",
    "All rights reserved": "proprietary",
    "CC BY-NC": "cc-by-nc",
    "MIT License": "mit",
    "Apache License": "apache",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_unseen_statements_without_false_positives(frame, model):
    scanned_df = scan_licenses(
        frame(enumerate(LICENSE_BY_STATEMENT), "doc_id int, text string"), model
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "license"), enumerate(LICENSE_BY_STATEMENT.values())
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )


def test_classifies_paragraphs_and_rows_independently(frame, model):
    dual_licensed = "Released under the MIT License.\nSome words.\n\nLicensed under the Apache License, Version 2.0."
    rows = [
        (1, dual_licensed, "x"),
        (1, dual_licensed, "x"),
        (1, "All rights reserved.", "x"),
        (None, dual_licensed, "x"),
        (2, None, "x"),
    ]
    scanned_df = scan_licenses(
        frame(rows, "doc_id int, text string, families string"), model
    )
    dual_findings = (["apache", "mit"], [0, 2])
    expected = [
        (1, *dual_findings),
        (1, *dual_findings),
        (1, ["proprietary"], [0]),
        (None, *dual_findings),
        (2, [], []),
    ]
    assert_rows_equal(
        scanned_df.select("doc_id", "families", "findings.paragraph"), expected
    )


def test_license_is_unknown_when_no_template_confirms_prediction(frame, model):
    documents_df = frame([(1, "Released under the MIT")], "doc_id int, text string")
    result = scan_licenses(
        documents_df, model, min_probability=0.2, min_similarity=0.95
    ).first()
    assert (
        result.license,
        [(finding.family, finding.confirmed) for finding in result.findings],
    ) == ("unknown", [("mit", False)])


def test_detects_exactly_the_injected_licenses(spark):
    data_dir = get_data_dir("sf0.01")
    documents = read_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            sorted(
                family for phrase, family in INJECTED_LICENSES.items() if phrase in text
            ),
        )
        for doc_id, text in documents
    ]
    assert any(families for _, families in expected)
    assert_rows_equal(
        document_licenses(spark, data_dir).select("doc_id", "families"), expected
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus"])
def test_detects_no_licenses_in_edge_case_or_empty_corpus(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = [
        (doc_id, "unknown", [], [])
        for (doc_id,) in read_rows(data_dir, "documents", "doc_id")
    ]
    assert_rows_equal(document_licenses(spark, data_dir), expected)
