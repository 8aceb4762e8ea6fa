from __future__ import annotations

import random
import textwrap

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, sort_rows, generate_text
from wearcast.llm import queries
from wearcast.llm.license_model import UNKNOWN, make_examples
from wearcast.llm.license_templates import FAMILIES
from wearcast.llm.licenses import fit_license_model, scan_licenses

# Synthetic statements, none of which matches a template verbatim.
STATEMENTS = {
    "Our code is released under the MIT licence, see the file.": "MIT",
    ' * Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "THIS PROGRAM IS DISTRIBUTED UNDER THE GNU GENERAL PUBLIC LICENSE V2": "GPL",
    "The library is available under the GNU Lesser General Public License.": "LGPL",
    "Photos are licensed under CC BY 4.0.": "CC-BY",
    "Maps are licensed under CC BY-NC-SA 3.0 unless noted.": "CC-BY-NC-SA",
    "Text is available under the Creative Commons Attribution-ShareAlike License": "CC-BY-SA",
    "© 2020 Example Ltd. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnicator License.": "unknown",
    "He left MIT to work on the Apache helicopter.": "unknown",
    "The rights of all were reserved for later debate.": "unknown",
}


@pytest.fixture(scope="module")
def model(odd_docs):
    return fit_license_model(odd_docs)


def test_classifies_unseen_statements_by_license_family(spark, model):
    texts = [
        f"🙂 {generate_text(n)}\n{line}\n{generate_text(n + 1)}"
        for n, line in enumerate(STATEMENTS)
    ]
    scanned = scan_licenses(make_documents(spark, enumerate(texts)), model).collect()
    assert [row.license for row in scanned] == list(STATEMENTS.values())
    for row, text, statement in zip(scanned, texts, STATEMENTS):
        assert all(
            text[finding.start : finding.end] == statement for finding in row.findings
        )


def test_detects_notices_in_long_texts_and_paragraphs(spark, model):
    line = generate_text(1, words=3000).replace("\n", " ")
    text = f"{generate_text(2, 200_000)}\n{line} Released under the MIT License. {line}\nLicense: GPLv3"
    [row] = scan_licenses(make_documents(spark, [(1, text)]), model).collect()
    assert (row.license, row.licenses) == ("MIT", ["GPL", "MIT"])


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    abridged = "Redistribution and use in source and binary forms are permitted"
    [row] = scan_licenses(make_documents(spark, [(1, abridged)]), model).collect()
    assert [finding.family for finding in row.findings] == [
        "BSD"
    ] and row.licenses == []


def make_wrapped_notice(family):
    notice = max(FAMILIES[family].notices, key=len)
    return [f" * {line}" for line in textwrap.wrap(notice, 60)]


def test_confirms_wrapped_notice_using_adjacent_lines(spark, model):
    families = ["MIT", "BSD", "Apache"]
    texts = [
        "\n".join([generate_text(1), *make_wrapped_notice(family), generate_text(2)])
        for family in families
    ]
    docs = make_documents(spark, enumerate(texts))
    assert [row.licenses for row in scan_licenses(docs, model).collect()] == [
        [f] for f in families
    ]
    assert scan_licenses(docs, model, wrapped_lines=0).first().licenses == []


def test_confirmation_does_not_cross_document_boundaries(spark, model):
    docs = make_documents(spark, enumerate(make_wrapped_notice("MIT"))).coalesce(1)
    scanned = scan_licenses(docs, model).collect()
    assert any(row.findings for row in scanned) and not any(
        row.licenses for row in scanned
    )


def test_held_out_accuracy_and_calibration(model):
    background_lines = generate_text(77, words=200_000).split("\n")
    texts, labels = make_examples(background_lines, 50, random.Random(7))
    probabilities = model.probabilities(texts)
    is_correct = probabilities.argmax(axis=1) == labels
    assert (
        is_correct[labels != UNKNOWN].mean() > 0.9
        and is_correct[labels == UNKNOWN].mean() > 0.995
    )
    assert probabilities[:, UNKNOWN].mean() == pytest.approx(
        np.mean(labels == UNKNOWN), abs=0.005
    )
    is_detected = probabilities.argmax(axis=1) != UNKNOWN
    assert probabilities.max(axis=1)[is_detected].mean() == pytest.approx(
        is_correct[is_detected].mean(), abs=0.04
    )


def test_edge_case_rows_have_no_licenses(odd_docs, model):
    expected = [(doc_id, "unknown", [], []) for doc_id, _ in EDGE_CASE_ROWS]
    assert sort_rows(scan_licenses(odd_docs, model).collect()) == sort_rows(expected)


def test_empty_table(spark, no_docs):
    model = fit_license_model(no_docs)
    assert scan_licenses(no_docs, model).collect() == []
    assert (
        scan_licenses(make_documents(spark, [(1, "License: MIT")]), model)
        .first()
        .license
        == "MIT"
    )


def test_query_detects_notices_in_sample_corpus(spark, data_root):
    keywords = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    docs = pq.read_table(data_root / "sf0.1/documents.parquet").to_pylist()
    expected = {
        d["doc_id"]: [family for family in keywords if keywords[family] in d["text"]]
        for d in docs
    }
    actual_df = queries.declared_licenses(spark, str(data_root / "sf0.1")).select(
        "doc_id", "licenses"
    )
    assert dict(actual_df.collect()) == expected
