"""Tests that the licence scan detects unseen notices without false positives."""

from random import Random

import pytest

from heatledger.llm.licence_templates import TEMPLATES, generate_labelled_paragraphs
from heatledger.llm.licences import (
    classify_paragraphs,
    licence_examples,
    scan_licences,
    train_licence_model,
)
from tests.llm.samples import documents, random_prose, random_sentence, table
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples

# Synthetic notices; none is a training template.
NOTICES = {
    "This plugin is made available under the MIT license; see the file COPYING.": [
        "MIT"
    ],
    " * Licensed under the Apache\n * License, Version 2.0 (the 'License');": [
        "Apache"
    ],
    "YOU MAY SHARE IT UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2 OR LATER.": [
        "GPL"
    ],
    "The bindings come under the GNU Lesser General Public License v2.1.": ["LGPL"],
    "Photo: Jane Roe, licensed under CC BY-SA 3.0.": ["CC-BY-SA"],
    "Figures are licensed under CC BY-NC 4.0, unless noted.": ["CC-BY-NC"],
    "Data licensed under CC BY 4.0.": ["CC-BY"],
    "© 1999 Example Corp. All Rights Reserved.": ["proprietary"],
    "Copyright 2011 Example. All rights reserved. Use is governed by a BSD-style license.": [
        "BSD"
    ],
    "Code: released under the MIT License.\nText: dedicated to the public domain.": [
        "MIT",
        "public-domain",
    ],
    "The fishing license costs more for the general public.": [],
    "An Apache helicopter flew over MIT.": [],
    "We reserved all the tables.": [],
    "Licensed under the Example Community License, Version 7.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    corpus = [random_prose(rng) for _ in range(200)] + [
        "Released under the MIT License.",
        None,
        "",
    ]
    return train_licence_model(licence_examples(documents(spark, enumerate(corpus))))


def test_detects_unseen_notices_in_documents(spark, model):
    rng = Random(2)
    texts = [
        f"{random_prose(rng)}\n{notice}\n\n{random_prose(rng)}" for notice in NOTICES
    ]
    scanned = scan_licences(documents(spark, enumerate(texts)), model)
    assert {
        list(NOTICES)[row.doc_id]: row.licences for row in scanned.collect()
    } == NOTICES
    assert not any(
        keyword in get_physical_plan(scanned) for keyword in ("Python", "Arrow", "RDD")
    )


def test_detects_all_notices_in_a_paragraph(spark, model):
    filler = random_prose(Random(5), 40).replace("\n", " ")
    tag = "SPDX-License-Identifier:"
    # Synthetic test documents.
    texts = {
        f"{tag} MIT\n{tag} GPL": ["MIT", "GPL"],
        f"{tag} LGPL {tag} BSD {tag} Zlib {tag} Apache-2.0": ["LGPL", "BSD", "Apache"],
        f"{filler} Released under the MIT License. {filler} Licensed under CC BY-SA 4.0.": [
            "MIT",
            "CC-BY-SA",
        ],
        "Shared under the GNU\nLesser General Public License, version 3": ["LGPL"],
    }
    scanned = scan_licences(documents(spark, enumerate(texts)), model)
    assert [row.licences for row in sorted(scanned.collect())] == list(texts.values())


def test_held_out_accuracy_and_calibration(spark, model):
    rng = Random(3)
    examples = generate_labelled_paragraphs(
        TEMPLATES, [random_sentence(rng) for _ in range(200)], 8, rng
    )
    rows = [(i, *example) for i, example in enumerate(examples)]
    paragraphs = table(spark, rows, "id int, paragraph string, truth string")
    predictions = classify_paragraphs(
        paragraphs.select("id", "paragraph", "truth"), model
    ).collect()
    accuracy = sum(row.family == row.truth for row in predictions) / len(rows)
    assert len(predictions) == len(rows) and accuracy > 0.98
    assert sum(row.probability for row in predictions) / len(rows) == pytest.approx(
        accuracy, abs=0.02
    )


def test_handles_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    long_text = f"{random_prose(Random(4), 5000)}\n{notice}"
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, notice),
        (4, notice),
        (4, "other"),
        (None, notice),
    ]
    scanned = scan_licences(documents(spark, [*rows, (5, long_text)]), model)
    expected = [
        (i, ["MIT"] * (text == notice), [0] * (text == notice)) for i, text in rows
    ]
    actual = scanned.select("doc_id", "licences", "notices.number")
    assert_same_rows(actual, [*expected, (5, ["MIT"], [5000])])


def test_prediction_is_unconfirmed_without_template_match(spark, model):
    docs = documents(spark, [(1, "GNU General Public License")])
    (row,) = scan_licences(docs, model, min_probability=0).collect()
    assert row.licences == [] and [(n.family, n.confirmed) for n in row.notices] == [
        ("GPL", False)
    ]


def test_handles_empty_corpus(spark):
    docs = documents(spark, [])
    assert (
        to_sorted_tuples(
            scan_licences(docs, train_licence_model(licence_examples(docs)))
        )
        == []
    )
