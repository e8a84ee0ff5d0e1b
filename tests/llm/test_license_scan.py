import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_doc_id,
    make_corpus_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from wardbook.llm import queries
from wardbook.llm.license_notices import LicenseFamily, generate_labelled_paragraphs
from wardbook.llm.license_scan import LicenseModel, scan_licenses

# Synthetic license notices and hard negatives whose wording is not in the training data.
HELD_OUT_EXAMPLES = {
    "Our little parser is free to use under the MIT licence.": ["MIT"],
    "# Licensed under the Apache\n# License, Version 2.0; see NOTICE": ["Apache"],
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions\n * are met:": [
        "BSD"
    ],
    "You may copy this under version 3 of the GNU General Public License.": ["GPL"],
    "The bindings fall under the GNU Lesser General Public License v2.1 or later.": [
        "LGPL"
    ],
    "The server is covered by the GNU AFFERO GENERAL PUBLIC LICENSE.": ["AGPL"],
    "Files in this folder: Mozilla Public License 2.0": ["MPL"],
    "Photo by a reader, CC BY 4.0.": ["CC-BY"],
    "Maps are shared as CC BY-SA 2.5.": ["CC-BY-SA"],
    "Slides: CC BY-NC-SA 3.0, ask for anything else.": ["CC-BY-NC"],
    "The author has placed this recipe in the public domain (CC0).": ["Public-Domain"],
    "© 1998 Invented Press Ltd. All Rights Reserved.": ["Proprietary"],
    "Code: MIT License.\nPictures: CC BY-ND 4.0.\nTools: MIT License.": [
        "MIT",
        "CC-BY-ND",
    ],
    "Licensed under the Invented Garden Licence, Version 2.0.": [],
    "Released under the Lunar Public License.": [],
    "Apache helicopters flew over the general area.": [],
    "Er kam mit einer Lizenz mit Bild.": [],
    "The rights of all passengers with reserved seats are public.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return LicenseModel.standard(spark)


def test_classifies_held_out_notices_and_hard_negatives(spark, model):
    result = scan_licenses(make_corpus_df(spark, HELD_OUT_EXAMPLES), model)
    assert_no_python_udfs(result)
    assert {row.text: row.licenses for row in result.collect()} == HELD_OUT_EXAMPLES


def test_locates_notice_in_long_text(spark, model):
    rng = random.Random(11)
    notice = "Released under the MIT License."
    lines = [generate_prose(rng, 20) + " 😀é." for _ in range(5000)]
    text = "\n".join([*lines, notice, *lines[:3]])
    (detected,) = scan_licenses(make_corpus_df(spark, [text]), model).first().notices
    assert text[detected.start : detected.end] == notice
    assert (detected.family, detected.confirmed) == (
        "MIT",
        True,
    ) and 0.9 < detected.probability <= 1


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    row = scan_licenses(
        make_corpus_df(spark, ["GNU Affero General"]), model, min_resemblance=0.9
    ).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("AGPL", False)
    ]
    assert row.licenses == []


def test_supports_custom_license_families(spark):
    families = [LicenseFamily("Garden", ("Invented Garden License",))]
    examples = table(
        spark, generate_labelled_paragraphs(families), "paragraph string, family string"
    )
    custom_model = LicenseModel.fit(examples, families)
    result = collect_by_doc_id(
        scan_licenses(
            make_corpus_df(spark, ["Under the Invented Garden Licence", "MIT"]),
            custom_model,
        )
    )
    assert (result[0].licenses, result[1].licenses) == (["Garden"], [])


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "MIT License"), (None, "MIT License")]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "notices", "licenses", "x"
    )
    result = scan_licenses(docs, model).collect()
    assert (
        sorted(row.licenses for row in result)
        == [[]] * len(EDGE_CASE_TEXTS) + [["MIT"]] * 2
    )
    assert scan_licenses(docs.limit(0), model).collect() == []


def test_query_detects_corpus_licenses_without_false_positives(spark, dataset):
    family_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights reserved": "Proprietary",
    }
    result = collect_by_doc_id(queries.license_findings(spark, dataset("sf0.1")))
    for doc in queries.read(spark, dataset("sf0.1"), "documents").collect():
        expected_families = {
            family for phrase, family in family_by_phrase.items() if phrase in doc.text
        }
        assert result[doc.doc_id].license in (
            expected_families or {"unknown"}
        ), doc.text[-200:]
