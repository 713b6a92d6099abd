"""Test the license scanner's filtered join against a brute-force comparison of all block-template pairs."""

import random
import re

import pytest

from footfall.llm.licenses import scan_licenses
from tests.llm.support import documents, edge_case_rows, random_text, make_document_row
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize("containment", [0.5, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, containment):
    rng = random.Random(5)
    vocabulary = random_text(5, 24).split()

    def sample_line(max_words):
        return " ".join(
            rng.choices(vocabulary, range(1, 25), k=rng.randint(1, max_words))
        )

    templates = {f"t{index}": [sample_line(14)] for index in range(12)}
    texts = ["\n".join(sample_line(40) for _ in range(4)) for _ in range(30)]
    expected = [
        (doc_id, block_index, label, score)
        for doc_id, text in enumerate(texts)
        for block_index, block_text in enumerate(text.split("\n"))
        for label, [template] in templates.items()
        if (
            score := len({*block_text.split()} & {*template.split()})
            / len({*template.split()})
        )
        >= containment
    ]
    result_df = scan_licenses(
        documents(spark, [make_document_row(*entry) for entry in enumerate(texts)]),
        templates,
        containment,
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(result_df))
    assert len(expected) > 30
    assert_same_rows(
        [(row.doc_id, *match) for row in result_df.collect() for match in row.matches],
        expected,
    )


def test_labels_license_phrases_and_notices(spark):
    reworded_notice = (
        "Permission is granted, free of charge, to any person obtaining a copy"
    )
    two_notice_line = "All rights reserved. SPDX-License-Identifier: BSD"
    cases = {
        "See the MIT\nlicense; or: CC-BY cc by": (
            9,
            3,
            2,
            7,
            ["cc-by", "mit"],
            ["cc-by", "mit"],
            0.0,
        ),
        "x\nLicensed under CC BY-NC 4.0.": (
            8,
            1,
            3,
            3,
            ["cc-by"],
            ["cc-by", "cc-by-nc"],
            1.0,
        ),
        "Licensed under the GNU Lesser General Public License": (
            8,
            0,
            None,
            None,
            [],
            ["lgpl"],
            1.0,
        ),
        "Licensed under the GNU General Public License": (
            7,
            1,
            3,
            3,
            ["gpl"],
            ["gpl"],
            1.0,
        ),
        reworded_notice: (12, 0, None, None, [], ["mit"], 12 / 13),
        two_notice_line: (7, 0, None, None, [], ["all-rights-reserved", "bsd"], 1.0),
        "They submit license plates; acc by": (6, 0, None, None, [], [], 0.0),
    }
    result_df = scan_licenses(
        documents(spark, [make_document_row(None, text) for text in cases] * 2)
    )
    assert_same_rows(result_df.drop("doc_id", "matches"), [*cases.values()] * 2)


def test_handles_edge_case_rows_and_empty_table(spark):
    result_df = scan_licenses(documents(spark, edge_case_rows())).select(
        "doc_id", "n_base", "labels", "score"
    )
    assert_same_rows(result_df, [(row[0], 0, [], 0.0) for row in edge_case_rows()])
    assert scan_licenses(documents(spark, [])).isEmpty()
