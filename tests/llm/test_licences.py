import random
import re
import textwrap
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import licence_templates as wording
from tallyhouse.llm import plans
from tallyhouse.llm.licence_templates import Template
from tallyhouse.llm.licences import scan_licences
from tests.building import make_df
from tests.comparing import assert_rows, executed_plan
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    add_conflicting_columns,
)


def dice_coefficient(left, right):
    left, right = (set(pairwise(re.findall(r"\w+", text))) for text in (left, right))
    return 2 * len(left & right) / (len(left) + len(right))


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_pruned_search_matches_brute_force(spark, threshold):
    rng = random.Random(6)
    templates = [
        Template(f"L{i}", generate_text(i % 7, 3 + 2 * i, vocabulary=12))
        for i in range(20)
    ]
    texts = [
        f"{rng.choice(templates).text} {generate_text(seed, seed % 9, vocabulary=14)}"
        for seed in range(150)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        neg_dice, licence = min(
            (-dice_coefficient(text, template.text), template.licence)
            for template in templates
        )
        expected.append(
            (doc_id, licence, -neg_dice)
            if -neg_dice >= threshold
            else (doc_id, None, None)
        )
    scanned_df = scan_licences(make_documents_df(spark, texts), templates, threshold)
    assert_rows(scanned_df.select("doc_id", "licence", "dice"), expected)


def test_detects_licences_as_whole_texts_paragraphs_lines_and_sentences(spark):
    # The copyright holders and surrounding text are synthetic.
    body = generate_text(1, 3000)
    bsd_3_clause = (
        f"{wording.BSD_GRANT}\n{wording.BSD_THIRD_CLAUSE}\n{wording.BSD_TERMS}"
    )
    cases = {
        f"Copyright (c) 2020 Some One\n\n{wording.MIT_GRANT}\n\n{wording.MIT_TERMS}": [
            "MIT"
        ],
        bsd_3_clause.replace("\n", "\n * "): ["BSD-3-Clause"],
        f"{body}\r\n#\r\n{wording.GNU_HEADER.format('General Public License', 2)}\n\n{body}": [
            "GPL-2.0-or-later"
        ],
        f"{body}\nRELEASED under the MIT licence!\n{body}\nLicensed under CC BY-SA 3.0": [
            "CC-BY-SA-3.0",
            "MIT",
        ],
        f"{body}\n© 2021 Example Things Ltd. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"{body}. Text is available under CC0 1.0. {body}": ["CC0-1.0"],
        "The pilot was licensed under the laws of the state.\nThis work is licensed under the Foo License": [],
    }
    assert_rows(
        scan_licences(make_documents_df(spark, cases)).select("text", "licences"),
        cases.items(),
    )


def test_quoted_licence_takes_precedence_over_short_notice(spark):
    # Adding a word to the last sentence makes the match inexact. A separate sentence is excluded from the match.
    quotes = [
        f"{wording.BSD_GRANT.removesuffix('.')} Amen.",
        f"{wording.BSD_GRANT} Amen.",
    ]
    scanned_df = scan_licences(
        make_documents_df(
            spark, [f"All rights reserved.\n\n{quote}" for quote in quotes]
        )
    )
    expected = [(0, "BSD-2-Clause", True, 2), (1, "BSD-2-Clause", False, 2)]
    assert_rows(
        scanned_df.selectExpr("doc_id", "licence", "dice < 1", "size(licences)"),
        expected,
    )


def test_detects_multiline_licence_in_long_text(spark):
    # The copyright holder and surrounding text are synthetic.
    body = generate_text(1, 3000)
    clauses = re.sub(r" (?=[12]\. )", "\n\n", wording.BSD_GRANT)
    clause_with_holder = wording.BSD_THIRD_CLAUSE.replace(
        "the copyright holder", "Example Things Ltd"
    )
    cases = [
        (f"{clauses}\n\n{wording.BSD_TERMS}", ["BSD-2-Clause"], True),
        (
            f"{clauses}\n\n{wording.BSD_THIRD_CLAUSE}\n\n{wording.BSD_TERMS}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            f"{clauses}\n\n{clause_with_holder}\n\n{wording.BSD_TERMS}",
            ["BSD-3-Clause"],
            False,
        ),
        (textwrap.fill(f"{wording.MIT_GRANT} {wording.MIT_TERMS}", 72), ["MIT"], True),
        (
            textwrap.fill(wording.GNU_HEADER.format("General Public License", 3), 60),
            ["GPL-3.0-or-later"],
            True,
        ),
        (
            "This work is licensed under the GNU General Public License,\nversion 3.",
            ["GPL-3.0"],
            True,
        ),
        ("Released\nunder\nthe\nMIT\nLicense\n" * 300, ["MIT"], True),
    ]
    scanned_df = scan_licences(
        make_documents_df(spark, [f"{body}\n{text}\n{body}" for text, *_ in cases])
    )
    expected = [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    assert_rows(scanned_df.selectExpr("doc_id", "licences", "dice = 1"), expected)


def test_detects_licence_after_copyright_statement_on_same_line(spark):
    # The copyright holders and surrounding text are synthetic.
    body = generate_text(1, 3000)
    reserved = "LicenseRef-All-Rights-Reserved"
    mit_text = " ".join(f"{wording.MIT_GRANT} {wording.MIT_TERMS}".split())
    cases = {
        "Copyright 2020 Acme Inc. Licensed under the Apache License, Version 2.0.": [
            "Apache-2.0"
        ],
        f"Intro. Copyright (c) 2020 Acme {mit_text}": ["MIT"],
        "Copyright © 2019-2021 Acme Inc. and its many affiliates, released under the MIT License": [
            "MIT"
        ],
        "Copyright 2020 Acme Inc. Released\nunder the MIT License": ["MIT"],
        "© 2020 J. Doe and the Regents of the Example College, all rights reserved": [
            reserved
        ],
        f"{body}. Copyright 2020 Acme. {body}. Licensed under CC BY 4.0. All rights reserved.": [
            "CC-BY-4.0",
            reserved,
        ],
        f"{wording.MIT_GRANT}\nCopyright 2020 J. Doe\n{wording.MIT_TERMS}": ["MIT"],
        "Copyright 2020 Acme, this work is licensed under the Foo License": [],
        "Copyright 2020": [],
    }
    expected = [
        (doc_id, licences, 1.0 if licences else None)
        for doc_id, licences in enumerate(cases.values())
    ]
    assert_rows(
        scan_licences(make_documents_df(spark, cases)).select(
            "doc_id", "licences", "dice"
        ),
        expected,
    )


def test_detects_adjacent_and_nested_licences(spark):
    bsd_2_clause = f"{wording.BSD_GRANT}\n{wording.BSD_TERMS}"
    bsd_3_clause = (
        f"{wording.BSD_GRANT}\n{wording.BSD_THIRD_CLAUSE}\n{wording.BSD_TERMS}"
    )
    cases = {
        f"{bsd_2_clause}\n{bsd_3_clause}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"{bsd_3_clause}\n{bsd_2_clause}": ["BSD-2-Clause", "BSD-3-Clause"],
        f"{bsd_3_clause}\n{bsd_3_clause}": ["BSD-3-Clause"],
        f"{wording.MIT_GRANT}\nLicensed under CC BY-NC 4.0.\n{wording.MIT_TERMS}": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "This work is licensed under the Unlicense. Licensed under the Apache License 2.0": [
            "Apache-2.0",
            "Unlicense",
        ],
    }
    assert_rows(
        scan_licences(make_documents_df(spark, cases)).select("text", "licences"),
        cases.items(),
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1.0])
def test_detection_matches_brute_force_over_line_spans(spark, threshold):
    rng = random.Random(7)
    templates = [
        Template(f"L{i}", generate_text(i, 4 + 3 * i, vocabulary=12)) for i in range(8)
    ]
    texts, expected = [], []
    for doc_id in range(120):
        noisy_quote = [
            word if rng.random() < 0.88 else "other"
            for word in rng.choice(templates).text.split()
        ]
        words = [
            *generate_text(100 + doc_id, 20, vocabulary=14).split(),
            *noisy_quote,
            *generate_text(300 + doc_id, 20, 14).split(),
        ]
        texts.append("".join(word + rng.choice("  \n") for word in words))
        lines = texts[-1].splitlines()
        spans = [
            " ".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        expected.append(
            (
                doc_id,
                any(
                    dice_coefficient(span, template.text) >= threshold
                    for span in spans
                    for template in templates
                ),
            )
        )
    scanned_df = scan_licences(make_documents_df(spark, texts), templates, threshold)
    assert_rows(scanned_df.selectExpr("doc_id", "licence IS NOT NULL"), expected)


def test_edge_case_inputs_have_no_matches_and_preserve_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a b"), (None, "a b")]
    scanned_df = scan_licences(
        add_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows), "dice", "_computed")
    )
    assert_rows(scanned_df, [(*row, None, "mine", None, []) for row in rows])
    assert_rows(scan_licences(make_documents_df(spark, [])), [])
    assert_rows(
        scan_licences(make_documents_df(spark, ["a b"]), templates=[]),
        [(0, "a b", None, None, [])],
    )


def test_plan_detects_all_sample_notices_without_python_udfs_or_joins(
    spark, sample_dir
):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], [name for line, name in notices.items() if line in doc["text"]])
        for doc in docs
    ]
    result_df = plans.licence_matches(spark, sample_dir).select("doc_id", "licences")
    assert not re.search("Python|Arrow|Join", executed_plan(result_df))
    assert_rows(result_df, expected)
