"""Tests for licence notice matching and inheritance from the nearest licence file."""

import math
import textwrap

import pytest

from parcelscope.llm.license_templates import PROPRIETARY, TEMPLATES
from parcelscope.llm.licenses import scan_licenses
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import disable_broadcast_and_coalescing, frame, rows, unordered

# The copyright holder is fictional.
COPYRIGHT_HEADER = "Copyright (c) 2020 Example Widgets Ltd.\nAll rights reserved.\n\n"
FULL_TEXTS = {name: text for name, text in TEMPLATES if len(text) > 150}


def create_files_df(spark, data):
    return with_conflicting_columns(
        frame(spark, "doc_id long, path string, text string", data)
    )


def test_detects_license_in_headers_footers_and_license_files(spark):
    def make_source_file(text):
        return (
            textwrap.indent(COPYRIGHT_HEADER + textwrap.fill(text, 72), " * ", bool)
            + "\nint main() {}"
        )

    cases = [
        *(
            (name, "main.c", make_source_file(text))
            for name, text in FULL_TEXTS.items()
        ),
        *(
            (name, "COPYING", COPYRIGHT_HEADER + text)
            for name, text in FULL_TEXTS.items()
        ),
        ("MIT", "a", f"{generate_text(0, 50_000)} Released under the MIT License."),
        (
            "CC-BY-NC-4.0",
            "a",
            f"{generate_text(0, 16)}\nLicensed under CC BY-NC 4.0.\n{generate_text(1, 16)}",
        ),
        ("CC-BY-4.0", "a", f"{COPYRIGHT_HEADER}LICENSED UNDER CC BY 4.0"),
        (
            "GPL-3.0",
            "a",
            "This work is licensed under the GNU General Public License, version 3.",
        ),
        (
            "GPL-2.0",
            "LICENSE",
            f"GNU GENERAL PUBLIC LICENSE\nVersion 2, 1991\n\n{generate_text(0, 99)}",
        ),
        ("LGPL-2.1", "a", "// SPDX-License-Identifier: LGPL-2.1-only"),
        (PROPRIETARY, "a", COPYRIGHT_HEADER),
        (
            None,
            "a",
            "He lost his driving license. The software has conditions under the hood.",
        ),
    ]
    data = [(n, f"{n}/{filename}", text) for n, (_, filename, text) in enumerate(cases)]
    actual = rows(
        scan_licenses(create_files_df(spark, data)).orderBy("doc_id"), "license"
    )
    assert actual == [(name,) for name, _, _ in cases]


def test_line_wrapping_does_not_change_detected_license(spark):
    notices = {
        "MIT": "Released under the MIT\nLicense.",
        "GPL-2.0": "Licensed under the GNU General Public License,\nversion 2.",
        "GPL-3.0": "Licensed under the GNU General Public License,\nversion 3.",
        "BSD-3-Clause": FULL_TEXTS["BSD-3-Clause"],
    }
    data = [
        (n, name, f"{generate_text(0, 5)}\n{wrapped}\n{generate_text(1, 16)}")
        for name, text in notices.items()
        for n, wrapped in enumerate(
            (" ".join(text.split()), text, "\n# ".join(text.split()))
        )
    ]
    results = scan_licenses(create_files_df(spark, data)).orderBy("doc_id").collect()
    for name in notices:
        one_line, wrapped, word_per_line = (row for row in results if row.path == name)
        assert one_line.license == wrapped.license == word_per_line.license == name
        assert one_line.similarity == wrapped.similarity <= word_per_line.similarity


def test_adjacent_line_does_not_lower_notice_similarity(spark):
    files_df = create_files_df(
        spark, [(1, "a", "Parser for the logs\nLicensed under the MIT License.")]
    )
    assert rows(scan_licenses(files_df), "license", "similarity") == [("MIT", 1.0)]


def test_custom_templates_without_legal_keywords_match_headers(spark):
    # The licence terms are fictional.
    templates = [
        ("Tea", "Do as you like and buy me a tea."),
        ("Home", "Keep this in the house."),
    ]
    texts = [
        "# Do as you like\n# and buy me a tea.",
        "// Keep this in the house.",
        "I like tea.",
    ]
    data = [
        (n, "main.c", f"{text}\n{generate_text(n, 99)}") for n, text in enumerate(texts)
    ]
    result_df = scan_licenses(create_files_df(spark, data), templates).orderBy("doc_id")
    assert rows(result_df, "license", "similarity") == [
        ("Tea", 1.0),
        ("Home", 1.0),
        (None, None),
    ]


def test_heading_takes_precedence_over_licenses_mentioned_in_body(spark):
    body = f"{COPYRIGHT_HEADER}You may combine this work with one under:\n\n{FULL_TEXTS['AGPL-3.0']}"
    headings = {
        "GPL-3.0": "  GNU GENERAL PUBLIC LICENSE\r\n   Version 3, 29 June 2007\r",
        "GFDL-1.3": "\n\n GNU Free Documentation License\n Version 1.3, 3 November 2008",
        "Apache-2.0": "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/",
        "MPL-1.1": "MOZILLA PUBLIC LICENSE\nVersion 1.1",
        "AGPL-3.0": "Our licence",
    }
    data = [
        (n, f"{n}/LICENSE", f"{heading}\n\n{body}")
        for n, heading in enumerate(headings.values())
    ]
    actual = rows(
        scan_licenses(create_files_df(spark, data)).orderBy("doc_id"), "license"
    )
    assert actual == [(name,) for name in headings]


def test_files_inherit_from_nearest_recognised_license_file(spark):
    data = [
        (1, "repo/LICENSE", FULL_TEXTS["MIT"]),
        (2, "./repo//src/deep/a.py", None),
        (3, "repo/vendor/licence.txt", FULL_TEXTS["ISC"]),
        (4, "repo/vendor/x/LICENSE", "Ask us."),
        (5, "repo/vendor/x/b.py", ""),
        (5, "repo/vendor/x/b.py", ""),
        (6, "repo/vendor/c.py", FULL_TEXTS["MPL-2.0"]),
        (7, "repo/vendors/d.py", ""),
        (8, "repo2/e.py", ""),
        (9, None, FULL_TEXTS["MIT"]),
        (10, "", ""),
        (None, None, None),
    ]
    with disable_broadcast_and_coalescing(spark):
        result_df = scan_licenses(create_files_df(spark, data))
    vendor_license = ("ISC", "inherited", "repo/vendor/licence.txt")
    assert unordered(
        rows(result_df, "doc_id", "license", "origin", "license_path")
    ) == [
        (None, None, "none", None),
        (1, "MIT", "own", "repo/LICENSE"),
        (2, "MIT", "inherited", "repo/LICENSE"),
        (3, "ISC", "own", "repo/vendor/licence.txt"),
        *((4, *vendor_license), (5, *vendor_license), (5, *vendor_license)),
        (6, "MPL-2.0", "own", "repo/vendor/c.py"),
        (7, "MIT", "inherited", "repo/LICENSE"),
        (8, None, "none", None),
        (9, "MIT", "own", None),
        (10, None, "none", None),
    ]


def test_computes_cosine_similarity_and_breaks_ties_by_name(spark):
    templates = [("b", "license one"), ("a", "license one"), ("c", "license two")]
    files_df = create_files_df(
        spark, [(1, "LICENSE", "License one more"), (2, "x/y", "")]
    )
    # 'license' appears in every template, so its IDF is 1, as for the two out-of-vocabulary terms.
    rare_idf = 1 + math.log(3 / 2)
    cosine = pytest.approx(math.sqrt((1 + 2 * rare_idf**2) / (3 + 2 * rare_idf**2)))
    assert (
        rows(scan_licenses(files_df, templates), "license", "similarity")
        == [("a", cosine)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(scan_licenses(create_files_df(spark, []))) == []
