import textwrap

import pytest

from tests.llm.corpus import make_corpus_df, random_text, collect_checked_rows
from wakeline.llm.license_texts import LICENSE_TEXTS
from wakeline.llm.licenses import builtin_licenses, scan_licenses
from wakeline.runtime import create_local_df

pytestmark = pytest.mark.usefixtures("no_python_tasks")


def test_detects_licenses_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    commented_mit = textwrap.indent(
        textwrap.fill(LICENSE_TEXTS["MIT"].upper(), 50), "# "
    ).replace(" AND ", " & ")
    bsd_variant = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("1.", "a)")
        .replace("2.", "*")
        .replace("copyright holder", "copyright owner")
    )
    expected = {
        None: (None, []),
        "": (None, []),
        "...\n\n": (None, []),
        f"The MIT Licence\r\n\r\n# Copyright (c) 2031 Ada Nobody\n{commented_mit}": (
            "MIT",
            ["MIT"],
        ),
        f"© 2031 Nobody Ltd\nAll rights reserved.\n{bsd_variant}": (
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        LICENSE_TEXTS["Apache-2.0"]
        .replace("http:", "https:")
        .replace('"', "“"): ("Apache-2.0", ["Apache-2.0"]),
        LICENSE_TEXTS["MIT"].replace("without restriction", "with restriction"): (
            None,
            [],
        ),
        f"{random_text(1, 20)}\n{LICENSE_TEXTS['MPL-2.0']}\n{random_text(2, 20)}": (
            None,
            ["MPL-2.0"],
        ),
        f"Licensed under CC BY-NC 4.0.\n{random_text(3, 200_000)}\n// SPDX-License-Identifier: ISC": (
            None,
            ["CC-BY-NC-4.0", "ISC"],
        ),
        "It was not released under the MIT License.": (None, []),
    }
    docs_df = make_corpus_df(
        spark, [(doc_id, text) for text in expected for doc_id in (None, 1, 1)]
    )

    rows = collect_checked_rows(
        scan_licenses(docs_df.selectExpr("*", "1 AS license"), builtin_licenses(spark))
    )

    assert len(rows) == 3 * len(expected)
    assert [(row.license, row.licenses) for row in rows] == [
        expected[row.text] for row in rows
    ]


def test_custom_licenses_match_without_broadcast_and_can_share_text(spark, as_if_large):
    custom_licenses = [
        ("B", "Do as you like."),
        ("A", "do as you LIKE"),
        ("Blank", "--"),
        (None, "Other"),
        ("None", None),
    ]
    docs_df = make_corpus_df(
        spark,
        [
            *((doc_id, "Do as\nyou like!") for doc_id in range(9)),
            (9, "Other"),
            (10, ""),
        ],
    )

    rows = collect_checked_rows(
        scan_licenses(
            docs_df,
            create_local_df(spark, custom_licenses, "license string, text string"),
        ).orderBy("doc_id")
    )

    assert [(row.license, row.licenses) for row in rows] == [("A", ["A", "B"])] * 9 + [
        (None, [])
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_licenses(make_corpus_df(spark, []), builtin_licenses(spark))
        .select("license", "licenses")
        .isEmpty()
    )
