"""Tests that license detection ignores formatting but requires the complete, unmodified wording."""

import re
import textwrap
from functools import partial
from importlib.resources import files

import pytest

from pairmill.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    built_in_catalog,
    read_catalog,
)
from pairmill.llm.licenses import scan_licenses
from pairmill.session import create_local_df
from tests.llm.corpus import documents, make_documents_df, make_edge_case_texts
from tests.support import physical_plan, collect_tuples


def read_license_body(name):
    return (
        (files("pairmill.llm") / "license_texts" / f"{name}.txt")
        .read_text()
        .split("\n\n", 2)[2]
    )


def test_matching_ignores_formatting_and_spelling_variants_but_not_wording(spark):
    # The copyright holders are fictional.
    mit = read_license_body("MIT")
    bsd = read_license_body("BSD-3-Clause")
    cases = [
        (
            f"Copyright (c) 2019 Ada Example\nCopyright © 2021 Example Ltd\n\n{mit}",
            "MIT",
        ),
        (f"MIT LICENCE\n\n{mit.upper()}".replace("\n", "\r\n"), "MIT"),
        (textwrap.indent(f"(C) 2020 Example\n{textwrap.fill(mit, 30)}", " * "), "MIT"),
        (mit.replace(" ", "\n"), "MIT"),
        (
            mit.replace("sublicense", "sub-licence")
            .replace('"', "“")
            .replace("and/or", "&/or"),
            "MIT",
        ),
        (f"Copyright 1999 Example\nAll rights reserved.\n\n{bsd}", "BSD-3-Clause"),
        (bsd.replace("1.", "*").replace("2.", "(b)"), "BSD-3-Clause"),
        (
            "\r" * 200_000 + "© Example\r" + read_license_body("BSD-2-Clause"),
            "BSD-2-Clause",
        ),
        (mit.replace("without restriction", "with restriction"), None),
        (f"{mit}\nThe Software shall be used for Good.", None),
        (f"Copyright holders may revoke this at any time.\n{mit}", None),
        (mit[:-40], None),
    ]
    result_df = scan_licenses(
        documents(spark, [text for text, _ in cases]), built_in_catalog(spark)
    )
    assert collect_tuples(result_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases)
    ]
    assert "Python" not in physical_plan(result_df)


def test_ignores_copyright_statement_variants_but_not_added_conditions(spark):
    # The copyright holders and their conditions are fictional.
    mit = read_license_body("MIT")
    apache = (files("pairmill.llm") / "license_texts" / "Apache-2.0.txt").read_text()
    statements = [
        "The MIT License (MIT)\n\nCopyright (c) 2014-present, J. R. Example <jr@example.org> (https://example.org)",
        "Copyright The Example Authors",
        "(The MIT License)\n# Copyright Ada Example and contributors\n# Copyright 2001, 2003 by Example Co., Ltd.",
        "MIT License Copyright (c) 2020 Ada",
        "Copyright 2020 Ada. All rights reserved.",
        "Copyright (c) 2020",
    ]
    conditions = [
        ". Commercial use is forbidden.",
        ", not for resale",
        "; academic purposes",
        " Inc. Evaluation copy",
    ]
    cases = [
        (f"{statement}{separator}{mit}", "MIT")
        for statement in statements
        for separator in ("\n\n", " ")
    ]
    cases += [
        (f"Copyright (c) 2020 Ada{condition}\n{mit}", None) for condition in conditions
    ]
    cases += [
        (" ".join(f"Copyright (c) 2020 Ada {mit}".split()), "MIT"),
        (f"Non-commercial MIT License\n{mit}", None),
        ("Copyright 2020 Ada. All rights reserved.", ALL_RIGHTS_RESERVED),
        (
            apache.replace("[yyyy] [name of copyright owner]", "2020 Example, Inc."),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX")[0], "Apache-2.0"),
        ("copyright 1 " * 200_000 + "(c) 2020 " * 200_000, None),
    ]
    result_df = scan_licenses(
        documents(spark, [text for text, _ in cases]), built_in_catalog(spark)
    )
    assert collect_tuples(result_df, "doc_id", "license") == [
        (doc_id, name) for doc_id, (_, name) in enumerate(cases)
    ]


def test_full_licenses_match_by_normalized_text_regardless_of_wrapping(spark):
    license_texts = {
        file.name: file.read_text()
        for file in (files("pairmill.llm") / "license_texts").iterdir()
    }
    transforms = [
        str,
        str.upper,
        lambda text: text.replace(" the ", " a ", 1),
        lambda text: text[: len(text) // 2],
    ]
    transforms += [
        partial(textwrap.fill, width=width, break_long_words=False)
        for width in (25, 72, 10**6)
    ]
    texts = [
        transform(text) for text in license_texts.values() for transform in transforms
    ]

    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    license_by_text = {
        normalize(text): re.sub(r"(_header)?\.txt", "", name)
        for name, text in license_texts.items()
    }
    result_df = scan_licenses(documents(spark, texts), built_in_catalog(spark))
    assert collect_tuples(result_df, "doc_id", "license") == [
        (doc_id, license_by_text.get(normalize(text)))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.usefixtures("without_broadcast")
def test_notices_require_full_lines_and_edge_case_rows_do_not_match(spark):
    multi_notice_text = "Prose.\n// SPDX-License-Identifier: Zlib\nLicenced under CC-BY-NC 4.0\nAll rights reserved."
    rows = [
        (None, "Released under the MIT License."),
        (-2, multi_notice_text),
        (-1, "It was not released under the MIT License."),
    ]
    result_df = scan_licenses(
        make_documents_df(spark, [*rows, *rows, *enumerate(make_edge_case_texts())]),
        built_in_catalog(spark),
    )
    expected = [
        (None, "MIT", ["MIT"]),
        (-2, None, ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED, "Zlib"]),
    ]
    expected += [
        (doc_id, None, []) for doc_id in range(-1, len(make_edge_case_texts()))
    ]
    assert collect_tuples(result_df, "doc_id", "license", "notices") == expected


def test_supports_file_based_and_empty_catalogs(spark, tmp_path):
    for name, text in {
        "House-1.0": "Use it,\nbut kindly.",
        "Twin": "use it but kindly",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs_df = documents(spark, ["USE IT BUT KINDLY", ""])
    result_df = scan_licenses(docs_df, read_catalog(spark, str(tmp_path)))
    assert collect_tuples(result_df, "doc_id", "license") == [
        (0, "House-1.0"),
        (1, None),
    ]
    assert (
        collect_tuples(
            scan_licenses(
                docs_df, create_local_df(spark, [], "license string, text string")
            ),
            "license",
        )
        == [(None,)] * 2
    )
    assert scan_licenses(documents(spark, []), built_in_catalog(spark)).collect() == []
