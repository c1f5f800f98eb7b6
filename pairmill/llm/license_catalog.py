"""Catalog of the license texts and notices used for license detection."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    lit,
    regexp_replace,
    struct,
    transform,
)

from pairmill.sources.files import verbatim

# Prefixes of one-line notices, and the license aliases those notices use, keyed by SPDX identifier.
NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
    "This file is licensed under",
    "This project is licensed under",
)
LICENSE_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU GPL v3", "GPLv3"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "Unlicense": ("Unlicense",),
}
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
# In long licenses, the text after this marker only explains how to apply the license and is often omitted.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _rows(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    structs = (
        struct(lit(name).alias("license"), lit(text).alias("text"))
        for name, text in entries
    )
    return spark.range(0, 1, 1, 1).select(inline(array(*structs)))


def built_in_catalog(spark: SparkSession) -> DataFrame:
    """Return ``license, text`` for the full texts and standard headers in ``license_texts``, plus one-line notices."""
    license_dir = files(__package__) / "license_texts"
    license_files = (
        (file.name.removesuffix(".txt"), file) for file in license_dir.iterdir()
    )
    texts = [
        (name.removesuffix("_header"), file.read_text(encoding="utf-8"))
        for name, file in license_files
    ]
    terms = [
        (name, text.partition(_END_OF_TERMS)[0])
        for name, text in texts
        if _END_OF_TERMS in text
    ]
    texts += [
        (name, text + suffix) for name, text in terms for suffix in ("", _END_OF_TERMS)
    ]
    spdx_tags = [
        (name, f"SPDX-License-Identifier: {name}")
        for name in {*LICENSE_NAMES, *dict(texts)}
    ]
    aliases_df = _rows(
        spark,
        [(name, alias) for name, aliases in LICENSE_NAMES.items() for alias in aliases],
    )
    prefixes = lit(
        [
            f"{prefix} {article}"
            for prefix in NOTICE_OPENINGS
            for article in ("", "a ", "the ")
        ]
    )
    notices_df = aliases_df.select(
        "license", explode(transform(prefixes, lambda prefix: concat(prefix, "text")))
    )
    return _rows(
        spark,
        [*sorted(texts + spdx_tags), (ALL_RIGHTS_RESERVED, "All rights reserved.")],
    ).union(notices_df)


def read_catalog(spark: SparkSession, license_dir: str) -> DataFrame:
    """Read ``license, text`` from a directory of ``<identifier>.txt`` files, such as the SPDX License List texts."""
    texts_df = spark.read.text(
        verbatim(license_dir), wholetext=True, pathGlobFilter="*.txt"
    )
    license_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return texts_df.select(license_id.alias("license"), col("value").alias("text"))
