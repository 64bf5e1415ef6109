"""Load known licence texts as ``(licence, text)`` DataFrames, named by SPDX identifier."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

# Maps each licence family to its common names and its versions.
_FAMILIES = {
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "Apache": (["Apache License", "Apache"], ["2.0"]),
    "BSD-2-Clause": (["BSD 2-Clause License", "2-Clause BSD License"], []),
    "BSD-3-Clause": (["BSD 3-Clause License", "3-Clause BSD License"], []),
    "CC-BY": (["CC BY", "Creative Commons Attribution"], ["3.0", "4.0"]),
    "CC-BY-NC": (
        ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-ND": (["CC BY-NC-ND"], ["3.0", "4.0"]),
    "CC-BY-NC-SA": (["CC BY-NC-SA"], ["3.0", "4.0"]),
    "CC-BY-ND": (
        ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
        ["3.0", "4.0"],
    ),
    "CC-BY-SA": (
        ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
        ["3.0", "4.0"],
    ),
    "CC0": (["CC0"], ["1.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["2.0", "3.0"]),
    "ISC": (["ISC License"], []),
    "LGPL": (["GNU Lesser General Public License", "GNU LGPL", "LGPL"], ["2.1", "3.0"]),
    "MIT": (["MIT License", "MIT"], []),
    "MPL": (["Mozilla Public License", "MPL"], ["2.0"]),
}
# A one-sentence notice combines one option from each list, followed by the licence name.
_NOTICE_PARTS = (
    [
        "",
        "This work is",
        "This software is",
        "This project is",
        "This file is",
        "Content is",
    ],
    ["licensed", "released", "distributed", "available"],
    ["under", "under the", "under the terms of the"],
)


def load_bundled_licences(spark: SparkSession) -> DataFrame:
    """Load the full texts, file headers and typical notices of common licences."""
    rows = [
        *_generate_text_variants(),
        *_generate_notices(),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    licences, texts = zip(*rows)
    return spark.createDataFrame(pa.table({"licence": licences, "text": texts}))


def read_licences(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files named ``<licence>.txt``, such as those in the SPDX licence list."""
    return spark.read.text(pattern, wholetext=True).select(
        regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence"),
        col("value").alias("text"),
    )


def _generate_text_variants() -> Iterator[tuple[str, str]]:
    """Yield each bundled text, plus variants without the title or appendix that copies often omit."""
    for file in (files(__package__) / "licence_texts").iterdir():
        licence = file.name.removesuffix(".txt")
        text = file.read_text("utf-8").strip()
        if licence.endswith(".header"):
            yield licence.removesuffix(".header"), text
            continue
        for body in text, text.partition("\n\n")[2]:
            yield licence, body
            yield licence, "".join(body.partition("END OF TERMS AND CONDITIONS")[:2])


def _generate_notices() -> Iterator[tuple[str, str]]:
    for family, (names, versions) in _FAMILIES.items():
        for version in versions or [""]:
            licence = f"{family}-{version}" if version else family
            version_variants = {version, version.removesuffix(".0")}
            yield licence, f"SPDX-License-Identifier: {licence}"
            version_prefixes = ["", "v", "version"] if version else [""]
            for parts in product(
                *_NOTICE_PARTS, names, version_prefixes, version_variants
            ):
                yield licence, " ".join(parts)
