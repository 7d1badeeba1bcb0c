"""Default licence catalog for licence scans.

`license_texts` contains the text of short licences, and the standard file headers and full texts
(`.full.txt`) of long ones. A GNU licence's text alone does not grant later versions, so it is
classified as "-only". One-line notices are generated from each licence's names and common grant
phrases; a licence without a text file is detected by these notices only.
"""

from __future__ import annotations

import json
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "noncommercial", "proprietary")

# SPDX identifier, category, and aliases used in notices.
_LICENSES = (
    ("CC0-1.0", "public-domain", ("CC0", "CC0 1.0 Universal")),
    ("Unlicense", "public-domain", ()),
    ("0BSD", "permissive", ("Zero-Clause BSD",)),
    ("Apache-2.0", "permissive", ("Apache License 2.0", "Apache License, Version 2.0")),
    ("BSD-2-Clause", "permissive", ("2-Clause BSD", "Simplified BSD")),
    ("BSD-3-Clause", "permissive", ("3-Clause BSD", "New BSD")),
    ("CC-BY-4.0", "permissive", ("Creative Commons Attribution 4.0 International",)),
    ("ISC", "permissive", ()),
    ("MIT", "permissive", ()),
    ("Zlib", "permissive", ()),
    (
        "AGPL-3.0-only",
        "copyleft",
        ("AGPLv3", "GNU Affero General Public License, version 3"),
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        ("Creative Commons Attribution-ShareAlike 4.0 International",),
    ),
    (
        "GPL-2.0-only",
        "copyleft",
        ("GPL-2.0", "GPLv2", "GNU General Public License, version 2"),
    ),
    (
        "GPL-2.0-or-later",
        "copyleft",
        ("GNU General Public License, version 2 or later",),
    ),
    (
        "GPL-3.0-only",
        "copyleft",
        ("GPL-3.0", "GPLv3", "GNU General Public License, version 3"),
    ),
    (
        "GPL-3.0-or-later",
        "copyleft",
        ("GNU General Public License, version 3 or later",),
    ),
    (
        "LGPL-3.0-only",
        "copyleft",
        ("LGPLv3", "GNU Lesser General Public License, version 3"),
    ),
    (
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
    ),
    (
        "CC-BY-NC-4.0",
        "noncommercial",
        ("Creative Commons Attribution-NonCommercial 4.0 International",),
    ),
    (
        "CC-BY-NC-SA-4.0",
        "noncommercial",
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",),
    ),
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_SUBJECTS = ("", "This work is", "This project is", "This software is")
_GRANTS = ("licensed under", "released under", "distributed under")
_ARTICLES = ("", "a", "the", "the terms of the")
# Text after this marker explains how to apply the licence and is often omitted from copies.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def build_known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row per known licence text or notice: `license`, `category` and `text`."""
    entries = [(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved.")]
    for license_id, category, aliases in _LICENSES:
        notices = product(
            _SUBJECTS, _GRANTS, _ARTICLES, (license_id, *aliases), ("", "License")
        )
        texts = [f"SPDX-License-Identifier: {license_id}", *map(" ".join, notices)]
        for filename in (f"{license_id}.txt", f"{license_id}.full.txt"):
            file = resources.files(__package__) / "license_texts" / filename
            if file.is_file():
                texts.append(file.read_text("utf-8"))
                terms, end_marker, appendix = texts[-1].partition(_END_OF_TERMS)
                if appendix:
                    texts.append(terms + end_marker)
        entries += [(license_id, category, text) for text in texts]
    rows = F.from_json(F.lit(json.dumps(entries)), "array<array<string>>")
    return spark.tvf.explode(rows).selectExpr(
        "col[0] license", "col[1] category", "col[2] text"
    )
