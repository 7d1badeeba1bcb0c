from importlib import resources

from macropanel.llm.licenses import scan_licenses
from tests.llm.helpers import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

RESERVED = "LicenseRef-All-Rights-Reserved"


def wording(name):
    return (
        resources.files("macropanel.llm")
        .joinpath(f"license_texts/{name}.txt")
        .read_text()
    )


def test_matches_equivalent_license_texts_and_rejects_modified_ones(spark):
    mit, bsd, apache = map(wording, ["MIT", "BSD-3-Clause", "Apache-2.0"])
    bsd_variant = bsd.replace("HOLDER", "OWNER").replace("1.", "*").replace("2.", "(b)")
    # The copyright holders are fictional. The last cases are deliberately altered not to match.
    cases = [
        (mit, "MIT", "text"),
        (
            f"The MIT License (MIT)\n\nCopyright (c) 2021 A. N. Other\n\n{mit}",
            "MIT",
            "text",
        ),
        (
            " ".join(mit.upper().replace("SUBLICENSE", "SUB-LICENCE").split()),
            "MIT",
            "text",
        ),
        (
            f"© 1999 Example Inc. All rights reserved.\r\n{bsd_variant}",
            "BSD-3-Clause",
            "text",
        ),
        (wording("BSD-2-Clause").replace(" and ", " & "), "BSD-2-Clause", "text"),
        (
            f"Copyright 2020 Example\n{apache}".replace("\n", "\n# "),
            "Apache-2.0",
            "text",
        ),
        (
            f"{generate_text(1, 20)}\n\n{wording('MPL-2.0')}\n{generate_text(2, 20)}",
            "MPL-2.0",
            "paragraph",
        ),
        (
            f"{generate_text(1, 20)}\nLicenced under CC BY-SA 4.0!\n{generate_text(2, 9)}",
            "CC-BY-SA-4.0",
            "line",
        ),
        ("// SPDX-License-Identifier: GPL-2.0-only\nint main;", "GPL-2.0-only", "line"),
        ("Copyright 2020 Example. Released under the MIT License.", "MIT", "text"),
        (
            f"{generate_text(1, 20)}\nCopyright 2020 Example. All rights reserved.",
            RESERVED,
            "line",
        ),
        (mit.replace("without restriction", "with restriction"), None, None),
        (f"{mit}It shall be used for good only.", None, None),
        ("This is not released under the MIT License.", None, None),
        ("Copyright 2020 Example", None, None),
    ]
    licenses_df = scan_licenses(
        make_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert [(row.license, row.scope) for row in sorted(licenses_df.collect())] == [
        c[1:] for c in cases
    ]


def test_matches_full_text_of_long_licenses(spark):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0-only",
        "GPL-3.0-only",
        "LGPL-3.0-only",
        "MPL-2.0",
    ]
    cases = [(wording(f"{name}.full"), name, "text") for name in names]
    apache = wording("Apache-2.0.full")
    # The last case is deliberately altered not to match.
    cases += [
        (
            apache.replace("http:", "https:").replace("\n", "\r\n# "),
            "Apache-2.0",
            "text",
        ),
        (apache.partition("APPENDIX")[0], "Apache-2.0", "text"),
        (
            apache.replace("irrevocable", "revocable").partition("APPENDIX")[0],
            None,
            None,
        ),
    ]
    licenses_df = scan_licenses(
        make_documents_df(spark, [(i, case[0]) for i, case in enumerate(cases)])
    )
    assert [(row.license, row.scope) for row in sorted(licenses_df.collect())] == [
        c[1:] for c in cases
    ]


def test_selects_most_restrictive_license_and_none_for_edge_case_rows(
    spark, either_size
):
    text = "Released under the MIT License.\nLicensed under CC BY-NC 4.0.\nAll rights reserved."
    licenses_df = scan_licenses(
        make_documents_df(
            spark, [*make_edge_case_rows(), (9, text), (9, text), (None, text)]
        )
    )
    license_info = (
        "CC-BY-NC-4.0",
        "noncommercial",
        "line",
        ["CC-BY-NC-4.0", RESERVED, "MIT"],
    )
    unmatched = [(doc_id, None, None, None, []) for doc_id, _ in make_edge_case_rows()]
    assert to_sorted_tuples(licenses_df) == to_sorted_tuples(
        [*unmatched, (9, *license_info), (9, *license_info), (None, *license_info)]
    )


def test_supports_custom_catalog_and_empty_inputs(spark):
    catalog_rows = [
        ("House", "internal", "Share it, but be kind."),
        ("Blank", "internal", None),
    ]
    catalog_df = spark.createDataFrame(
        catalog_rows, "license string, category string, text string"
    )
    documents_df = make_documents_df(spark, [(1, "SHARE IT\nbut be kind"), (2, "")])
    assert to_sorted_tuples(
        scan_licenses(documents_df, catalog_df).select("doc_id", "license")
    ) == [
        (1, "House"),
        (2, None),
    ]
    assert (
        scan_licenses(documents_df, catalog_df.limit(0))
        .filter("license IS NULL")
        .count()
        == 2
    )
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
