"""Recognising licences by the digest of their canonical wording, with built-in functions only.

In the spirit of the SPDX matching guidelines, the canonical form ignores case, white space,
punctuation, comment marks, list numbering, copyright lines, titles and equivalent spellings. Each
entire text is looked up, and so is each entire paragraph and line, since a notice is often one line
of a longer work. A changed, added or missing word makes a different licence, and no match.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import (
    document_key,
    repartition_texts,
    stored,
    join_document_results,
)
from macropanel.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    build_known_licenses,
)
from macropanel.operators.skew import Lookup

# Spellings that licences use interchangeably, each with the one that stands for it.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_BREAK = r"\r\n?|\n"
_COMMENT_PREFIX = r"^[\s#*/;%!<>-]*+"
# "Copyright" opens a notice only before a sign, a year or a placeholder. The notice ends with its
# line, or where a sentence that grants or reserves rights begins.
_COPYRIGHT = (
    r"(?:copyright[\s:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\s*+\d{4})"
    r".*?(?=all rights reserved|(?<=[.;] )(?:this|licen[cs]ed|released|distributed) |$)"
)
_NUMBERING = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\s++\S)"
_RIGHTS_RESERVED = "allrightsreserved"
# A whole canonical line such as "The MIT License (MIT)".
_TITLE = (
    r"^(?:the)?(?:mit|isc|zlib|0?bsd(?:[23]clause|zeroclause)?)license(?:mit|isc)?$"
)

_SCOPES = ("text", "paragraph", "line")


def scan_licenses(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Each row's `doc_id`, governing `license` with its `category` and `scope`, and `licenses`.

    `known` has a row (`license`, `category`, `text`) per wording, and defaults to `known_licenses`.
    `scope` says whether the whole text, a paragraph or a line matched. Of several licences the most
    restrictive governs, and then the first by name; a bare "All rights reserved" only if it stands
    alone. Null, empty and unmatched texts get nulls and no `licenses`. Repeated rows and rows
    without an id each get their row.
    """
    catalog = _build_license_lookup(
        build_known_licenses(documents.sparkSession) if known is None else known
    )
    matches = catalog.join(_compute_scope_digests(documents)).select(
        "*", F.inline("meanings")
    )

    # An unknown category counts as more restrictive than all known ones.
    freedom = F.array_position(
        F.array(*map(F.lit, reversed(CATEGORIES))), F.col("category")
    )
    precedence = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED, freedom, "license", "scope"
    )
    scope = F.get(F.array(*map(F.lit, _SCOPES)), "scope").alias("scope")
    findings = matches.groupBy("document").agg(
        F.min_by(F.struct("license", "category", scope), precedence).alias("governing"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
    )
    licenses = F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses")
    return join_document_results(documents, findings).select(
        "doc_id", "governing.*", licenses
    )


def _build_license_lookup(known: DataFrame) -> Lookup:
    """For each `digest`, the `meanings` of the known wordings that have it."""
    wordings = _canonicalize_lines(
        known.filter("license IS NOT NULL"), "license", "category"
    )
    digests = wordings.select(
        "license", "category", _compute_digest(_concat_lines(F.col("lines")))
    )
    meanings = F.collect_set(F.struct("license", "category")).alias("meanings")
    return Lookup(
        stored(digests.groupBy("digest").agg(meanings), "license-digests"), ["digest"]
    )


def _compute_scope_digests(documents: DataFrame) -> DataFrame:
    """The `digest` of each `document`'s text, paragraphs and lines, with the `scope`'s number."""
    lines = F.col("lines")
    marked = F.transform(
        _drop_headings(lines), lambda x: F.when(x == "", " ").otherwise(x)
    )
    paragraphs = F.split(F.array_join(marked, ""), " ")
    return (
        _canonicalize_lines(repartition_texts(documents), document_key())
        .select(
            "document",
            F.posexplode(F.array(F.array(_concat_lines(lines)), paragraphs, lines)),
        )
        .select("document", F.col("pos").alias("scope"), F.explode("col").alias("unit"))
        .select("document", "scope", _compute_digest(F.col("unit")))
    )


def _canonicalize_lines(texts: DataFrame, *keys: Column | str) -> DataFrame:
    """`keys` beside the `lines` of `text`, each reduced to its canonical letters and digits."""
    preferred = F.create_map(*map(F.lit, chain.from_iterable(_SPELLINGS.items())))

    def spelling(word: Column) -> Column:
        return F.when(word.isin(*_SPELLINGS), preferred[word]).otherwise(word)

    def canonical(line: Column) -> Column:
        wording = F.regexp_replace(
            line, f"{_COMMENT_PREFIX}(?:{_COPYRIGHT}|{_NUMBERING})", ""
        )
        return F.array_join(
            F.transform(F.split(wording, r"[^\p{L}\p{N}]+"), spelling), ""
        )

    text = F.replace(F.lower("text"), F.lit("&"), F.lit(" and "))
    return texts.select(
        *keys, F.transform(F.split(text, _LINE_BREAK), canonical).alias("lines")
    )


def _drop_headings(lines: Column) -> Column:
    return F.filter(
        lines, lambda line: (line != _RIGHTS_RESERVED) & ~line.rlike(_TITLE)
    )


def _concat_lines(lines: Column) -> Column:
    """All lines as one. Titles and "All rights reserved" count only where nothing else is said."""
    body = F.array_join(_drop_headings(lines), "")
    return F.when(body != "", body).otherwise(F.array_join(lines, ""))


def _compute_digest(canonical: Column) -> Column:
    return F.when(canonical != "", F.sha2(canonical, 256)).alias("digest")
