"""Parse saved responses from the paginated API into records.

A response body is the JSON array `[header, [record, ...]]`. A request is read from page 1 until a
page returns no records, and is *complete* only if that page is a valid end page. All pages are
parsed in parallel and each request's stop page is found by aggregation, so a request with many
pages is distributed across tasks like any other data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from macropanel import schemas
from macropanel.indicators import YearRange
from macropanel.operators.skew import Lookup, join_lookup
from macropanel.runtime import checkpoint_reliably, repartition_small_scan

HTTP_OK = 200

# Values of the `kind` column. Every kind except DATA stops pagination.
DATA = "data"
END = "end"
BAD_STATUS = "status"
BAD_BODY = "bad_body"
MISSING = "missing"

REQUEST_COLUMNS = tuple(schemas.REQUEST.names)

# For size estimates: one page can be as large as this many ordinary rows.
PAGE_WEIGHT = 1000

_END_OF_BODY = "end of body"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ARRAY_START_PATTERN = r"^\s*+\[\s*+"
# Matches the typical response prefix: a header with no nested objects, followed by a comma.
_FLAT_HEADER_PATTERN = (
    _ARRAY_START_PATTERN + r'\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+,\s*+'
)


@dataclass(frozen=True)
class SavedPages:
    """A Parquet directory of API responses, with predicate pushdown on indicator and year."""

    path: str

    def read(
        self,
        spark: SparkSession,
        indicator_id: str | None = None,
        years: YearRange | None = None,
    ) -> DataFrame:
        """Read pages, optionally filtered by indicator and year range."""
        predicate = F.lit(True) if years is None else _matches_year_range(years)
        if indicator_id is not None:
            predicate &= F.col("indicator_id") == indicator_id
        return self._scan(spark, predicate)

    def extract(
        self, spark: SparkSession, year_ranges: Mapping[str, YearRange]
    ) -> DataFrame:
        """Read pages for several indicators in one scan, each with its own year range."""
        return self._scan(spark, matches_indicator_years(year_ranges))

    def _scan(self, spark: SparkSession, predicate: Column) -> DataFrame:
        pages = spark.read.schema(schemas.PAGE).parquet(self.path).filter(predicate)
        return repartition_small_scan(pages, "request_id", "page")


def matches_indicator_years(year_ranges: Mapping[str, YearRange | None]) -> Column:
    """Build a predicate matching the given indicators, each within its optional year range."""
    ids_by_range = defaultdict(list)
    for indicator_id, year_range in year_ranges.items():
        ids_by_range[year_range].append(indicator_id)
    predicate = F.lit(False)
    for year_range, ids in ids_by_range.items():
        id_matches = F.col("indicator_id").isin(ids)
        predicate |= (
            id_matches
            if year_range is None
            else id_matches & _matches_year_range(year_range)
        )
    return predicate


def extract_page_metadata(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Replace each page's body with its `kind`, `records` count and `announced` header total."""
    # Spark's parser stops after the first JSON value. To detect trailing content, append a
    # sentinel that is only reached if nothing else follows that value.
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f',"{_END_OF_BODY}"]'))
    is_valid_json = F.get(
        F.from_json(wrapped_body, "array<string>", _STRICT_JSON), 1
    ).eqNullSafe(_END_OF_BODY)
    kind = (
        F.when(~F.col("status").eqNullSafe(HTTP_OK), BAD_STATUS)
        .when(~(F.col("body").rlike(_ARRAY_START_PATTERN) & is_valid_json), BAD_BODY)
        .when(_has_records(), DATA)
        .otherwise(END)
    )
    header = F.from_json(
        F.regexp_replace("body", _ARRAY_START_PATTERN, ""), "total bigint"
    )
    return pages.select(
        *REQUEST_COLUMNS,
        "page",
        "fetched_at",
        kind.alias("kind"),
        F.json_array_length(_records_json()).alias("records"),
        header["total"].alias("announced"),
        *extra_cols,
    )


def data_pages(pages: DataFrame) -> DataFrame:
    """Return valid pages that contain records, whether or not their request completed."""
    return extract_page_metadata(pages, "body").filter(F.col("kind") == DATA)


def find_stop_pages(page_metadata: DataFrame) -> DataFrame:
    """Return the number and kind of the first non-data page of each request.

    Page 1 and the page after each data page are expected; an expected page with no row is missing.
    `has_strays` indicates whether any page was saved after the stop page.
    """
    null_kind = F.lit(None).cast("string").alias("kind")
    page = F.col("page").cast("long")
    saved_and_expected = F.array(
        F.struct(page.alias("page"), "kind"),
        F.struct(F.lit(1).cast("long").alias("page"), null_kind),
        F.struct(
            (page + (F.col("kind") == DATA).cast("long")).alias("page"), null_kind
        ),
    )
    page_kinds = (
        page_metadata.select(*REQUEST_COLUMNS, F.inline(saved_and_expected))
        .groupBy(*REQUEST_COLUMNS, "page")
        .agg(F.coalesce(F.max("kind"), F.lit(MISSING)).alias("kind"))
    )
    return (
        page_kinds.filter(F.col("kind") != DATA)
        .groupBy(*REQUEST_COLUMNS)
        .agg(
            F.min("page").cast("int").alias("stop_page"),
            F.min_by("kind", "page").alias("stop_reason"),
            (F.count("*") > 1).alias("has_strays"),
        )
    )


def is_complete() -> Column:
    """Build a predicate for `find_stop_pages` rows whose request reached a valid end page."""
    return F.col("stop_reason") == END


def summarize_requests(page_metadata: DataFrame) -> DataFrame:
    """Summarize each request's stop page, stop reason and records delivered before the stop.

    `page_metadata` is read twice, so it should be materialized or checkpointed.
    """
    stop_pages = checkpoint_reliably(
        find_stop_pages(page_metadata).select("request_id", "stop_page", "stop_reason")
    )
    page = F.col("page")
    stop_page = F.col("stop_page")
    return (
        join_lookup(page_metadata, stop_pages, ["request_id"])
        .groupBy(*REQUEST_COLUMNS, "stop_page", "stop_reason")
        .agg(
            F.sum(F.when(page < stop_page, F.col("records")).otherwise(0)).alias(
                "records"
            ),
            F.max(F.when((page == 1) & (stop_page > 1), F.col("announced"))).alias(
                "announced"
            ),
            F.count_if(page > stop_page).alias("unread_pages"),
            F.max(F.when(page <= stop_page, F.col("fetched_at"))).alias("stopped_at"),
        )
    )


def decode(pages: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Explode pages into one row per record, with request id, page, `position` and `extra_cols`."""
    records = F.from_json(_records_json(), ArrayType(schemas.RECORD))
    exploded = pages.select("request_id", "page", *extra_cols, F.posexplode(records))
    return exploded.select(
        *exploded.columns[:-2], (F.col("pos") + 1).alias("position"), "col.*"
    )


def select_delivered_pages(
    pages: DataFrame, stop_pages: DataFrame, partial: bool = False
) -> DataFrame:
    """Return the pages of each complete request up to its end page, which has no records.

    With `partial`, also include the pages that incomplete requests delivered before stopping. Only
    the `stop_pages` rows of requests that are incomplete or have trailing pages are joined, so page
    bodies are not shuffled as long as those rows can be broadcast.
    """
    cutoff_page = F.when(is_complete() | F.lit(partial), F.col("stop_page")).otherwise(
        1
    )
    requests_to_truncate = stop_pages.filter(~is_complete() | F.col("has_strays"))
    cutoffs = Lookup(
        requests_to_truncate.select("request_id", cutoff_page.alias("cut")),
        ["request_id"],
    )
    joined = cutoffs.join(pages, "left", PAGE_WEIGHT)
    return joined.filter(F.col("cut").isNull() | (F.col("page") < F.col("cut"))).drop(
        "cut"
    )


def _has_records() -> Column:
    """Check whether the second element of a valid body is a non-empty array."""
    body = F.col("body")
    return F.when(
        body.rlike(_FLAT_HEADER_PATTERN),
        body.rlike(_FLAT_HEADER_PATTERN + r"\[\s*+[^\]]"),
    ).otherwise(F.get_json_object(body, "$[1][0]").isNotNull())


def _records_json() -> Column:
    """Return text starting at a valid body's records, if any. Flat headers are stripped unparsed."""
    body = F.col("body")
    without_header = F.when(
        body.rlike(_FLAT_HEADER_PATTERN),
        F.regexp_replace(body, _FLAT_HEADER_PATTERN, ""),
    )
    return F.when(
        _has_records(), without_header.otherwise(F.get_json_object(body, "$[1]"))
    )


def _matches_year_range(years: YearRange) -> Column:
    return F.col("request_year").between(years.first, years.last)
