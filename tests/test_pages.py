"""Test reading saved and live API pages with synthetic responses, some deliberately malformed."""

import json

import pytest

from macropanel import schemas
from macropanel.indicators import CPI, YearRange
from macropanel.sources import pages
from macropanel.sources.queries import paged_scan, paged_scan_checked, request_outcomes
from tests.helpers import (
    make_df,
    make_record,
    make_response_body,
    make_request_pages,
    collect_sorted_rows,
    write_tables,
)

ONE = [make_record("AAA", 2020, 1.0)]
TWO = [make_record("BBB", 2020, 2.0)]

EXPECTED_PAGE_KINDS = {
    make_response_body(ONE): "data",
    ' [ {} ,\n [ { } ] , "more" ] ': "data",
    '[{"page": 1, "page": 1}, [{"note": 1, "note": 2}]]': "data",
    '[{"more": {"a": "}, ["}}, [{}]]': "data",
    '[{"text": "\\"}, [{"}, []]': "end",
    '[null, "[1]"]': "end",
    "[{}, [ ]]": "end",
    "[NaN, [{}]]": "bad_body",
    "[{}, []]": "end",
    "[{}, null]": "end",
    "[{}]": "end",
    "[]": "end",
    '[{}, "[1]"]': "end",
    '[{}, {"a": 1}]': "end",
    "": "bad_body",
    "null": "bad_body",
    "{}": "bad_body",
    '"[]"': "bad_body",
    "<p>Back soon</p>": "bad_body",
    make_response_body(ONE)[:-1]: "bad_body",
    "[] trailing": "bad_body",
    "[]]": "bad_body",
    "[], []": "bad_body",
    "[{'single': 'quotes'}, [{}]]": "bad_body",
}


def test_classifies_pages_by_response_body(spark):
    metadata_df = pages.extract_page_metadata(
        make_df(spark, schemas.PAGE, make_request_pages(1, 2020, *EXPECTED_PAGE_KINDS)),
        "body",
    )
    assert dict(collect_sorted_rows(metadata_df, "body", "kind")) == EXPECTED_PAGE_KINDS


def test_extracts_only_integer_totals(spark):
    totals = {
        "12": 12,
        "12.7": None,
        '"12"': None,
        "true": None,
        "null": None,
        "[12]": None,
    }
    expected_by_body = {
        f'[{{"total": {text}}}, [{{}}]]': total for text, total in totals.items()
    }
    expected_by_body['[[{"total": 3}], [{}]]'] = None
    metadata_df = pages.extract_page_metadata(
        make_df(spark, schemas.PAGE, make_request_pages(1, 2020, *expected_by_body)),
        "body",
    )
    assert (
        dict(collect_sorted_rows(metadata_df, "body", "announced")) == expected_by_body
    )


def test_decode_reads_only_data_pages_and_keeps_last_duplicate_key(spark):
    valid_bodies = [
        body for body, kind in EXPECTED_PAGE_KINDS.items() if kind != "bad_body"
    ]
    pages_df = make_df(
        spark,
        schemas.PAGE,
        make_request_pages(1, 2020, *valid_bodies, '[{}, [{"value": 1, "value": 2}]]'),
    )
    *decoded_rows, (_, last_value) = collect_sorted_rows(
        pages.decode(pages_df), "page", "value"
    )
    assert [valid_bodies[page - 1] for page, _ in decoded_rows] == [
        b for b in valid_bodies if EXPECTED_PAGE_KINDS[b] == "data"
    ]
    assert last_value == 2


@pytest.fixture(scope="module")
def saved(tmp_path_factory):
    page_rows = [
        *make_request_pages(
            1, 2020, make_response_body(ONE + ONE, total=3), TWO, [], ONE, "junk"
        ),
        *make_request_pages(2, 2020, ONE, (500, make_response_body(TWO)), TWO, []),
        *make_request_pages(3, 2020, ONE, None, []),
        *make_request_pages(4, 2020, None, ONE, []),
        *make_request_pages(5, 2020, ONE, TWO),
        *make_request_pages(6, 2020, make_response_body([], total=9)),
        *make_request_pages(7, 2021, TWO, [], indicator_id=CPI.id),
    ]
    return write_tables(tmp_path_factory.mktemp("pages"), api_pages=page_rows[::-1])


def test_request_outcomes_report_stop_page_and_reason(spark, saved, either_size):
    outcomes_df = request_outcomes(spark, saved).drop("indicator_id", "request_year")
    assert collect_sorted_rows(outcomes_df) == [
        (1, 3, "end", 3, 3, 2),
        (2, 2, "status", 1, None, 2),
        (3, 2, "missing", 1, None, 1),
        (4, 1, "missing", 0, None, 2),
        (5, 3, "missing", 2, None, 0),
        (6, 1, "end", 0, None, 0),
        (7, 2, "end", 1, None, 0),
    ]


def test_strict_scan_returns_only_complete_requests(spark, saved, caplog):
    records = collect_sorted_rows(
        paged_scan(spark, saved), "request_id", "page", "position"
    )
    assert records == [(1, 1, 1), (1, 1, 2), (1, 2, 1), (7, 1, 1)]
    assert "4 requests are incomplete" in caplog.text


def test_lenient_scan_keeps_pages_before_error(spark, saved):
    assert collect_sorted_rows(
        paged_scan_checked(spark, saved).filter("request_id = 2"), "page"
    ) == [(1,)]


def test_scan_filters_by_indicator_and_year(spark, saved):
    assert collect_sorted_rows(
        paged_scan(spark, saved, indicator_id=CPI.id), "request_id"
    ) == [(7,)]
    assert collect_sorted_rows(
        paged_scan(spark, saved, years=YearRange(2021, 2030)), "request_id"
    ) == [(7,)]


def test_decode_preserves_record_values(spark):
    record = {
        **make_record('Ω"\\\n', "", 0.1 + 0.2, name="\U0001f30d"),
        "unit": "",
        "decimal": 2,
    }
    body = make_response_body(
        [{**record, "unknown": {"value": 9}}, {"value": 10**22}, {}]
    )
    decoded_df = pages.decode(
        make_df(spark, schemas.PAGE, make_request_pages(1, 2020, body))
    )
    first, second, third = (
        decoded_df.orderBy("position").select(*schemas.RECORD.names).collect()
    )
    assert first.asDict(recursive=True) == {**record, "obs_status": None}
    assert second.value == 1e22
    assert set(third) == {None}
