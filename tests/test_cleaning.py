import math

import pytest
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.operators import cleaning
from macropanel.operators.queries import clean_and_enrich
from tests.helpers import (
    make_df,
    make_observation,
    make_record,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def economies(spark):
    rows = [{"code": "AAA", "region": "North"}, {"code": "WLD"}, {}]
    return make_df(spark, schemas.ECONOMY, rows * 2)


def clean_records(spark, economies, *records):
    return cleaning.clean(make_df(spark, schemas.RECORD, list(records)), economies)


def test_converts_record_to_typed_panel_row(spark, economies):
    panel = clean_records(
        spark, economies, make_record("AAA", 2023, 3.25, "X.Y", "Avalon")
    )
    assert panel.schema == schemas.PANEL
    assert collect_sorted_rows(panel) == [
        (2023, "AAA", "Avalon", "X.Y", "a label", 3.25, "North")
    ]


def test_accepts_flattened_records_with_dotted_column_names(spark, economies):
    nested_df = make_df(spark, schemas.RECORD, [make_record("AAA", 2023, 3.25)])
    dotted_columns = ["indicator.id", "indicator.value", "country.id", "country.value"]
    flat_df = nested_df.select(
        "countryiso3code", "date", "value", *[F.col(n).alias(n) for n in dotted_columns]
    )
    assert collect_sorted_rows(
        cleaning.clean(flat_df, economies)
    ) == collect_sorted_rows(cleaning.clean(nested_df, economies))


def test_keeps_zero_and_negative_values_and_drops_null_and_nan(spark, economies):
    records = [make_record("AAA", 2020, value) for value in (None, math.nan, 0.0, -1.0)]
    assert collect_sorted_rows(clean_records(spark, economies, *records), "value") == [
        (-1.0,),
        (0.0,),
    ]


def test_year_must_be_four_ascii_digits(spark, economies):
    dates = [
        "0042",
        None,
        "",
        "2023Q1",
        "202",
        "20230",
        "2023\n",
        " 202",
        "+202",
        "２０２３",
    ]
    actual = collect_sorted_rows(
        clean_records(spark, economies, *[make_record("AAA", d, 1.0) for d in dates]),
        "year",
    )
    assert actual == [(42,)]


def test_keeps_aggregates_and_drops_unknown_codes(spark, economies):
    records = [
        make_record(code, 2020, 1.0) for code in ("AAA", "WLD", "aaa", "AAA ", "", None)
    ]
    panel = clean_records(spark, economies, *records)
    assert collect_sorted_rows(panel, "country_code", "region") == [
        ("AAA", "North"),
        ("WLD", None),
    ]


def test_each_observation_is_cleaned_or_rejected_with_all_columns(spark, economies):
    cases = [
        ("AAA", 2020, 1.0),
        (None, None, None),
        (None, "x", math.nan),
        (None, "x", 1.0),
    ]
    cases += [("", 2020, 1.0), ("BBB", 2020, 1.0)]
    df = make_df(
        spark,
        schemas.OBSERVATION,
        [make_observation(n, *case) for n, case in enumerate(cases)],
    )
    rejected_df = cleaning.find_rejected_observations(df, economies)
    reasons = ["no_date", "no_value", "bad_date", "no_code", "unknown_code"]
    assert rejected_df.columns == [*df.columns, "reason"]
    assert collect_sorted_rows(rejected_df, "obs_id", "reason") == list(
        enumerate(reasons, 1)
    )
    assert cleaning.clean(df, economies).count() == 1


def test_logs_count_of_non_year_dates(spark, tmp_path, caplog):
    rows = [
        make_observation(n, "AAA", date, 1.0)
        for n, date in enumerate(["2020Q1", "", None, 2020])
    ]
    clean_and_enrich(spark, write_tables(tmp_path, observations=rows))
    assert "2 observations are left out" in caplog.text


def test_recovers_quarantined_rows_with_normalized_or_newly_added_codes(
    spark, either_size, economies
):
    codes = {1: " aaa ", 2: "new", 3: "???", 4: "AAA"}
    rows = [make_observation(obs_id, code, 2020, 1.0) for obs_id, code in codes.items()]
    rows += [
        rows[0],
        make_observation(5, "aaa", "2020Q1", 1.0),
        make_observation(6, "aaa", 2020, None),
    ]
    quarantined_df = cleaning.find_rejected_observations(
        make_df(spark, schemas.OBSERVATION, rows), economies
    )
    updated_economies = economies.union(
        make_df(spark, schemas.ECONOMY, [{"code": "new"}, {"code": "NEW"}])
    )
    recovered_df = cleaning.recover_quarantined(quarantined_df, updated_economies)
    actual = collect_sorted_rows(
        recovered_df, "obs_id", "code_as_sent", "countryiso3code"
    )
    assert actual == [(1, " aaa ", "AAA"), (2, "new", "new")]
