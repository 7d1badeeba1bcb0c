"""Check that estimates stay within their error bounds, compared with exact pandas results."""

import math
from random import Random

import numpy as np
import pytest

from macropanel import schemas
from macropanel.monitoring import feed
from macropanel.operators.ranking import drop_aggregates
from macropanel.sources.tables import read_table
from tests.helpers import make_df, make_observation, collect_sorted_rows

SECONDS_PER_DAY = 86_400


def test_estimates_distinct_codes_from_separately_built_sketches(spark):
    monthly_code_ranges = [range(3), range(2, 900), range(20_000)]
    rows = [
        make_observation(0, f"C{number}", 2020, 1.0, 31 * SECONDS_PER_DAY * month)
        for month, numbers in enumerate(monthly_code_ranges)
        for number in numbers
    ]
    invalid_rows = [
        make_observation(0, code, 2020, value)
        for code, value in (("", 1), (None, 1), ("X", math.nan))
    ]
    batch_dfs = [
        make_df(spark, schemas.OBSERVATION, batch)
        for batch in (rows[:5000], rows[500:] + invalid_rows)
    ]
    first_sketches, second_sketches = map(feed.monthly_code_sketches, batch_dfs)
    estimates = collect_sorted_rows(
        feed.estimate_distinct_codes(first_sketches.union(second_sketches)),
        "codes_in_month",
        "codes_so_far",
    )
    np.testing.assert_allclose(
        estimates, [(3, 3), (898, 900), (20_000, 20_000)], rtol=0.03
    )


def test_finds_heavy_hitters_among_many_low_frequency_series(spark):
    counts = {"hot": 15_000, "": 60, "just in": 46, "just out": 20, None: 500}
    codes = [code for code, count in counts.items() for _ in range(count)]
    codes += [f"C{number}" for number in range(30_000)]
    Random(0).shuffle(codes)
    df = make_df(
        spark,
        schemas.OBSERVATION,
        [make_observation(0, code, 2020, None) for code in codes],
    )
    actual = collect_sorted_rows(
        feed.find_heavy_hitters(df), "countryiso3code", "rows_estimate", "total_rows"
    )
    assert actual == [(code, counts[code], 45_126) for code in ("", "hot", "just in")]
