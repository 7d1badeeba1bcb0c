"""Compare indicator correlations with pandas results computed separately for each pair."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from macropanel.analysis import correlations
from tests.helpers import make_figure, make_panel_df, collect_sorted_rows


def make_sparse_indicators() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    base = rng.normal(size=120)
    wide_pdf = pd.DataFrame(
        {
            "constant": 0.1,
            "far from zero": 1e12 + (1000 * base).round(),
            "mostly tied": np.where(base > 0.5, base, 100.0),
            "signed zeros": rng.choice([0.0, -0.0, 1.0], size=120),
            "skewed": np.exp(3 * base + rng.normal(size=120)),
        }
    )
    wide_pdf = wide_pdf.mask(rng.random(wide_pdf.shape) < 0.3)
    return wide_pdf.assign(too_rare=pd.Series([1.0, 2.0]))


@pytest.mark.parametrize("balances_per_block", [1, 200, 1 << 20])
def test_correlations_use_pairwise_complete_observations(
    spark, either_size, monkeypatch, balances_per_block
):
    monkeypatch.setattr(correlations, "_BALANCES_PER_BLOCK", balances_per_block)
    wide_pdf = make_sparse_indicators()
    rows = [
        make_figure(f"C{index // 4}", 2020 + index % 4, value, indicator_id=name)
        for name in wide_pdf
        for index, value in wide_pdf[name].dropna().items()
    ]
    expected = []
    for a, b in combinations(wide_pdf.columns.drop("too_rare"), 2):
        pair_pdf = wide_pdf[[a, b]].dropna()
        pair_pdf -= pair_pdf.iloc[0]
        coefficients = [
            pair_pdf.corr(method).loc[a, b] for method in ("pearson", "spearman")
        ]
        expected_row = (
            a,
            b,
            len(pair_pdf),
            *([None, None] if a == "constant" else coefficients),
        )
        expected.append(pytest.approx(expected_row, abs=1e-9))
    assert (
        collect_sorted_rows(
            correlations.compute_pairwise_correlations(make_panel_df(spark, rows))
        )
        == expected
    )


def test_non_overlapping_indicators_produce_no_pairs(spark):
    rows = [
        make_figure(f"{name}{n}", 2020, n, indicator_id=name)
        for name in "AB"
        for n in range(5)
    ]
    assert correlations.compute_pairwise_correlations(
        make_panel_df(spark, rows)
    ).isEmpty()


def test_slice_size_is_bounded_with_many_large_indicators(spark, as_if_huge):
    # The indicator count exceeds the hot key limit, and half of each indicator's values are tied.
    df = spark.range(40 * 400).selectExpr(
        "2020 AS year",
        "string(id) AS country_code",
        "int(id % 40) AS number",
        "double(if(id < 8000, 12000, id)) AS value",
    )
    sizes = (
        correlations.assign_slices(df, 25).groupBy("number", "slice").count().collect()
    )
    assert max(row["count"] for row in sizes) <= 50
