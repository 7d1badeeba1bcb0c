"""Check that sliced windows and salted joins match native Spark and split hot groups across tasks."""

from random import Random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.operators import windows
from macropanel.operators.intervals import find_overlapping_pairs
from macropanel.operators.search import with_bisect_right
from macropanel.operators.skew import (
    fits_broadcast,
    find_hot_groups,
    join_lookup,
    repartition_with_salt,
)
from macropanel.operators.windows import SplitWindow, with_window
from macropanel.runtime import BROADCAST_BYTES, HOT_GROUP_ROWS, configured
from tests.helpers import assert_same_rows, at, make_df, collect_sorted_rows

ROW_SCHEMA = schemas.struct(
    id=schemas.LONG, group=schemas.STRING, part=schemas.STRING, x=schemas.DOUBLE
)

NO_COALESCING_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_max_partition_fraction(df) -> float:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def make_skewed_df(spark, value_expr: str):
    return spark.range(0, 40_000, numPartitions=32).selectExpr(
        "id", "'hot' AS group", f"{value_expr} AS x"
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "b", None]),
            st.sampled_from(["p", "q", None]),
            st.sampled_from([None, 0.0, -0.0, 100.0]) | st.floats(-1e3, 1e3),
        ),
        min_size=20,
        max_size=120,
    )
)
def test_sliced_windows_match_native_windows(spark, as_if_huge, rows):
    df = make_df(
        spark,
        ROW_SCHEMA,
        [dict(zip(ROW_SCHEMA.names, (id_, *row))) for id_, row in enumerate(rows)],
    )
    actual_df = with_window(
        df,
        ["group"],
        F.col("x"),
        ["id"],
        rank=windows.rank(),
        in_part=windows.rank("part"),
        mean_rank=windows.mean_rank(),
        size=windows.group_size("part"),
        total=windows.group_total("x"),
        mean=windows.group_mean("x"),
    )
    group_window = Window.partitionBy("group")
    subgroup_window = Window.partitionBy("group", "part")
    expected_df = df.withColumn(
        "place", F.row_number().over(group_window.orderBy("x"))
    ).select(
        *df.columns,
        F.rank().over(group_window.orderBy("x")).cast("long").alias("rank"),
        F.rank().over(subgroup_window.orderBy("x")).cast("long").alias("in_part"),
        F.avg("place").over(Window.partitionBy("group", "x")).alias("mean_rank"),
        F.count("*").over(subgroup_window).alias("size"),
        F.sum("x").over(group_window).alias("total"),
        F.avg("x").over(group_window).alias("mean"),
    )
    assert_same_rows(actual_df, expected_df.toArrow())


def test_lag_lead_and_running_sum_cross_slice_boundaries(spark, as_if_huge):
    ids = sorted(Random(0).sample(range(2**62, 2**62 + 5000), 60))
    df = make_df(spark, ROW_SCHEMA, [{"id": id_, "x": 1.0} for id_ in ids])
    measures = {
        "before": windows.previous("id"),
        "after": windows.lead_value("id"),
        "so_far": windows.running_sum("x"),
    }
    actual_df = with_window(df, ["group"], F.col("id"), ["id"], **measures)
    expected = zip(ids, [None, *ids], [*ids[1:], None], range(1, 61))
    assert collect_sorted_rows(actual_df, "id", *measures) == list(expected)


def test_tied_rows_get_distinct_row_numbers(spark, as_if_huge):
    df = make_df(
        spark, ROW_SCHEMA, [{"id": id_, "x": float(id_ >= 90)} for id_ in range(100)]
    )
    numbered_df = with_window(
        df, ["group"], F.col("x"), ["id"], place=windows.position()
    )
    assert collect_sorted_rows(numbered_df, "place", "x") == [
        (n, float(n > 90)) for n in range(1, 101)
    ]


def test_fitted_window_is_exact_on_unseen_rows(spark, as_if_huge):
    fit_df = make_df(spark, ROW_SCHEMA, [{"id": id_, "x": 5.0} for id_ in range(30)])
    window = SplitWindow.fitted_to(fit_df, ["group"], F.col("x"), ["id"])
    unseen_df = make_df(
        spark, ROW_SCHEMA, [{"id": id_, "x": float(id_ // 2)} for id_ in range(20)]
    )
    ranks = collect_sorted_rows(
        window.apply(unseen_df, rank=windows.rank()), "id", "rank"
    )
    assert ranks == [(id_, id_ // 2 * 2 + 1) for id_ in range(20)]


@pytest.mark.parametrize(
    "value", ["double(id)", "100d", "double(null)", "100 + id * 1e-12"]
)
def test_window_splits_hot_group_across_partitions(spark, value):
    with configured(spark, {HOT_GROUP_ROWS: 1000, **NO_COALESCING_CONF}):
        df = make_skewed_df(spark, value)
        ranked_df = with_window(df, ["group"], F.col("x"), ["id"], rank=windows.rank())
        assert get_max_partition_fraction(ranked_df) < 0.3


def test_shuffle_join_salts_hot_key_with_identical_rows(spark):
    df = make_skewed_df(spark, "1").drop("id")
    lookup_df = make_df(spark, ROW_SCHEMA, [{"group": "hot", "part": "found"}]).select(
        "group", "part"
    )
    with configured(
        spark, {HOT_GROUP_ROWS: 1000, BROADCAST_BYTES: 0, **NO_COALESCING_CONF}
    ):
        joined_df = join_lookup(df, lookup_df, ["group"])
        assert collect_sorted_rows(joined_df.groupBy("part").count()) == [
            ("found", 40_000)
        ]
        assert get_max_partition_fraction(joined_df) < 0.3


def test_hot_groups_are_detected_and_sized_from_small_sample(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert list(find_hot_groups(df, ["key"]).values()) == [
        pytest.approx(300_000, rel=0.1)
    ]


def test_salting_splits_hot_partition_across_tasks(spark):
    df = make_skewed_df(spark, "1")
    with configured(spark, {HOT_GROUP_ROWS: 1000}):
        assert (
            get_max_partition_fraction(
                repartition_with_salt(
                    df, ["group"], ["id"], find_hot_groups(df, ["group"])
                )
            )
            < 0.35
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_match_native_joins(spark, either_size, how):
    groups = ["a"] * 20 + ["unknown"] * 10 + [None] * 10 + ["b"]
    df = make_df(spark, ROW_SCHEMA, [{"group": group} for group in groups]).drop("part")
    lookup_df = make_df(
        spark, ROW_SCHEMA, [{"group": g, "part": "p"} for g in ("a", "b", "c", None)]
    )
    lookup_df = lookup_df.select("group", "part")
    actual = collect_sorted_rows(join_lookup(df, lookup_df, ["group"], how))
    assert actual == collect_sorted_rows(df.join(lookup_df, "group", how))


def test_broadcast_check_counts_bytes_not_rows(spark):
    with configured(spark, {BROADCAST_BYTES: 10_000}):
        assert fits_broadcast(spark.range(100))
        assert not fits_broadcast(spark.sql("SELECT repeat('x', 20000) AS text"))
        assert not fits_broadcast(
            spark.sql("SELECT array(struct(repeat('x', 20000))) AS nested")
        )
        assert not fits_broadcast(
            spark.sql("SELECT binary(repeat('x', 20000)) AS bytes")
        )
        assert not fits_broadcast(
            spark.sql("SELECT map('key', repeat('x', 20000)) AS entries")
        )
        assert fits_broadcast(
            spark.sql("SELECT binary('x') AS bytes, map('key', 1) AS entries")
        )


def test_binary_search(spark):
    values_df = make_df(
        spark, ROW_SCHEMA, [{"x": x} for x in (0.0, 1.0, 2.0, 2.5, 9.0, None)]
    )
    actual_df = with_bisect_right(
        values_df, "n", F.lit([1.0, 2.0, 2.0, 3.0, 4.0]), F.col("x"), 5
    )
    assert collect_sorted_rows(actual_df, "x", "n") == [
        (0, 0),
        (1, 1),
        (2, 3),
        (2.5, 3),
        (9, 5),
        (None, 0),
    ]


def test_finds_overlaps_for_interval_spanning_thousands_of_others(spark, either_size):
    schema = schemas.struct(
        ROW_SCHEMA, since=schemas.TIMESTAMP, until=schemas.TIMESTAMP
    )
    intervals = [(id_, id_, id_ + 1) for id_ in range(3000)] + [(-1, 0.5, 2500)]
    rows = [
        {"group": "g", "id": id_, "since": at(start), "until": at(end)}
        for id_, start, end in intervals
    ]
    pairs_df = find_overlapping_pairs(
        make_df(spark, schema, rows), "group", "id", "since", "until"
    )
    assert collect_sorted_rows(pairs_df, "id", "later_id") == [
        (-1, id_) for id_ in range(1, 2500)
    ] + [(0, -1)]
