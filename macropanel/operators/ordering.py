"""Sort an expensive DataFrame across partitions without evaluating it twice."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from macropanel import schemas
from macropanel.operators.search import with_bisect_right
from macropanel.runtime import (
    get_shuffle_partitions,
    create_local_dataframe,
    estimate_num_partitions,
)

RANGE_ID_COLUMN = "_range"

_SAMPLES_PER_RANGE = 50


def sort_by_keys(
    df: DataFrame, keys: Sequence[str], like: DataFrame, size: int | None = None
) -> DataFrame:
    """Sort `df` by string or integer `keys`, using range boundaries sampled from `like`.

    Spark's built-in sort evaluates its input an extra time to sample boundaries. This samples a
    cheaper table instead, usually the one `df` derives from. The order is exact for any sample.
    `like` is counted unless its row count is passed as `size`.
    """
    spark = df.sparkSession
    keys_df = like.select(*keys).dropna()
    size = like.count() if size is None else size
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_num_partitions(spark, size)
    )
    target_samples = _SAMPLES_PER_RANGE * num_partitions
    samples = keys_df.sample(
        target_samples / max(size, target_samples), seed=0
    ).collect()
    # An oversized sample must not add partitions, or Spark might buffer the shuffle.
    step = max(_SAMPLES_PER_RANGE, math.ceil(len(samples) / num_partitions))
    bounds = [row.asDict() for row in sorted(samples)[step::step]]
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), ArrayType(keys_df.schema))
    with_range_id = with_bisect_right(
        df, RANGE_ID_COLUMN, bounds_array, F.struct(*keys), len(bounds)
    )
    partitioned = with_range_id.repartitionById(
        len(bounds) + 1, F.col(RANGE_ID_COLUMN).cast("int")
    )
    return partitioned.drop(RANGE_ID_COLUMN).sortWithinPartitions(*keys)


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], group_sizes: Mapping[tuple, int]
) -> DataFrame:
    """Range-partition by ascending `keys`, keeping groups intact, and add `RANGE_ID_COLUMN`.

    Boundaries come from `group_sizes`, so the number of groups must be small. Spark's built-in
    range partitioning would scan `df` again to sample it. Null keys sort first.
    """
    spark = df.sparkSession
    total_rows = sum(group_sizes.values())
    # A range can exceed its target size by one group, so each task needs headroom for the largest.
    headroom = estimate_num_partitions(spark, total_rows) * max(
        group_sizes.values(), default=0
    )
    num_partitions = max(
        get_shuffle_partitions(spark),
        estimate_num_partitions(spark, total_rows + headroom),
    )
    assignments, cumulative_rows = [], 0
    for group in sorted(
        group_sizes, key=lambda group: [(part is not None, part) for part in group]
    ):
        assignments.append((*group, cumulative_rows * num_partitions // total_rows))
        cumulative_rows += group_sizes[group]
    lookup_fields = {f"_known_{key}": df.schema[key].dataType for key in keys}
    ranges = create_local_dataframe(
        spark,
        assignments,
        schemas.struct(**lookup_fields).add(RANGE_ID_COLUMN, schemas.INT),
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_known_{key}")) for key in keys]
    with_range_id = df.join(F.broadcast(ranges), join_conditions, "left").drop(
        *lookup_fields
    )
    return with_range_id.repartitionById(num_partitions, F.col(RANGE_ID_COLUMN))
