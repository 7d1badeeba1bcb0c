"""Reclassification of stored rows using a new edition of the region classification.

A refresh assigns each row its region at load time and never updates it, so after a new edition
the regional means and ranks would otherwise mix two classifications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.regions import region_or_null
from macropanel.operators.cleaning import deduplicate_economies
from macropanel.operators.skew import join_lookup
from macropanel.runtime import checkpoint_reliably
from macropanel.sinks.warehouse import Warehouse

MOVED = "moved"


def with_new_regions(panel: DataFrame, classification: DataFrame) -> DataFrame:
    """Update `region` from `classification`, and add the `old_region` and `change` columns.

    A country code missing from the classification keeps its region.
    """
    region_lookup = checkpoint_reliably(
        deduplicate_economies(classification, "region").select(
            "country_code",
            region_or_null().alias("listed_region"),
            F.lit(True).alias("listed"),
        )
    )
    if (
        conflicts := region_lookup.groupBy("country_code")
        .count()
        .filter("count > 1")
        .count()
    ):
        raise ValueError(
            f"the classification puts {conflicts} codes in more than one region"
        )
    is_unlisted = F.col("listed").isNull()
    change = (
        F.when(is_unlisted, "unlisted")
        .when(F.col("listed_region").eqNullSafe(F.col("old_region")), "same")
        .otherwise(MOVED)
    )
    region = F.when(is_unlisted, F.col("old_region")).otherwise(F.col("listed_region"))
    return (
        join_lookup(panel, region_lookup, ["country_code"], "left")
        .withColumn("old_region", region_or_null())
        .withColumns({"region": region, "change": change})
        .select(*panel.columns, "old_region", "change")
    )


def reclassify(
    warehouse: Warehouse, classification: DataFrame, panel: DataFrame | None = None
) -> DataFrame:
    """Write the indicator tables with regions from `classification`, and rebuild the ranked tables.

    The tables are updated in place, or imported from `panel` if it is given. No row is added or
    removed. Returns the output of `with_new_regions`.
    """
    source = warehouse.indicators.read() if panel is None else panel
    updated = with_new_regions(source, classification)
    if panel is None:
        # Checkpoint first: the upsert overwrites the old regions, which the result still needs.
        updated = checkpoint_reliably(updated)
        warehouse.indicators.upsert(updated.filter(F.col("change") == MOVED))
    else:
        warehouse.import_panel(updated)
    warehouse.rebuild_ranked()
    return updated
