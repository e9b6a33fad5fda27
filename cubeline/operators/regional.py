"""Regional and temporal views of the payload."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeline.operators.joins import broadcast_if_small


def county_employment(payload: DataFrame, regions: DataFrame) -> DataFrame:
    """Employment per county, level, code, source-or-English label, year and age band.

    Regions roll up to their county through the fixed region list (broadcast
    after a size check); payload rows of regions missing from the list fall
    under a null county rather than being dropped. employment_total is the
    county's all-age total of the same code, label and year.
    """
    counties = broadcast_if_small(regions.select("region_code", "county_code").distinct())
    rows = payload.join(counties, "region_code", "left")
    keys = ["county_code", "level", "code", "label", "year"]
    summed = rows.groupBy(*keys, "age").agg(
        F.sum("employment").alias("employment"), F.count_distinct("region_code").alias("n_regions")
    )
    total = F.sum("employment").over(Window.partitionBy(*keys))
    return summed.select(*keys, "age", "employment", total.alias("employment_total"),
                         F.col("n_regions").cast("bigint").alias("n_regions"))


def yearly_change(payload: DataFrame) -> DataFrame:
    """Change of employment from the previous year present, per region, level, code, label and age.

    Rows that share all of those and the year (two source labels relabelled
    alike) are summed first, so each series has one value per year. The
    window holds one series, so its partitions stay small. A year without a
    predecessor has null changes; gaps are not filled.
    """
    keys = ["region_code", "level", "code", "label", "age"]
    yearly = payload.groupBy(*keys, "year").agg(F.sum("employment").alias("employment"))
    series = Window.partitionBy(*keys).orderBy("year")
    prev_year = F.lag("year").over(series)
    prev = F.lag("employment").over(series)
    change = F.col("employment") - prev
    return yearly.select(
        "region_code", "level", "code", "label", "age", "year", "employment",
        prev_year.alias("previous_year"), prev.alias("previous_employment"), change.alias("change"),
        F.when(prev != 0, change / F.abs(prev)).alias("relative_change"),
    )
