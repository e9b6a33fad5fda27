"""What newer releases do to published figures, and what moves employment between years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.operators.consolidate import CELL_KEY
from cubeline.operators.hierarchy import explode_levels, prepare_facts

SAME_WITHIN = 1e-9


def release_overlap(history: DataFrame) -> DataFrame:
    """Per release, region and year: cells, those a newer release supersedes, and those whose figure changes by it.

    ``history`` holds one row per cell and accepted release (``revision_history``).
    """
    kept = F.max(F.when(F.col("is_winner"), F.struct("value_num"))).over(Window.partitionBy(*CELL_KEY))["value_num"]
    superseded = ~F.col("is_winner")
    rows = history.withColumn("_changed", superseded & ~F.col("value_num").eqNullSafe(kept))
    return rows.groupBy("source_table", "region_code", "year").agg(
        F.count("*").alias("n_cells"), F.count_if(superseded).alias("n_superseded"), F.count_if("_changed").alias("n_changed"))


def with_and_without(history: DataFrame, release: str) -> DataFrame:
    """The history's rows that are kept with ``release`` (``_after``) or would be kept without it (``_before``)."""
    others = F.when(F.col("source_table") != release, F.col("priority"))
    top = F.max(others).over(Window.partitionBy(*CELL_KEY))
    return history.select(
        *CELL_KEY, F.lit(None).cast("string").alias("occupation"), F.col("value_num").alias("value"),
        F.col("is_winner").alias("_after"), F.coalesce(others == top, F.lit(False)).alias("_before"),
    ).where("_after OR _before")


def release_impact(cells: DataFrame, release: str, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payload figures that ``release`` changes, adds or removes; ``cells`` come from :func:`with_and_without`."""
    sides = [
        explode_levels(prepare_facts(cells.where(f"_{side}"), config), config).select(
            "region_code", F.col("level").cast("int").alias("level"), "code", "year", "age",
            *((F.col("employment") if side == name else F.lit(None).cast("double")).alias(name) for name in ("before", "after")))
        for side in ("before", "after")
    ]
    figures = sides[0].unionByName(sides[1]).groupBy("region_code", "level", "code", "year", "age").agg(
        F.sum("before").alias("before"), F.sum("after").alias("after"))
    before, after = F.col("before"), F.col("after")
    differs = before.isNull() | after.isNull() | (F.abs(after - before) > SAME_WITHIN * F.greatest(F.abs(after), F.abs(before)))
    change = F.coalesce(after, F.lit(0.0)) - F.coalesce(before, F.lit(0.0))
    return figures.where(differs).select(F.lit(release).alias("source_table"), "region_code", "level", "code", "year", "age",
                                         "before", "after", change.alias("change"))


def shift_share(facts: DataFrame) -> DataFrame:
    """Each region's yearly change per 3-digit group, split into national growth, group trend and the region's own part.

    Only regions and groups with a figure for the year before take part. Totals are summed up from
    one row per group and year, so no year is gathered in one task.
    """
    yearly = facts.groupBy("region_code", "code3", "year").agg(F.sum("employment").alias("current"))
    earlier = Window.partitionBy("region_code", "code3").orderBy("year")
    pairs = (yearly.withColumn("base", F.lag("current").over(earlier)).withColumn("_last", F.lag("year").over(earlier))
             .where("_last = year - 1").drop("_last"))
    groups = pairs.groupBy("code3", "year").agg(F.sum("base").alias("_base"), F.sum("current").alias("_current"))
    nation = groups.groupBy("year").agg(F.try_divide(F.sum("_current"), F.sum("_base")).alias("_nation"))
    growth = groups.join(nation, "year").select(
        F.col("code3").alias("_code3"), F.col("year").alias("_year"), "_nation", F.try_divide("_current", "_base").alias("_group"))
    rows = pairs.join(growth, F.col("code3").eqNullSafe(F.col("_code3")) & (F.col("year") == F.col("_year")))
    base, current, group = F.col("base"), F.col("current"), F.col("_group")
    part = lambda value, otherwise: F.round(F.when(group.isNull(), otherwise).otherwise(value), 3)
    return rows.select(
        "region_code", "code3", "year", "base", "current", (current - base).alias("change"),
        part(base * (F.col("_nation") - 1), F.lit(0.0)).alias("national"), part(base * (group - F.col("_nation")), F.lit(0.0)).alias("mix"),
        part(current - base * group, current - base).alias("regional"))


def cohort_change(facts: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each five-year age band against the next younger one five years earlier: the same people, as far as they stay.

    Bands from 25-29 to 60-64 take part. People of one band are born in the same years wherever they are
    counted, so one window per birth year meets both figures without a join.
    """
    key = ["region_code", "level", "code"]
    low = F.substring("age", 1, 2).try_cast("int")
    bands = (facts.where(F.col("age").isin([f"{a}-{a + 4}" for a in range(25, 65, 5)])).transform(lambda f: explode_levels(f, config))
             .groupBy(*key, "year", "age").agg(F.sum("employment").alias("employment")).withColumn("_low", low))
    born = Window.partitionBy(*key, F.col("year") - F.col("_low")).orderBy("_low")
    met = bands.withColumn("earlier", F.lag("employment").over(born)).withColumn("_before", F.lag("_low").over(born))
    return met.where("_before = _low - 5").select(
        "region_code", F.col("level").cast("int").alias("level"), "code", "year", "age", "earlier", "employment",
        (F.col("employment") - F.col("earlier")).alias("net_change"), F.try_divide("employment", "earlier").alias("ratio"))
