"""From consolidated cells to the all-level rollup of the code hierarchy.

A code's parent is its prefix one character shorter, so the hierarchy needs
no graph: each fact carries its ancestors as prefixes, is exploded into one
row per level, and a single aggregate rolls every level up at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.functions.scalars import clean_text, pad_code, parse_year, strip_text
from cubeline.sources.storage import deal_out

LEVEL_KEY = ["region_code", "level", "code", "label", "year"]
ROLLUP_KEY = LEVEL_KEY + ["age"]


class NoCellsError(ValueError):
    """No cell survived consolidation."""


class NoFactsError(ValueError):
    """Cells were consolidated, but none is left after cleaning and year filtering."""


def clean_cells(cells: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed, cleaned columns of consolidated cells, before any row is dropped.

    code4 is the padded code, label4 the stripped occupation ('' for null),
    age the stripped band, year the parsed whole year and employment the
    value with null read as 0.
    """
    return cells.select(
        "region_code",
        parse_year("year").alias("year"),
        strip_text("age").alias("age"),
        pad_code("code_4", config.code_width).alias("code4"),
        clean_text("occupation").alias("label4"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("employment"),
    )


def drop_invalid_keys(cells: DataFrame, year_col: str = "year_num") -> DataFrame:
    """Drop rows with an unparsed year or a null code or age (empty text stays)."""
    return cells.where(F.col(year_col).isNotNull() & F.col("code_4").isNotNull() & F.col("age").isNotNull())


def filter_years(df: DataFrame, year_min: int | None, year_max: int | None, *, year_col: str = "year") -> DataFrame:
    """Inclusive year range, either bound optional. Null years pass only without bounds."""
    year = F.col(year_col)
    if year_min is not None:
        df = df.where(year >= F.lit(year_min))
    if year_max is not None:
        df = df.where(year <= F.lit(year_max))
    return df


def derive_hierarchy(clean: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the 3-, 2- and 1-character ancestors of code4, each its own placeholder label."""
    ancestors = []
    for level in range(config.code_width - 1, 0, -1):
        code = F.substring("code4", 1, level)
        ancestors += [code.alias(f"code{level}"), code.alias(f"label{level}")]
    return clean.select("region_code", "year", "age", "code4", "label4", *ancestors, "employment")


def prepare_facts(cells: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Consolidated cells to facts: clean, drop invalid keys, derive levels, filter years."""
    clean = clean_cells(cells, config).where(
        F.col("year").isNotNull() & F.col("code4").isNotNull() & F.col("age").isNotNull()
    )
    facts = derive_hierarchy(clean, config)
    return filter_years(facts, config.year_min, config.year_max)


def require_rows(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Fail with distinct errors when no cell was consolidated or no fact is left.

    Both checks are small actions (a one-row probe); call this on stored
    tables so the probe does not recompute the consolidation.
    """
    if cells.isEmpty():
        raise NoCellsError("no cells were found: every release was empty or rejected")
    if facts.isEmpty():
        raise NoFactsError("nothing is left after filtering: no cell has a valid year, code and age in range")
    return facts


def hierarchy_paths(facts: DataFrame) -> DataFrame:
    """Distinct (region_code, year, code4, code3, code2, code1)."""
    return facts.select("region_code", "year", "code4", "code3", "code2", "code1").distinct()


def _levels(config: CubeConfig, with_child: bool) -> Column:
    structs = []
    for level in config.levels:
        fields = [F.lit(level).alias("level"), F.col(f"code{level}").alias("code")]
        if with_child:
            child = F.col(f"code{level + 1}") if level < config.code_width else F.lit(None).cast("string")
            fields.append(child.alias("child"))
        else:
            fields.append(F.col(f"label{level}").alias("label"))
        structs.append(F.struct(*fields))
    return F.inline(F.array(*structs))


def child_counts(paths: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact number of distinct direct children per (region, level, year, code); leaves count 1.

    ``paths`` are code paths (region_code, year, code4..code1), or facts.

    The distinct count is planned by Spark as a two-step aggregate, first on
    (code, child) and then on code, so no group is ever collected whole.
    """
    exploded = paths.select("region_code", "year", _levels(config, with_child=True))
    counted = exploded.groupBy("region_code", "level", "year", "code").agg(
        F.count_distinct("child").alias("n")
    )
    n_children = F.when(F.col("level") == config.code_width, F.lit(1)).otherwise(F.col("n"))
    return counted.select("region_code", "level", "year", "code", n_children.cast("bigint").alias("n_children"))


def explode_levels(facts: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per fact and level: (region_code, year, age, employment, level, code, label)."""
    return facts.select("region_code", "year", "age", "employment", _levels(config, with_child=False))


def rollup_by_age(facts: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Employment summed by region, level, code, source label, year and age at every level."""
    return (
        explode_levels(facts, config)
        .groupBy(*ROLLUP_KEY)
        .agg(F.sum("employment").alias("employment"))
        .select("region_code", "level", "code", "label", "year", "age", "employment")
    )


def rollup_totals(by_age: DataFrame) -> DataFrame:
    """All-age totals per region, level, code, source label and year."""
    return by_age.groupBy(*LEVEL_KEY).agg(F.sum("employment").alias("employment_total"))


def attach_totals(by_age: DataFrame) -> DataFrame:
    """Put the all-age total of its (region, level, code, label, year) on each age row.

    A window over the rolled-up rows replaces a self-join; its partitions hold
    one code's ages in one year, so they stay small whatever the data volume.
    """
    w = Window.partitionBy(*LEVEL_KEY)
    return by_age.withColumn("employment_total", F.sum("employment").over(w))


def attach_child_counts(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Put the child count of (region, level, year, code) on each row, whatever its label."""
    return rows.join(counts, ["region_code", "level", "year", "code"], "left")


def level_projection(rows: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payload column order, with the constant taxonomy; labels are still the source labels."""
    return rows.select(
        "region_code", F.lit(config.taxonomy).alias("taxonomy"), F.col("level").cast("int").alias("level"),
        "code", "label", "year", "n_children", "age", "employment", "employment_total",
    )


def union_levels(level_frames: list[DataFrame]) -> DataFrame:
    """Stack per-level frames into one long table, keeping every row."""
    out = level_frames[0]
    for frame in level_frames[1:]:
        out = out.unionByName(frame)
    return out


def unlabelled_payload(facts: DataFrame, config: CubeConfig = DEFAULT_CONFIG, source_bytes: int = 0) -> DataFrame:
    """All levels rolled up with totals and child counts, before relabelling.

    Every key of the rollup, the totals and the child counts holds the region
    and the year, so the facts are dealt out by those before they are multiplied
    by level; only the finished rows move once more, to meet their child counts.
    A region has few cells in one year, however often they landed.
    ``source_bytes`` is the stored size of the consolidated cells; the larger,
    the more tasks take part.
    """
    dealt = deal_out(facts, source_bytes, "region_code", "year")
    with_totals = attach_totals(rollup_by_age(dealt, config))
    return level_projection(attach_child_counts(with_totals, child_counts(dealt, config)), config)
