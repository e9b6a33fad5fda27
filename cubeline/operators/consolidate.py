"""Merging overlapping releases into one table of cells.

The operators work on raw cells (``cube_scan`` rows) and compose with
``DataFrame.transform``. Precedence is a top-1 per key that Spark applies on
each map task before shuffling, so a key holding a large share of all cells
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.functions.scalars import parse_measure

CELL_KEY = ["region_code", "code_4", "age", "year"]


def attach_member_label(cells: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``occupation``: the release's member text for the exact raw code
    (even a null text), else the code itself."""
    found = members.select(
        "source_table", F.col("code").alias("code_4"), F.col("text").alias("_text"),
        F.lit(True).alias("_found"),
    )
    joined = cells.join(found, ["source_table", "code_4"], "left")
    occupation = F.when(F.col("_found"), F.col("_text")).otherwise(F.col("code_4"))
    return joined.withColumn("occupation", occupation).drop("_text", "_found")


def attach_priority(cells: DataFrame, releases: DataFrame) -> DataFrame:
    """Add the release ``priority``; a release missing from the catalogue gets null."""
    return cells.join(releases.select("source_table", "priority"), "source_table", "left")


def accepted_releases(releases: DataFrame, rejected: DataFrame) -> DataFrame:
    """Catalogue rows of the releases that are not rejected."""
    return releases.join(rejected.select("source_table"), "source_table", "left_anti")


def union_sources(cells: DataFrame, releases: DataFrame, rejected: DataFrame) -> DataFrame:
    """Raw cells of all accepted releases, with their release priority.

    The catalogue and metadata are release-sized; the optimizer broadcasts
    them when their measured size allows and shuffles otherwise.
    """
    accepted = accepted_releases(releases, rejected).select("source_table", "priority")
    return cells.join(accepted, "source_table", "inner")


def exclude_members(cells: DataFrame, excluded_ages: DataFrame) -> DataFrame:
    """Drop cells whose age is one of their own release's excluded age codes."""
    return cells.join(excluded_ages.select("source_table", "age"), ["source_table", "age"], "left_anti")


def latest_source_wins(cells: DataFrame, keys: list[str] = CELL_KEY) -> DataFrame:
    """One whole row per key: highest priority, then response_id, then cell_pos.

    Keys compare as raw text with nulls equal. Every other column travels with
    the winner, so precedence is decided before any value is parsed. Catalyst
    plans ``row_number() == 1`` as a group limit applied on each map task
    before the shuffle and again after it, so at most one row per key and task
    is shuffled and a key holding a large share of all cells stays cheap.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("priority"), F.desc("response_id"), F.desc("cell_pos"))
    ranked = cells.withColumn("_rank", F.row_number().over(order))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def exclude_codes(cells: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop cells whose raw code is a not-stated code; null codes stay."""
    excluded = F.col("code_4").isin(list(config.excluded_codes))
    return cells.where(~F.coalesce(excluded, F.lit(False)))


def release_precedence(
    releases: DataFrame, rejected: DataFrame, excluded_ages: DataFrame
) -> DataFrame:
    """(source_table, priority, excluded_ages) for every accepted release.

    Folding the age exclusions into the release table lets the landed cells
    meet the release metadata in one join instead of two.
    """
    ages = excluded_ages.groupBy("source_table").agg(F.collect_set("age").alias("excluded_ages"))
    return (
        accepted_releases(releases, rejected)
        .select("source_table", "priority")
        .join(ages, "source_table", "left")
        .select(
            "source_table", "priority",
            F.array_sort(F.coalesce("excluded_ages", F.array().cast("array<string>"))).alias("excluded_ages"),
        )
    )


def counted_cells(cells: DataFrame, precedence: DataFrame) -> DataFrame:
    """Cells of accepted releases with their priority, without excluded ages; one join with the release table."""
    return cells.join(precedence, "source_table", "inner").where(
        ~F.coalesce(F.array_contains("excluded_ages", F.col("age")), F.lit(False)))


def winning_cells(
    cells: DataFrame,
    precedence: DataFrame,
    members: DataFrame,
    config: CubeConfig = DEFAULT_CONFIG,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Accepted, non-excluded cells reduced to one winner per key, values still text.

    ``cells`` may hold repeated deliveries of one element: the winner of a key
    is the same whether a copy is seen once or twice, so no de-duplication
    shuffle is needed. Member texts are looked up for the winners only.
    ``carry`` names further cell columns to keep with each winner.
    """
    kept = (
        counted_cells(cells, precedence)
        .select(*CELL_KEY, "priority", "response_id", "cell_pos", "value", "source_table", *carry)
        .transform(lambda df: exclude_codes(df, config))
    )
    winners = latest_source_wins(kept)
    return attach_member_label(winners, members)


def consolidate(
    cells: DataFrame,
    precedence: DataFrame,
    members: DataFrame,
    config: CubeConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One cell per (region, code, age, year), the newest accepted release winning,
    with its value read as a number (null when it is not one)."""
    return winning_cells(cells, precedence, members, config).select(
        "region_code", "code_4", "occupation", "age", "year",
        parse_measure("value").alias("value"), "source_table",
    )
