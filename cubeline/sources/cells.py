"""Landed response cells and release metadata.

``cube_scan`` flattens landed response elements into raw cells;
``resolve_dimensions`` and ``member_labels`` read each release's variable
metadata; ``reject_bad_sources`` decides which releases are dropped whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.sources.storage import deal_out


def cube_scan(landed_cells: DataFrame, *, dedupe: bool = True, carry: tuple[str, ...] = (), by: tuple[str, ...] = (),
              source_bytes: int = 0) -> DataFrame:
    """One raw cell per landed element.

    ``code_4``, ``age`` and ``year`` are the first three key entries as raw
    text (missing entries are null, later ones ignored); ``value`` is the
    first entry of ``values``. A page delivered twice lands identical rows
    for the same ``(response_id, cell_pos)``; with ``dedupe`` they count once.
    Consumers whose result does not depend on copies (the precedence pick,
    any/all flags) pass ``dedupe=False`` and skip that shuffle. ``carry`` names
    further columns to keep.

    De-duplicated cells are dealt out by response, or by the columns ``by``, so
    that joining or grouping by those moves nothing again. ``source_bytes`` is
    the stored size of the landed cells; the larger, the more tasks take part.
    """
    key, values = F.col("key"), F.col("values")
    key_len = F.coalesce(F.size(key), F.lit(0))
    cells = landed_cells.select(
        "response_id",
        "cell_pos",
        "source_table",
        "region_code",
        F.get(key, 0).alias("code_4"),
        F.get(key, 1).alias("age"),
        F.get(key, 2).alias("year"),
        F.get(values, 0).alias("value"),
        key_len.cast("int").alias("key_len"),
        F.greatest(key_len - 3, F.lit(0)).cast("int").alias("extra_key_parts"),
        F.coalesce(F.size(values), F.lit(0)).cast("int").alias("n_values"),
        "landed_at",
        *carry,
    )
    if not dedupe:
        return cells
    return deal_out(cells, source_bytes, *(by or ["response_id"])).dropDuplicates([*by, "response_id", "cell_pos"])


def _explode_terms(cube_variables: DataFrame, terms: tuple[str, ...]) -> DataFrame:
    term_array = F.array(*[F.lit(t) for t in terms])
    return cube_variables.select("*", F.explode(term_array).alias("term")).where(
        F.lower("var_text").contains(F.col("term"))
    )


def resolve_dimensions(cube_variables: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per release and term, the variable with the smallest ``var_pos`` whose
    lower-cased text contains the term. A term without a match gives no row."""
    chosen = (
        _explode_terms(cube_variables, config.dimension_terms)
        .groupBy("source_table", "term")
        .agg(F.min(F.struct("var_pos", "var_code", "var_text")).alias("v"))
    )
    return chosen.select("source_table", "term", "v.var_pos", "v.var_code", "v.var_text")


def _is_occupation_variable(config: CubeConfig) -> Column:
    code = F.col("var_code")
    return (code == F.lit(config.occupation_var_code)) | F.lower(code).contains("occupation")


def member_pairs(variables: DataFrame) -> DataFrame:
    """(source_table, pos, code, text) for positions present in both arrays."""
    n = F.least(F.size("codes"), F.size("texts"))
    return (
        variables.select(
            "source_table", n.alias("n"), F.posexplode(F.arrays_zip("codes", "texts")).alias("pos", "m")
        )
        .where(F.col("pos") < F.col("n"))
        .select("source_table", "pos", F.col("m.codes").alias("code"), F.col("m.texts").alias("text"))
    )


def member_labels(cube_variables: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Occupation member code to display text, per release.

    The occupation variable is the lowest ``var_pos`` with code ``Yrke2012`` or
    a code containing 'occupation'. Codes pair with texts by position up to
    the shorter list; a repeated code keeps the text at its last position.
    """
    occupation = (
        cube_variables.where(_is_occupation_variable(config))
        .groupBy("source_table")
        .agg(F.min(F.struct("var_pos", "codes", "texts")).alias("v"))
        .select("source_table", "v.codes", "v.texts")
    )
    return (
        member_pairs(occupation)
        .groupBy("source_table", "code")
        .agg(F.max(F.struct("pos", "text")).alias("last"))
        .select("source_table", "code", F.col("last.text").alias("text"))
    )


def excluded_age_codes(cube_variables: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """(source_table, age) member codes whose text is an excluded age text.

    The age variable is the one ``resolve_dimensions`` picks for 'age'.
    """
    age_var = resolve_dimensions(cube_variables, config).where(F.col("term") == "age")
    variables = cube_variables.join(age_var.select("source_table", "var_pos"), ["source_table", "var_pos"], "left_semi")
    variables = variables.dropDuplicates(["source_table", "var_pos"])
    excluded = F.array(*[F.lit(t) for t in config.excluded_age_texts])
    return (
        member_pairs(variables)
        .where(F.array_contains(excluded, F.col("text")))
        .select("source_table", F.col("code").alias("age"))
        .distinct()
    )


def _flags(df: DataFrame, **flags: Column) -> DataFrame:
    return df.select("source_table", *[c.alias(name) for name, c in flags.items()])


_FLAG_NAMES = (
    "in_catalogue", "failed", "has_cells", "short_key", "empty_values", "has_occupation",
    "has_occupation_term", "has_year_term", "has_age_term",
)


def bad_cell_flags() -> dict[str, Column]:
    """What makes a landed cell malformed, so that its whole release is rejected."""
    key, values = F.col("key"), F.col("values")
    return {"short_key": F.coalesce(F.size(key), F.lit(0)) < 3, "empty_values": values.isNotNull() & (F.size(values) == 0)}


def landed_release_flags(landed_cells: DataFrame) -> DataFrame:
    """Per release seen in landed cells: (source_table, has_cells, short_key, empty_values).

    Only any/all facts, so repeated deliveries do not matter and Spark reduces
    the cells map-side. Flags of two batches merge with ``bool_or``.
    """
    return landed_cells.groupBy("source_table").agg(
        F.lit(True).alias("has_cells"), *[F.bool_or(bad).alias(name) for name, bad in bad_cell_flags().items()])


def merge_release_flags(*flag_tables: DataFrame) -> DataFrame:
    """Combine landed-cell flags of several batches of the same releases."""
    union = reduce(DataFrame.unionByName, [f.select("source_table", "has_cells", "short_key", "empty_values")
                                           for f in flag_tables])
    return union.groupBy("source_table").agg(
        F.bool_or("has_cells").alias("has_cells"),
        F.bool_or("short_key").alias("short_key"),
        F.bool_or("empty_values").alias("empty_values"),
    )


def release_flags(
    releases: DataFrame,
    responses: DataFrame,
    landed_flags: DataFrame,
    cube_variables: DataFrame,
    config: CubeConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """One row per release seen in any input, with the facts that decide its fate.

    Each input contributes partial flags; a union and one ``groupBy`` merge
    them. ``landed_flags`` are :func:`landed_release_flags` rows, so the landed
    cells reach this step already reduced to one row per release and task.
    """
    t, f = F.lit(True), F.lit(False)
    text = F.lower("var_text")
    occ_term, year_term, age_term = config.dimension_terms

    def pad(df: DataFrame, **present: Column) -> DataFrame:
        cols = {name: present.get(name, f) for name in _FLAG_NAMES}
        return _flags(df, **cols)

    parts = [
        pad(releases, in_catalogue=t),
        pad(responses, failed=(F.col("http_status") != 200) | F.col("error").isNotNull()),
        pad(
            landed_flags,
            has_cells=F.col("has_cells"),
            short_key=F.col("short_key"),
            empty_values=F.col("empty_values"),
        ),
        pad(
            cube_variables,
            has_occupation=_is_occupation_variable(config),
            has_occupation_term=text.contains(occ_term),
            has_year_term=text.contains(year_term),
            has_age_term=text.contains(age_term),
        ),
    ]
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("source_table").agg(
        *[F.coalesce(F.bool_or(F.col(n)), f).alias(n) for n in _FLAG_NAMES]
    )


def reject_bad_sources(
    releases: DataFrame,
    responses: DataFrame,
    landed_cells: DataFrame,
    cube_variables: DataFrame,
    config: CubeConfig = DEFAULT_CONFIG,
    landed_flags: DataFrame | None = None,
) -> DataFrame:
    """Releases to drop whole, with the sorted reasons why.

    A release is rejected when a fetch failed, a cell has a short key or an
    empty (not null) values list, it has no occupation variable or misses one
    of the occupation, year and age dimensions, it landed no cells, or it is
    not in the release catalogue. A bad release never fails the run.
    ``landed_flags`` may replace the scan of ``landed_cells`` when they are
    kept incrementally.
    """
    if landed_flags is None:
        landed_flags = landed_release_flags(landed_cells)
    flags = release_flags(releases, responses, landed_flags, cube_variables, config)
    reasons = {
        "empty_values": F.col("empty_values"),
        "failed_request": F.col("failed"),
        "missing_dimension": ~(F.col("has_occupation_term") & F.col("has_year_term") & F.col("has_age_term")),
        "no_cells": ~F.col("has_cells"),
        "no_occupation_variable": ~F.col("has_occupation"),
        "not_in_catalogue": ~F.col("in_catalogue"),
        "short_key": F.col("short_key"),
    }
    listed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reasons.items()]))
    return (
        flags.select("source_table", F.sort_array(listed).alias("reasons"))
        .where(F.size("reasons") > 0)
    )
