"""Quality and audit reports over the landed releases and the payload.

Each report reduces its input map-side before shuffling: the per-cell pass
aggregates to one row per cell or key, and only those small partial results
move to the per-release or per-level totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.functions.scalars import parse_measure, parse_year
from cubeline.operators.joins import broadcast_if_small
from cubeline.sources.storage import deal_out

CELL_KEY = ["region_code", "code_4", "age", "year"]

QUALITY_COUNTS = [
    "n_short_key", "n_extra_key", "n_null_values", "n_empty_values", "n_suppressed", "n_unparseable",
    "n_bad_year", "n_null_code", "n_excluded_code", "n_unknown_region",
]


def cell_quality_flags(landed_cells: DataFrame, regions: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per landed row, copies included, 0/1 flags for each kind of malformed or unusable cell.

    The region list is a fixed input and is broadcast after a size check.
    """
    known = broadcast_if_small(regions.select("region_code").distinct().withColumn("_known", F.lit(True)))
    key, values = F.col("key"), F.col("values")
    key_len = F.coalesce(F.size(key), F.lit(0))
    value, code, year = F.get(values, 0), F.get(key, 0), F.get(key, 2)
    flags = {
        "n_short_key": key_len < 3,
        "n_extra_key": key_len > 3,
        "n_null_values": values.isNull(),
        "n_empty_values": values.isNotNull() & (F.size(values) == 0),
        "n_suppressed": value == "..",
        "n_unparseable": value.isNotNull() & (value != "..") & parse_measure(value).isNull(),
        "n_bad_year": parse_year(year).isNull(),
        "n_null_code": code.isNull(),
        "n_excluded_code": F.coalesce(code.isin(list(config.excluded_codes)), F.lit(False)),
        "n_unknown_region": F.col("_known").isNull(),
    }
    joined = landed_cells.join(known, "region_code", "left")
    return joined.select(
        "source_table", "response_id", "cell_pos",
        *[F.coalesce(c, F.lit(False)).cast("int").alias(name) for name, c in flags.items()],
    )


def landing_quality_report(flags: DataFrame, source_bytes: int = 0) -> DataFrame:
    """Per release: landed rows (copies included), distinct cells and each kind of bad cell.

    ``flags`` are the rows of :func:`cell_quality_flags` over all landed rows,
    copies included. Copies are folded per cell first, then summed per release.
    A cell's flags travel as the bits of one number. ``source_bytes`` is the
    stored size of the landed cells.
    """
    bits = reduce(lambda a, b: a.bitwiseOR(b), (F.shiftleft(n, k) for k, n in enumerate(QUALITY_COUNTS)))
    marked = deal_out(flags.select("source_table", "response_id", "cell_pos", bits.alias("bits")), source_bytes, "response_id")
    per_cell = marked.groupBy("source_table", "response_id", "cell_pos").agg(
        F.count(F.lit(1)).alias("copies"), F.bit_or("bits").alias("bits")
    )
    return per_cell.groupBy("source_table").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        *[F.sum(F.getbit("bits", F.lit(k))).cast("bigint").alias(n) for k, n in enumerate(QUALITY_COUNTS)],
    )


def duplicate_cells_report(cells: DataFrame) -> DataFrame:
    """Keys landed at more than one position within a release, with their values in landing order.

    ``cells`` are de-duplicated ``cube_scan`` rows. A group holds the
    positions of one key in one release, i.e. its corrections.
    """
    keys = ["source_table", *CELL_KEY]
    grouped = cells.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.sort_array(F.collect_list(F.struct("response_id", "cell_pos", "value"))).alias("pts"),
    )
    return grouped.where(F.col("n_positions") > 1).select(
        *keys, F.col("n_positions").cast("bigint").alias("n_positions"),
        F.col("pts.value").alias("values"), F.element_at("pts", -1)["value"].alias("winner_value"),
    )


def revision_history(cells: DataFrame, source_bytes: int = 0) -> DataFrame:
    """Every release's figure per key, and whether it is the one consolidation keeps.

    ``cells`` are accepted, non-excluded raw cells with priority. Within a
    release the latest position counts; across releases the highest priority
    wins. The window runs over one key's releases, never over cells. Cells are
    dealt out by key once for both steps; ``source_bytes`` is the stored size of
    the landed cells.
    """
    needed = cells.select(*CELL_KEY, "source_table", "response_id", "cell_pos", "value", "priority")
    per_release = deal_out(needed, source_bytes, *CELL_KEY).groupBy(*CELL_KEY, "source_table").agg(
        F.max(F.struct("response_id", "cell_pos", "value", "priority")).alias("w")
    )
    top = F.max("priority").over(Window.partitionBy(*CELL_KEY))
    return per_release.select(
        *CELL_KEY, "source_table", F.col("w.priority").alias("priority"), F.col("w.value").alias("value"),
        parse_measure(F.col("w.value")).alias("value_num"),
    ).withColumn("is_winner", F.coalesce(F.col("priority") == top, F.lit(False)))


def revision_deltas(history: DataFrame) -> DataFrame:
    """For keys carried by two or more releases: the kept figure against the one it superseded."""
    w = Window.partitionBy(*CELL_KEY)
    ranked = history.select(
        "*",
        F.row_number().over(w.orderBy(F.desc("priority"))).alias("rn"),
        F.count(F.lit(1)).over(w).alias("n_releases"),
    ).where((F.col("n_releases") >= 2) & (F.col("rn") <= 2))

    def pick(rank: int, col: str):
        return F.max(F.when(F.col("rn") == rank, F.col(col)))

    out = ranked.groupBy(*CELL_KEY).agg(
        pick(1, "source_table").alias("winner_source"),
        pick(2, "source_table").alias("previous_source"),
        pick(1, "value_num").alias("winner_value"),
        pick(2, "value_num").alias("previous_value"),
        F.max("n_releases").cast("bigint").alias("n_releases"),
    )
    return out.select(
        *CELL_KEY, "winner_source", "previous_source", "winner_value", "previous_value",
        (F.col("winner_value") - F.col("previous_value")).alias("delta"), "n_releases",
    )


def release_coverage(releases: DataFrame, cells: DataFrame, rejected: DataFrame, winners: DataFrame) -> DataFrame:
    """Per catalogued release: accepted or not, cells, regions, year span and surviving cells."""
    per_release = cells.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct("region_code").alias("n_regions"),
        F.min(parse_year("year")).alias("min_year"),
        F.max(parse_year("year")).alias("max_year"),
    )
    won = winners.groupBy("source_table").agg(F.count(F.lit(1)).alias("n_winning"))
    flagged = rejected.select("source_table", F.lit(True).alias("_rejected"))
    out = (
        releases.select("source_table", "priority")
        .join(flagged, "source_table", "left")
        .join(per_release, "source_table", "left")
        .join(won, "source_table", "left")
    )
    return out.select(
        "source_table", "priority",
        F.col("_rejected").isNull().alias("accepted"),
        F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        F.coalesce("n_regions", F.lit(0)).cast("bigint").alias("n_regions"),
        F.col("min_year").cast("int").alias("min_year"),
        F.col("max_year").cast("int").alias("max_year"),
        F.when(F.col("_rejected").isNull(), F.coalesce("n_winning", F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("n_winning"),
    )


def label_coverage(payload: DataFrame, level_labels: DataFrame) -> DataFrame:
    """Per level: payload codes with and without an English label, and labels matching no code."""
    codes = payload.select("level", "code").distinct()
    labels = level_labels.select("level", "code").distinct()
    flagged = codes.join(labels.withColumn("_has", F.lit(1)), ["level", "code"], "left")
    used = flagged.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_codes"), F.count("_has").alias("n_labelled"), F.lit(0).alias("n_unused")
    )
    unused = (
        labels.join(codes, ["level", "code"], "left_anti")
        .groupBy("level")
        .agg(F.lit(0).alias("n_codes"), F.lit(0).alias("n_labelled"), F.count(F.lit(1)).alias("n_unused"))
    )
    merged = used.unionByName(unused).groupBy("level").agg(
        F.sum("n_codes").alias("n_codes"), F.sum("n_labelled").alias("n_labelled"), F.sum("n_unused").alias("n_unused")
    )
    return merged.select(
        F.col("level").cast("int").alias("level"),
        F.col("n_codes").cast("bigint").alias("n_codes"),
        F.col("n_labelled").cast("bigint").alias("n_labelled"),
        (F.col("n_codes") - F.col("n_labelled")).cast("bigint").alias("n_unlabelled"),
        F.col("n_unused").cast("bigint").alias("n_unused_labels"),
    )


def level_sum_check(payload: DataFrame, config: CubeConfig = DEFAULT_CONFIG, rel_tol: float = 1e-9) -> DataFrame:
    """Per region and year, the employment sum of each level and whether they agree."""
    sums = payload.groupBy("region_code", "year").agg(
        *[F.coalesce(F.sum(F.when(F.col("level") == lv, F.col("employment"))), F.lit(0.0)).alias(f"sum_l{lv}")
          for lv in config.levels]
    )
    cols = [F.col(f"sum_l{lv}") for lv in config.levels]
    spread = F.greatest(*cols) - F.least(*cols)
    scale = F.greatest(*[F.abs(c) for c in cols])
    return sums.select(
        "region_code", "year", *cols, (spread <= F.lit(rel_tol) * scale).alias("consistent")
    )


def child_count_check(payload: DataFrame, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per region, year and level 1-3: summed child counts against the codes one level down."""
    codes = payload.select("region_code", "year", "level", "code", "n_children").distinct()
    per_code = codes.groupBy("region_code", "year", "level", "code").agg(F.max("n_children").alias("n_children"))
    totals = per_code.where(F.col("level") < config.code_width).groupBy("region_code", "year", "level").agg(
        F.sum("n_children").alias("children_total")
    )
    below = (
        per_code.where(F.col("level") > 1)
        .groupBy("region_code", "year", (F.col("level") - 1).alias("level"))
        .agg(F.count(F.lit(1)).alias("codes_below"))
    )
    out = totals.join(below, ["region_code", "year", "level"], "left")
    return out.select(
        "region_code", "year", F.col("level").cast("int").alias("level"),
        F.col("children_total").cast("bigint").alias("children_total"),
        F.coalesce("codes_below", F.lit(0)).cast("bigint").alias("codes_below"),
        (F.col("children_total") == F.coalesce("codes_below", F.lit(0))).alias("consistent"),
    )


def late_landing_report(
    cells: DataFrame, responses: DataFrame, winners: DataFrame, lag_seconds: int = 86_400
) -> DataFrame:
    """Per release: cells landing more than ``lag_seconds`` after their request, and how many of them win.

    ``winners`` carry their own ``landed_at`` and ``response_id``, so late
    winners are counted from the winners and the responses alone, without
    joining every landed cell to every winner.
    """
    requested = responses.select("response_id", "requested_at")
    gap = F.timestamp_diff("SECOND", F.col("requested_at"), F.col("landed_at"))
    late = F.coalesce(
        F.col("landed_at") > F.col("requested_at") + F.make_dt_interval(secs=F.lit(lag_seconds)), F.lit(False)
    )
    per_cell = cells.join(requested, "response_id", "left").groupBy("source_table").agg(
        F.sum(late.cast("int")).cast("bigint").alias("n_late"),
        F.max(gap).cast("bigint").alias("max_lag_seconds"),
        F.lit(0).cast("bigint").alias("n_late_winners"),
    )
    per_winner = winners.join(requested, "response_id", "left").groupBy("source_table").agg(
        F.lit(0).cast("bigint").alias("n_late"),
        F.lit(None).cast("bigint").alias("max_lag_seconds"),
        F.sum(late.cast("int")).cast("bigint").alias("n_late_winners"),
    )
    merged = per_cell.withColumn("_seen", F.lit(True)).unionByName(per_winner.withColumn("_seen", F.lit(False)))
    out = merged.groupBy("source_table").agg(
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.max("max_lag_seconds").cast("bigint").alias("max_lag_seconds"),
        F.sum("n_late_winners").cast("bigint").alias("n_late_winners"),
        F.bool_or("_seen").alias("_seen"),
    )
    return out.where("_seen").drop("_seen")


def failed_requests_report(responses: DataFrame) -> DataFrame:
    """Fetch requests that failed: a status other than 200, or an error text."""
    return responses.where((F.col("http_status") != 200) | F.col("error").isNotNull())
