"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

These are the entry points a scheduler calls. Each builds what it needs
through :class:`CubeBuild`, so stored stages (rejected releases, consolidated
cells, payload) are written once per job into the shared storage folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubeline.config import DEFAULT_CONFIG, CubeConfig
from cubeline.functions.scalars import clean_text, pad_code, parse_measure, parse_year, strip_text
from cubeline.operators import consolidate as C
from cubeline.operators import explore as E
from cubeline.operators import hierarchy as H
from cubeline.operators import impact as I
from cubeline.operators import reports as R
from cubeline.operators.labels import apply_labels
from cubeline.operators.ordering import top_rows, with_global_position
from cubeline.plans.build import CubeBuild
from cubeline.schemas import PAYLOAD, PAYLOAD_COLUMNS
from cubeline.sources import cells as S
from cubeline.sources import sheets as SH
from cubeline.sources.payload_store import payload_scan, payload_sink
from cubeline.sources.storage import folder_bytes, job_folder

SORT_ORDER = ["region_code", "level", "code", "year", "age"]
UNION_COLUMNS = [
    "response_id", "cell_pos", "source_table", "priority", "region_code", "code_4", "occupation",
    "age", "year", "value",
]
WINNER_COLUMNS = ["region_code", "code_4", "age", "year", "occupation", "value", "source_table", "priority"]


# ---- sources ---------------------------------------------------------------
def scan_cells(spark: SparkSession, root: str) -> DataFrame:
    """Landed response elements flattened to one raw cell each, copies counted once."""
    return CubeBuild(spark, root).raw_cells()


def dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Which metadata variable holds occupation, age and year, per release."""
    return S.resolve_dimensions(CubeBuild(spark, root).inputs.cube_variables)


def occupation_members(spark: SparkSession, root: str) -> DataFrame:
    """Occupation member codes paired with their display texts, per release."""
    return CubeBuild(spark, root).members()


def rejected_releases(spark: SparkSession, root: str) -> DataFrame:
    """Releases dropped whole, with reasons; written as a report."""
    return CubeBuild(spark, root).rejected


def cells_with_member_label(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells with the occupation text of their own release."""
    b = CubeBuild(spark, root)
    out = C.attach_member_label(b.raw_cells(by=("source_table", "code_4")), b.members())
    return out.select("response_id", "cell_pos", "source_table", "region_code", "code_4", "occupation",
                      "age", "year", "value")


def cells_with_priority(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells with the precedence of their release."""
    b = CubeBuild(spark, root)
    return C.attach_priority(b.raw_cells(), b.inputs.releases).select(
        "response_id", "cell_pos", "source_table", "priority")


def _accepted_cells(b: CubeBuild) -> DataFrame:
    labelled = C.attach_member_label(b.raw_cells(by=("source_table", "code_4")), b.members())
    return C.union_sources(labelled, b.inputs.releases, b.rejected).select(*UNION_COLUMNS)


def accepted_cells(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells of all accepted releases, stacked, with their priority."""
    return _accepted_cells(CubeBuild(spark, root))


def _cells_without_excluded_ages(b: CubeBuild) -> DataFrame:
    return C.exclude_members(_accepted_cells(b), b.excluded_ages()).select(*UNION_COLUMNS)


def cells_without_excluded_ages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted cells minus those whose age band is an excluded member of their release."""
    return _cells_without_excluded_ages(CubeBuild(spark, root))


def _latest(b: CubeBuild) -> DataFrame:
    # copies of a cell don't change the winner, and only winners need their member's text
    kept = C.latest_source_wins(C.counted_cells(b.raw_cells(dedupe=False), b.precedence()))
    return C.attach_member_label(kept, b.members()).select(*WINNER_COLUMNS)


def latest_cells(spark: SparkSession, root: str) -> DataFrame:
    """One cell per region, code, age and year, from the highest-priority release."""
    return _latest(CubeBuild(spark, root))


def _stated(b: CubeBuild) -> DataFrame:
    """Winning cells without not-stated codes, values still text (from the stored winners)."""
    w = b.winners
    return w.select("region_code", "code_4", "age", "year", "occupation",
                    F.col("value_text").alias("value"), "source_table", "priority")


def cells_with_stated_codes(spark: SparkSession, root: str) -> DataFrame:
    """Winning cells minus those with a not-stated occupation code."""
    return C.exclude_codes(_latest(CubeBuild(spark, root)))


def consolidate_releases(spark: SparkSession, root: str) -> DataFrame:
    """All releases merged into one table of cells, the newest release winning; stored."""
    return CubeBuild(spark, root).consolidated


# ---- scalar steps over the consolidated cells --------------------------------
def measures(spark: SparkSession, root: str) -> DataFrame:
    """Each consolidated cell's value read as a number, and with 0 for unreadable values."""
    cells = _stated(CubeBuild(spark, root))
    num = parse_measure("value")
    return cells.select("region_code", "code_4", "age", "year", "value", num.alias("value_num"),
                        F.coalesce(num, F.lit(0.0)).alias("filled"))


def years(spark: SparkSession, root: str) -> DataFrame:
    """Each consolidated cell's year read as a whole year."""
    cells = _stated(CubeBuild(spark, root))
    return cells.select("region_code", "code_4", "age", "year", parse_year("year").alias("year_num"))


def padded_codes(spark: SparkSession, root: str, config: CubeConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw occupation codes left-padded with zeros to the code width."""
    cells = _stated(CubeBuild(spark, root))
    return cells.select("region_code", "code_4", "age", "year", pad_code("code_4", config.code_width).alias("code4"))


def cleaned_texts(spark: SparkSession, root: str) -> DataFrame:
    """Occupation texts and age bands stripped of surrounding white space."""
    cells = _stated(CubeBuild(spark, root))
    return cells.select("region_code", "code_4", "age", "year", clean_text("occupation").alias("label4"),
                        strip_text("age").alias("age_clean"))


def valid_keys(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated cells whose year parses and whose code and age are present."""
    cells = _stated(CubeBuild(spark, root))
    with_year = cells.select("region_code", "code_4", "age", "year", parse_year("year").alias("year_num"))
    return H.drop_invalid_keys(with_year)


# ---- facts and rollup ----------------------------------------------------------
def facts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned facts with the four code levels, one per consolidated cell."""
    return CubeBuild(spark, root).facts()


def facts_in_years(spark: SparkSession, root: str, year_min: int | None = 2014,
                   year_max: int | None = 2023) -> DataFrame:
    """Facts whose year lies in an inclusive range (the dashboard's default range)."""
    return H.filter_years(CubeBuild(spark, root).facts(), year_min, year_max)


def code_paths(spark: SparkSession, root: str) -> DataFrame:
    """Distinct code paths per region and year."""
    return H.hierarchy_paths(CubeBuild(spark, root).facts())


def children(spark: SparkSession, root: str) -> DataFrame:
    """Distinct direct children of each code per region and year."""
    return H.child_counts(H.hierarchy_paths(CubeBuild(spark, root).facts()))


def rollup(spark: SparkSession, root: str) -> DataFrame:
    """Employment by region, level, code, source label, year and age at all levels."""
    return H.rollup_by_age(CubeBuild(spark, root).facts())


def totals(spark: SparkSession, root: str) -> DataFrame:
    """All-age totals per region, level, code, source label and year."""
    return H.rollup_totals(H.rollup_by_age(CubeBuild(spark, root).facts()))


def rollup_with_totals(spark: SparkSession, root: str) -> DataFrame:
    """Age rows with the all-age total of their code, label and year."""
    return H.attach_totals(H.rollup_by_age(CubeBuild(spark, root).facts()))


def rollup_with_children(spark: SparkSession, root: str) -> DataFrame:
    """Age rows with totals and the child count of their code and year."""
    f = CubeBuild(spark, root).facts()
    rows = H.attach_child_counts(H.attach_totals(H.rollup_by_age(f)), H.child_counts(H.hierarchy_paths(f)))
    return rows.select("region_code", "level", "code", "label", "year", "age", "n_children", "employment",
                       "employment_total")


def unlabelled_payload(spark: SparkSession, root: str) -> DataFrame:
    """The payload before relabelling, in payload column order."""
    return CubeBuild(spark, root).unlabelled_payload()


def stacked_levels(spark: SparkSession, root: str) -> DataFrame:
    """The four level tables, each shaped separately, stacked into one."""
    folder = job_folder(spark, "levels")  # written by level, so that the rollup runs once for all four
    CubeBuild(spark, root).unlabelled_payload().write.partitionBy("level").parquet(folder)
    rows = spark.read.schema(PAYLOAD).parquet(folder).select(*PAYLOAD_COLUMNS)
    return H.union_levels([rows.where(F.col("level") == lv) for lv in DEFAULT_CONFIG.levels])


# ---- labels ------------------------------------------------------------------
def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw code and name texts of each label sheet's data rows."""
    return SH.label_sheet_scan(CubeBuild(spark, root).inputs.sheet_cells)


def clean_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Label sheet rows with stripped, padded codes and stripped names."""
    return SH.clean_label_rows(SH.label_sheet_scan(CubeBuild(spark, root).inputs.sheet_cells))


def labelled_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """All labelled rows of the four sheets, each under its level."""
    sheet = CubeBuild(spark, root).inputs.sheet_cells
    return SH.union_label_sheets(SH.clean_label_rows(SH.label_sheet_scan(sheet)))


def level_labels(spark: SparkSession, root: str) -> DataFrame:
    """One English label per level and code."""
    return CubeBuild(spark, root).level_labels()


def relabelled_payload(spark: SparkSession, root: str) -> DataFrame:
    """The unlabelled payload with English labels applied."""
    b = CubeBuild(spark, root)
    return apply_labels(b.unlabelled_payload(), b.level_labels())


def build_payload(spark: SparkSession, root: str) -> DataFrame:
    """The labelled payload, stored partitioned by level."""
    return CubeBuild(spark, root).payload


def sorted_payload(spark: SparkSession, root: str) -> DataFrame:
    """Payload rows numbered in region, level, code, year and age order."""
    return with_global_position(CubeBuild(spark, root).served, SORT_ORDER)


def payload_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first five payload rows in sort order."""
    return top_rows(CubeBuild(spark, root).served, SORT_ORDER, 5)


def stored_csv_payload(spark: SparkSession, root: str) -> DataFrame:
    """The payload written as headed CSV into a new folder and read back."""
    folder = payload_sink(CubeBuild(spark, root).served, job_folder(spark, "payload_csv"))
    return payload_scan(spark, folder)


def scanned_csv_payload(spark: SparkSession, root: str) -> DataFrame:
    """A stored CSV payload folder read back with the payload schema after its checks."""
    return stored_csv_payload(spark, root)


def materialized_payload(spark: SparkSession, root: str) -> DataFrame:
    """The payload stored for the present input tables, built and stored first when missing."""
    return CubeBuild(spark, root).served


# ---- explore -----------------------------------------------------------------
def _slice(b: CubeBuild) -> DataFrame:
    return E.slice_payload(b.selections(), b.served)


def selection_slices(spark: SparkSession, root: str) -> DataFrame:
    """Payload rows of each dashboard selection."""
    return _slice(CubeBuild(spark, root))


def choices(spark: SparkSession, root: str) -> DataFrame:
    """Selectable labels per region and level, in code order."""
    return E.level_choices(CubeBuild(spark, root).served)


def displays(spark: SparkSession, root: str) -> DataFrame:
    """'<code> - <label>' for every code and label of the payload."""
    return E.display_labels(CubeBuild(spark, root).served)


def pruned_selections(spark: SparkSession, root: str) -> DataFrame:
    """Each selection's chosen labels that exist at its region and level."""
    b = CubeBuild(spark, root)
    return E.prune_selection(b.selections(), E.level_choices(b.served))


def points(spark: SparkSession, root: str) -> DataFrame:
    """Per selection, employment by age, year and label."""
    return E.series_points(_slice(CubeBuild(spark, root)))


def series(spark: SparkSession, root: str) -> DataFrame:
    """Per selection, a year-ordered series per age and label."""
    return E.series_arrays(E.series_points(_slice(CubeBuild(spark, root))))


def slots(spark: SparkSession, root: str) -> DataFrame:
    """Per selection, a stable colour slot per label."""
    return E.series_slots(_slice(CubeBuild(spark, root)))


def panels(spark: SparkSession, root: str) -> DataFrame:
    """Per selection, the order of its age panels."""
    return E.order_categories(_slice(CubeBuild(spark, root)))


def answer_selections(spark: SparkSession, root: str) -> DataFrame:
    """Every selection answered with its series, panels and colour slots."""
    b = CubeBuild(spark, root)
    return E.selection_series(_slice(b), b.config, folder_bytes(spark, f"{root.rstrip('/')}/selections.parquet"))


def served_selections(spark: SparkSession, root: str) -> DataFrame:
    """What each dashboard request gets from the stored payload, and which of its labels it doesn't."""
    b = CubeBuild(spark, root)
    return E.answer_log(b.selections(), _slice(b))


# ---- reports -----------------------------------------------------------------
def landing_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per release: landed rows, cells and counts of each kind of bad cell."""
    b = CubeBuild(spark, root)
    return R.landing_quality_report(R.cell_quality_flags(b.inputs.landed_cells, b.inputs.regions), b.landed_bytes)


def duplicate_cells(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated at different positions within one release."""
    return R.duplicate_cells_report(CubeBuild(spark, root).raw_cells(by=("source_table", "region_code")))


def _history(b: CubeBuild) -> DataFrame:
    return R.revision_history(C.exclude_codes(C.counted_cells(b.raw_cells(dedupe=False), b.precedence())), b.landed_bytes)


def revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted release's figure for each cell, marking the kept one."""
    return _history(CubeBuild(spark, root))


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """Kept figure against the superseded one, for cells published more than once."""
    return R.revision_deltas(_history(CubeBuild(spark, root)))


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per release: accepted or not, what it covers, and its cells surviving consolidation."""
    b = CubeBuild(spark, root)
    return R.release_coverage(b.inputs.releases, b.raw_cells(), b.rejected, b.consolidated)


def labels_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per level: codes with and without an English label, and unused labels."""
    b = CubeBuild(spark, root)
    return R.label_coverage(b.unlabelled_payload(), b.level_labels())


def level_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year: employment at each level and whether the levels agree."""
    return R.level_sum_check(CubeBuild(spark, root).served)


def child_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per region, year and level: child counts against the codes one level down."""
    return R.child_count_check(CubeBuild(spark, root).served)


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    """Per release: cells landing a day or more after their request, and how many win."""
    b = CubeBuild(spark, root)
    return R.late_landing_report(b.raw_cells(), b.inputs.responses, b.winners, b.config.late_lag_seconds)


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """Fetch requests that failed."""
    return R.failed_requests_report(CubeBuild(spark, root).inputs.responses)


def release_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Per release, region and year: cells superseded by a newer release, and those whose figure changes."""
    return I.release_overlap(_history(CubeBuild(spark, root)))


def newest_release_impact(spark: SparkSession, root: str) -> DataFrame:
    """Payload figures that the newest accepted release changes, adds or removes."""
    b = CubeBuild(spark, root)
    accepted = C.accepted_releases(b.inputs.releases, b.rejected)
    newest = accepted.agg(F.max_by("source_table", "priority")).first()[0] or ""
    folder = job_folder(spark, "release_impact")
    I.with_and_without(_history(b), newest).write.parquet(folder)
    cells = spark.read.parquet(folder)
    H.require_rows(cells.where("_after"), H.prepare_facts(cells.where("_after"), b.config))
    return I.release_impact(cells, newest, b.config)


def employment_shift_share(spark: SparkSession, root: str) -> DataFrame:
    """Yearly employment change per region and 3-digit group, split by its causes."""
    return I.shift_share(CubeBuild(spark, root).facts())


def cohort_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each age band's employment against the same people five years earlier."""
    return I.cohort_change(CubeBuild(spark, root).facts())


# ---- estimates ---------------------------------------------------------------
def approx_keys(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (region, code, age, year) keys per release (HyperLogLog, 1% error)."""
    cells = CubeBuild(spark, root).raw_cells(dedupe=False)
    key = F.struct("region_code", "code_4", "age", "year")
    return cells.groupBy("source_table").agg(F.approx_count_distinct(key, 0.01).cast("double").alias("approx_keys"))


def approx_codes(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct occupation codes per region and year (HyperLogLog, 1% error)."""
    f = CubeBuild(spark, root).facts()
    return f.groupBy("region_code", "year").agg(F.approx_count_distinct("code4", 0.01).cast("double").alias("approx_codes"))


# ---- incremental -----------------------------------------------------------------
def merge_until(inc, inputs, cutoff, previous=None) -> bool:
    """Run the merge for the window (previous, cutoff]: cells landed, requests made and
    releases published up to the cutoff, and the metadata of those releases."""
    at = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    landed = inputs.landed_cells.where(F.col("landed_at") <= at)
    if previous is not None:
        landed = landed.where(F.col("landed_at") > F.lit(previous.isoformat()).cast("timestamp_ntz"))
    releases = inputs.releases.where(F.col("published_at") <= at)
    responses = inputs.responses.where(F.col("requested_at") <= at)
    metadata = inputs.cube_variables.join(releases.select("source_table"), "source_table", "left_semi")
    return inc.apply(f"cutoff={cutoff.isoformat()}", landed, releases, responses, metadata,
                     {"cutoff": cutoff.isoformat()})


def merge_cutoffs(spark: SparkSession, root: str, parts: int = 4) -> list:
    """Rising cutoffs splitting the landings into ``parts`` runs; the last covers everything."""
    b = CubeBuild(spark, root)
    probs = [i / parts for i in range(1, parts)]
    row = b.inputs.landed_cells.select(F.percentile_approx("landed_at", probs, 10_000).alias("q")).collect()[0]
    last = (
        b.inputs.landed_cells.select(F.max("landed_at").alias("t"))
        .unionByName(b.inputs.responses.select(F.max("requested_at").alias("t")))
        .unionByName(b.inputs.releases.select(F.max("published_at").alias("t")))
        .agg(F.max("t").alias("t")).collect()[0]["t"]
    )
    return sorted({*(row["q"] or []), last})


def merge_releases(spark: SparkSession, root: str, store_root: str, cutoffs: list) -> DataFrame:
    """Keep the consolidated table under ``store_root`` current through runs with rising cutoffs."""
    from cubeline.plans.incremental import IncrementalConsolidation

    inc = IncrementalConsolidation(spark, store_root)
    inputs = CubeBuild(spark, root).inputs
    previous = None
    for cutoff in sorted(cutoffs):
        merge_until(inc, inputs, cutoff, previous)
        previous = cutoff
    return inc.table()


def merged_releases(spark: SparkSession, root: str) -> DataFrame:
    """The consolidated cells kept current by four merge runs over the landings."""
    return merge_releases(spark, root, job_folder(spark, "merged_cells"), merge_cutoffs(spark, root))


def refreshed_payload(spark: SparkSession, root: str) -> DataFrame:
    """The payload built after the first merge runs and refreshed, region by region, after the rest."""
    from cubeline.plans.incremental import IncrementalConsolidation, IncrementalPayload

    store = job_folder(spark, "incremental_payload")
    inc = IncrementalConsolidation(spark, store)
    payload = IncrementalPayload(spark, store)
    b = CubeBuild(spark, root)
    labels = b.level_labels()
    cutoffs = merge_cutoffs(spark, root)
    previous = None
    for i, cutoff in enumerate(cutoffs):
        merge_until(inc, b.inputs, cutoff, previous)
        previous = cutoff
        if i in (len(cutoffs) // 2, len(cutoffs) - 1):
            payload.refresh(f"refresh={cutoff.isoformat()}", inc.cells, labels)
    return payload.table()


# ---- estimates over the consolidated cube ------------------------------------------
def _stored(spark: SparkSession, kind: str, rows: DataFrame) -> DataFrame:
    """The rows written to a new folder and read back, for steps that need them more than once."""
    folder = job_folder(spark, kind)
    rows.write.parquet(folder)
    return spark.read.parquet(folder)


def _level4_cells(df: DataFrame, value: "F.Column") -> DataFrame:
    """Cells keyed like level-4 facts: padded code, parsed year, stripped age."""
    return df.select(
        "region_code", parse_year("year").alias("year"), pad_code("code_4").alias("code4"),
        strip_text("age").alias("age"), value.alias("value_num"), *[c for c in ("source_table", "priority", "_hidden") if c in df.columns],
    ).where(F.col("year").isNotNull() & F.col("code4").isNotNull() & F.col("age").isNotNull())


def imputed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Level-4 cells with suppressed ('..') values filled by proportional fitting to published totals."""
    from cubeline.operators.estimates import impute_suppressed

    b = CubeBuild(spark, root)
    key = ["region_code", "year", "code4", "age"]
    hidden = F.coalesce(F.col("value_text") == "..", F.lit(False)).alias("_hidden")
    cells = _level4_cells(b.winners.withColumn("_hidden", hidden), F.col("value")).groupBy(*key).agg(
        F.coalesce(F.sum("value_num"), F.lit(0.0)).alias("known"), F.bool_or("_hidden").alias("suppressed"))
    history = _level4_cells(_history(b), F.col("value_num")).groupBy(*key, "priority").agg(
        F.sum("value_num").alias("value_num"), F.bool_and(F.col("value_num").isNotNull()).alias("numeric"))
    # both are read once for each kind of total
    cells, history = _stored(spark, "level4_cells", cells), _stored(spark, "level4_history", history)
    return impute_suppressed(cells, history)


def employment_series(spark: SparkSession, root: str) -> DataFrame:
    """One series per region and occupation across all releases, older ones rescaled where a newer one takes over."""
    from cubeline.operators.linked import linked_series

    key = ["region_code", "code4", "age", "year", "source_table", "priority"]
    figures = _level4_cells(_history(CubeBuild(spark, root)), F.col("value_num")).groupBy(*key).agg(F.sum("value_num").alias("published"))
    return linked_series(_stored(spark, "figures", figures))


def employment_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Employment of the year after the newest one, per region, code and age band, from a linear trend.

    Suppressed and unreadable figures are left out of the trend.
    """
    from cubeline.operators.estimates import forecast_next_year

    keys = ["region_code", "code4", "age"]
    cells = _level4_cells(CubeBuild(spark, root).winners, F.col("value"))
    series = cells.groupBy(*keys, "year").agg(F.when(F.bool_and(F.col("value_num").isNotNull()), F.sum("value_num")).alias("employment"))
    return forecast_next_year(series, keys)


def revision_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Revisions unusually large for their region, code and age band (robust z-score)."""
    from cubeline.operators.estimates import revision_outliers as outliers

    deltas = R.revision_deltas(_history(CubeBuild(spark, root))).withColumn("code_4", pad_code("code_4"))
    return outliers(_stored(spark, "revision_deltas", deltas))  # read for the medians, the spreads and the scores


# ---- regional and temporal views ---------------------------------------------------
def county_totals(spark: SparkSession, root: str) -> DataFrame:
    """Payload employment rolled up from regions to counties."""
    from cubeline.operators.regional import county_employment

    b = CubeBuild(spark, root)
    return county_employment(b.served, b.inputs.regions)


def year_on_year(spark: SparkSession, root: str) -> DataFrame:
    """Year-on-year change of every payload series."""
    from cubeline.operators.regional import yearly_change

    return yearly_change(CubeBuild(spark, root).served)
