"""Incremental merge and payload refresh end where a full rebuild ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cubeline.plans import jobs
from cubeline.plans.incremental import IncrementalConsolidation, IncrementalPayload
from cubeline.sources.region_store import RegionStore
from cubeline.schemas import CONSOLIDATED, CUBE_VARIABLES, LANDED_CELLS
from tests.helpers import normalise


def test_each_cutoff_equals_a_full_consolidation(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    inputs = jobs.CubeBuild(spark, root).inputs
    cutoffs = jobs.merge_cutoffs(spark, root)
    inc = IncrementalConsolidation(spark, scratch + "/merge")
    previous = None
    for cutoff in cutoffs[:2]:
        assert jobs.merge_until(inc, inputs, cutoff, previous)
        previous = cutoff
    # the state after the second cutoff equals consolidating only what was known then
    from cubeline.operators import consolidate as C
    from cubeline.sources import cells as S

    at = F.lit(cutoffs[1].isoformat()).cast("timestamp_ntz")
    landed = inputs.landed_cells.where(F.col("landed_at") <= at)
    releases = inputs.releases.where(F.col("published_at") <= at)
    responses = inputs.responses.where(F.col("requested_at") <= at)
    metadata = inputs.cube_variables.join(releases.select("source_table"), "source_table", "left_semi")
    rejected = S.reject_bad_sources(releases, responses, landed, metadata)
    expected = C.consolidate(
        S.cube_scan(landed), C.release_precedence(releases, rejected, S.excluded_age_codes(metadata)),
        S.member_labels(metadata),
    )
    got = inc.table()
    assert normalise(got.collect()) == normalise(expected.select(*got.columns).collect())


def test_rerunning_a_run_changes_nothing(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    inputs = jobs.CubeBuild(spark, root).inputs
    cutoff = jobs.merge_cutoffs(spark, root)[0]
    inc = IncrementalConsolidation(spark, scratch + "/merge")
    assert jobs.merge_until(inc, inputs, cutoff)
    before = normalise(inc.table().collect())
    again = IncrementalConsolidation(spark, scratch + "/merge")
    assert not jobs.merge_until(again, inputs, cutoff)
    assert normalise(again.table().collect()) == before


def test_merge_and_refresh_match_the_batch_build(spark, data_dir):
    root = str(data_dir / "sf0.001")
    merged = jobs.merged_releases(spark, root)
    full = jobs.consolidate_releases(spark, root).select(*merged.columns)
    assert normalise(merged.collect()) == normalise(full.collect())
    refreshed = jobs.refreshed_payload(spark, root)
    built = jobs.build_payload(spark, root).select(*refreshed.columns)
    assert normalise(refreshed.collect()) == normalise(built.collect())


def test_refresh_keeps_untouched_regions(spark, scratch):
    # made-up consolidated cells of two regions
    cells = RegionStore(spark, scratch + "/cells", CONSOLIDATED)
    rows = [("0001", "2511", "Analysts", "25-29", "2020", 5.0, "r1"),
            ("0002", "2511", "Analysts", "25-29", "2020", 7.0, "r1")]
    cells.commit("run-1", spark.createDataFrame(rows, CONSOLIDATED), ["0001", "0002"])
    labels = spark.createDataFrame([(4, "2511", "System analysts")], "level int, code string, label string")
    payload = IncrementalPayload(spark, scratch)
    assert payload.refresh("p1", cells, labels) == ["0001", "0002"]
    untouched = payload.store.latest().entries["0001"]
    changed = [("0002", "2511", "Analysts", "25-29", "2020", 9.0, "r2")]
    cells.commit("run-2", spark.createDataFrame(changed, CONSOLIDATED), ["0002"])
    assert payload.refresh("p2", cells, labels) == ["0002"]
    assert payload.store.latest().entries["0001"] == untouched
    got = {(r["region_code"], r["level"]): r["employment"] for r in payload.table().collect()}
    assert got[("0002", 4)] == 9.0 and got[("0001", 4)] == 5.0
    relabelled = spark.createDataFrame([(4, "2511", "Analysts (ICT)")], "level int, code string, label string")
    assert payload.refresh("p3", cells, relabelled) == ["0001", "0002"]


def test_a_release_rewrites_only_its_own_regions(spark, scratch):
    # made-up landings: r1 covers two regions, r2 revises one of them and is rejected later
    variables = [(r, *v) for r in ("r1", "r2") for v in (
        (0, "Yrke2012", "occupation", ["2511"], ["Analysts"]), (1, "A", "age", ["25-29"], ["25-29 years"]), (2, "T", "year", ["2020"], ["2020"]))]
    variables = spark.createDataFrame(variables, CUBE_VARIABLES)
    at = dt.datetime(2024, 1, 1)
    cells = {"r1": [(1, "0001", "5"), (2, "0002", "7")], "r2": [(3, "0002", "9")]}

    def run(number, names, new, status=200):
        landed = [(i, 0, r, region, ["2511", "25-29", "2020"], [value], at) for r in new for i, region, value in cells[r]]
        answers = [(i, r, status if r == "r2" else 200, None) for r in names for i, _, _ in cells[r]]
        assert inc.apply(
            f"run-{number}", spark.createDataFrame(landed, LANDED_CELLS),
            spark.createDataFrame([(r, int(r[1])) for r in names], "source_table string, priority bigint"),
            spark.createDataFrame(answers, "response_id bigint, source_table string, http_status int, error string"),
            variables.where(F.col("source_table").isin(names)))

    inc, payload = IncrementalConsolidation(spark, scratch), IncrementalPayload(spark, scratch)
    labels = spark.createDataFrame([(4, "2511", "System analysts")], "level int, code string, label string")
    figures = lambda: {r.region_code: r.value for r in inc.table().collect()}
    run(1, ["r1"], ["r1"])
    assert figures() == {"0001": 5.0, "0002": 7.0} and payload.refresh("p1", inc.cells, labels) == ["0001", "0002"]
    run(2, ["r1", "r2"], ["r2"])
    assert figures() == {"0001": 5.0, "0002": 9.0} and inc.cells.latest().meta["regions"] == ["0002"]
    run(3, ["r1", "r2"], [], status=500)
    assert figures() == {"0001": 5.0, "0002": 7.0} and inc.cells.latest().meta["regions"] == ["0002"]
    # written anew, but with the cells that the payload was built from
    assert payload.refresh("p2", inc.cells, labels) == []
