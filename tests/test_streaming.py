"""Streaming jobs over small made-up arrivals, restarted between arrivals."""

from __future__ import annotations

import datetime as dt

from cubeline.schemas import CUBE_VARIABLES, LANDED_CELLS
from cubeline.streaming.consolidate import run_consolidation

T0 = dt.datetime(2020, 1, 1)


def _metadata(spark, releases):
    rows = []
    for rel in releases:
        rows += [(rel, 0, "Yrke2012", "occupation", ["2511", "2512"], ["Analysts", "Developers"]),
                 (rel, 1, "A", "age", ["25-29", "65-69"], ["25-29 years", "65-69 years"]),
                 (rel, 2, "T", "year", ["2020"], ["2020"])]
    return spark.createDataFrame(rows, CUBE_VARIABLES)


def _arrive(spark, rows, folder):
    spark.createDataFrame(rows, LANDED_CELLS).coalesce(1).write.parquet(folder)


def test_late_bad_cell_withdraws_its_release(spark, scratch):
    # made-up releases: 'new' outranks 'old'; a malformed cell of 'new' arrives last
    releases = spark.createDataFrame([("old", 1, T0), ("new", 2, T0)], "source_table string, priority bigint, published_at timestamp_ntz")
    responses = spark.createDataFrame([(1, "old", "R", 1, T0, 200, None), (2, "new", "R", 1, T0, 200, None)],
                                      "response_id bigint, source_table string, region_code string, page int, "
                                      "requested_at timestamp_ntz, http_status int, error string")
    cv = _metadata(spark, ["old", "new"])
    src = scratch + "/arrivals"
    store, ck = scratch + "/store", scratch + "/checkpoint"
    _arrive(spark, [(1, 0, "old", "R", ["2511", "25-29", "2020"], ["10"], T0),
                    (2, 0, "new", "R", ["2511", "25-29", "2020"], ["12"], T0)], src + "/a0")
    inc = run_consolidation(spark, src + "/*", releases, responses, cv, store, ck)
    assert [(r["source_table"], r["value"]) for r in inc.table().collect()] == [("new", 12.0)]
    _arrive(spark, [(2, 1, "new", "R", ["2512", "2020"], ["1"], T0),
                    (2, 0, "new", "R", ["2511", "25-29", "2020"], ["12"], T0)], src + "/a1")
    inc = run_consolidation(spark, src + "/*", releases, responses, cv, store, ck)
    got = [(r["source_table"], r["code_4"], r["occupation"], r["value"]) for r in inc.table().collect()]
    assert got == [("old", "2511", "Analysts", 10.0)]


def test_new_checkpoint_adds_to_an_old_store(spark, scratch):
    # made-up cells of one release, each sent through a checkpoint of its own
    releases = spark.createDataFrame([("rel", 1, T0)], "source_table string, priority bigint, published_at timestamp_ntz")
    responses = spark.createDataFrame([(1, "rel", "R", 1, T0, 200, None)],
                                      "response_id bigint, source_table string, region_code string, page int, "
                                      "requested_at timestamp_ntz, http_status int, error string")
    for k, code in enumerate(["2511", "2512"]):
        _arrive(spark, [(1, k, "rel", "R", [code, "25-29", "2020"], ["10"], T0)], f"{scratch}/arrivals{k}/a")
        inc = run_consolidation(spark, f"{scratch}/arrivals{k}/*", releases, responses, _metadata(spark, ["rel"]),
                                scratch + "/store", f"{scratch}/checkpoint{k}")
    assert sorted(r["code_4"] for r in inc.table().collect()) == ["2511", "2512"]


def test_waiting_small_files_are_merged_in_one_run(spark, scratch):
    # made-up cells of one release in three files
    releases = spark.createDataFrame([("rel", 1, T0)], "source_table string, priority bigint, published_at timestamp_ntz")
    responses = spark.createDataFrame([(1, "rel", "R", 1, T0, 200, None)],
                                      "response_id bigint, source_table string, region_code string, page int, "
                                      "requested_at timestamp_ntz, http_status int, error string")
    for k, code in enumerate(["2511", "2512", "2513"]):
        _arrive(spark, [(1, k, "rel", "R", [code, "25-29", "2020"], ["10"], T0)], f"{scratch}/arrivals/a{k}")
    inc = run_consolidation(spark, scratch + "/arrivals/*", releases, responses, _metadata(spark, ["rel"]), scratch + "/store", scratch + "/checkpoint")
    assert len(inc.cells.commits()) == 1
    assert sorted(r["code_4"] for r in inc.table().collect()) == ["2511", "2512", "2513"]
