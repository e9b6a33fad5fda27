"""Source-format cases: landed cells, metadata, label sheets and stored payloads."""

from __future__ import annotations

import pytest

from cubeline.schemas import CUBE_VARIABLES, LANDED_CELLS, PAYLOAD, SHEET_CELLS
from cubeline.sources import cells as S
from cubeline.sources.payload_store import StoredPayloadError, materialize_payload, payload_scan, payload_sink
from cubeline.sources.sheets import LabelSheetError, build_level_labels, label_sheet_scan, unique_labels
from tests.helpers import normalise


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED_CELLS)


def test_cube_scan_flattens_and_counts_copies_once(spark):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    # made-up landed elements: a normal cell, a second value, an extra key part, a short key,
    # a null and an empty values list, and an exact repeat of the first element
    rows = [(1, 0, "rel", "0114", ["2511", "25-29", "2020"], ["110", "ignored"], t),
            (1, 1, "rel", "0114", ["2512", "25-29", "2020", "TOT"], None, t),
            (1, 2, "rel", "0114", ["2512", "2020"], [], t),
            (1, 0, "rel", "0114", ["2511", "25-29", "2020"], ["110", "ignored"], t)]
    got = {r["cell_pos"]: r for r in S.cube_scan(landed(spark, rows)).collect()}
    assert len(got) == 3
    assert (got[0]["code_4"], got[0]["value"], got[0]["n_values"], got[0]["extra_key_parts"]) == ("2511", "110", 2, 0)
    assert (got[1]["value"], got[1]["n_values"], got[1]["extra_key_parts"], got[1]["key_len"]) == (None, 0, 1, 4)
    assert (got[2]["age"], got[2]["year"], got[2]["key_len"]) == ("2020", None, 2)


def test_member_labels_pair_by_position(spark):
    # made-up metadata: texts shorter than codes and a repeated code
    cv = spark.createDataFrame(
        [("rel", 0, "Yrke2012", "Occupation group", ["2511", "2512", "2511", "9999"], ["Analysts", "Devs", "Analysts 2"]),
         ("rel", 1, "A", "age", ["25-29", "65-69"], ["25-29 years", "65-69 years"]),
         ("rel", 2, "T", "year", ["2020"], ["2020"])], CUBE_VARIABLES)
    got = {r["code"]: r["text"] for r in S.member_labels(cv).collect()}
    assert got == {"2511": "Analysts 2", "2512": "Devs"}
    excluded = [(r["source_table"], r["age"]) for r in S.excluded_age_codes(cv).collect()]
    assert excluded == [("rel", "65-69")]
    dims = {r["term"]: r["var_pos"] for r in S.resolve_dimensions(cv).collect()}
    assert dims == {"occupation": 0, "age": 1, "year": 2}


def test_bad_release_is_rejected_whole(spark):
    import datetime as dt

    t = dt.datetime(2020, 1, 1)
    cv_rows = []
    for rel in ("good", "bad"):
        cv_rows += [(rel, 0, "Yrke2012", "occupation", ["2511"], ["A"]), (rel, 1, "A", "age", ["25-29"], ["25-29 years"]),
                    (rel, 2, "T", "year", ["2020"], ["2020"])]
    cv = spark.createDataFrame(cv_rows, CUBE_VARIABLES)
    cells = landed(spark, [(1, 0, "good", "R", ["2511", "25-29", "2020"], ["1"], t),
                           (2, 0, "bad", "R", ["2511", "2020"], ["1"], t)])
    releases = spark.createDataFrame([("good", 1), ("bad", 2)], "source_table string, priority bigint")
    responses = spark.createDataFrame([(1, "good", 200, None), (2, "bad", 200, None), (3, "gone", 500, None)],
                                      "response_id bigint, source_table string, http_status int, error string")
    got = {r["source_table"]: r["reasons"] for r in S.reject_bad_sources(releases, responses, cells, cv).collect()}
    assert got == {"bad": ["short_key"], "gone": ["failed_request", "missing_dimension", "no_cells",
                                                  "no_occupation_variable", "not_in_catalogue"]}


def sheet(spark, header_code=" SSYK 2012 code "):
    # made-up 3-digit sheet: titles, header, a padded code, a footnote and a blank name
    cells = [("3-digit", 0, 0, "title"), ("3-digit", 3, 0, header_code), ("3-digit", 3, 1, "Name"),
             ("3-digit", 3, 2, "Name (short)"), ("3-digit", 4, 0, "11"), ("3-digit", 4, 1, " Officers "),
             ("3-digit", 4, 2, "x"), ("3-digit", 5, 1, "footnote"), ("3-digit", 6, 0, "251"), ("3-digit", 6, 1, "ICT"),
             ("3-digit", 7, 0, "252"), ("3-digit", 7, 1, " \t")]
    for level in (1, 2, 4):
        cells += [(f"{level}-digit", 3, 0, "SSYK"), (f"{level}-digit", 3, 1, "Name")]
    return spark.createDataFrame(cells, SHEET_CELLS)


def test_label_sheet(spark):
    got = sorted((r["level"], r["code"], r["label"]) for r in build_level_labels(sheet(spark)).collect())
    assert got == [(3, "011", "Officers"), (3, "251", "ICT")]
    with pytest.raises(LabelSheetError):
        label_sheet_scan(sheet(spark, header_code="code"))


def test_repeated_label_fails_even_when_only_counted(spark):
    labels = spark.createDataFrame([(3, "011", "a"), (3, "011", "b")], "level int, code string, label string")
    with pytest.raises(Exception, match="repeated label"):
        unique_labels(labels).count()


def test_payload_round_trip_keeps_text(spark, scratch):
    # made-up payload rows with leading zeros, empty, 'NA' and null labels, commas, quotes and line breaks
    rows = [("0114", "ssyk2012", 2, "01", "", 2020, 1, "25-29", 1.5, 2.0),
            ("0114", "ssyk2012", 4, "0110", "NA", 2020, 1, " 25-29", 0.1, 0.30000000000000004),
            ("0114", "ssyk2012", 3, "011", None, None, None, "", None, 3.0),
            ("0114", "ssyk2012", 3, "012", "\\N", 2020, 1, "\\\\N", 1.0, 1.0),
            ("0114", "ssyk2012", 3, "251", 'a,b "q"\nnext', 2021, 2, "\t", 3.0, 3.0)]
    df = spark.createDataFrame(rows, PAYLOAD)
    folder = payload_sink(df, scratch + "/csv")
    assert normalise(payload_scan(spark, folder).collect()) == normalise(df.collect())


def test_payload_scan_rejects_incomplete_or_foreign_folders(spark, scratch):
    with pytest.raises(StoredPayloadError):
        payload_scan(spark, scratch)
    spark.createDataFrame([("x", "y")], "a string, b string").write.option("header", True).csv(scratch + "/other")
    with pytest.raises(StoredPayloadError):
        payload_scan(spark, scratch + "/other")


def test_materialize_reuses_a_complete_copy(spark, scratch):
    rows = [("0114", "ssyk2012", 2, "01", "NA", 2020, 1, "25-29", 1.0, 1.0)]
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame(rows, PAYLOAD)

    first = materialize_payload(spark, scratch, build, "v1")
    second = materialize_payload(spark, scratch, build, "v1")
    assert len(calls) == 1
    assert normalise(first.collect()) == normalise(second.collect()) == normalise(rows)
    materialize_payload(spark, scratch, build, "v2")
    assert len(calls) == 2


def test_response_documents_read_as_landed_cells(spark, scratch):
    import os

    from cubeline.sources.responses import read_cube_responses

    # made-up response documents: one good page, one page that is not JSON
    good = os.path.join(scratch, "docs", "rel", "0114")
    bad = os.path.join(scratch, "docs", "broken", "0114")
    os.makedirs(good)
    os.makedirs(bad)
    with open(os.path.join(good, "page1.json"), "w") as f:
        f.write('{"data": [{"key": ["2511", "25-29", "2020"], "values": ["110", "ignored"]},\n'
                '          {"key": ["2512", "25-29", "2020", "ignored"]}]}')
    with open(os.path.join(bad, "page1.json"), "w") as f:
        f.write('{"data": [{"key": ["2511", "25-29"')
    cells, responses = read_cube_responses(spark, os.path.join(scratch, "docs"))
    flat = {r["cell_pos"]: r for r in S.cube_scan(cells).collect()}
    assert sorted(flat) == [0, 1] and {r["source_table"] for r in flat.values()} == {"rel"}
    assert (flat[0]["code_4"], flat[0]["value"]) == ("2511", "110") and flat[1]["value"] is None
    errors = {r["source_table"]: r["error"] for r in responses.collect()}
    assert errors["rel"] is None and errors["broken"] is not None
