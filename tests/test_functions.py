"""Scalar functions and small operators on made-up edge cases."""

from __future__ import annotations

import pytest

from cubeline.functions import clean_text, display_label, pad_code, parse_measure, parse_year, strip_text
from cubeline.operators import hierarchy as H
from cubeline.sources.sheets import unique_labels


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_parse_measure(spark):
    values = ["1234", "12.5", "1.2e+02", ".5", "-3", "1e3", None, "", "..", "NaN", "inf", "1,234", "12d", " 7 "]
    got = [r[0] for r in one_column(spark, values).select(parse_measure("x")).collect()]
    assert got == [1234.0, 12.5, 120.0, 0.5, -3.0, 1000.0, None, None, None, None, None, None, None, 7.0]


def test_parse_year(spark):
    got = [r[0] for r in one_column(spark, ["2019", "2019.0", "2019.5", "..", "", None, "99999999999"]).select(
        parse_year("x")).collect()]
    assert got == [2019, 2019, None, None, None, None, None]


def test_plain_years_need_no_pattern_match(spark):
    assert "rlike" not in str(parse_year("x")).lower().split("then")[0]
    got = [r[0] for r in one_column(spark, ["+2019", "02019", " 2019\u00a0", "2e3", "-5", "2019\x00"]).select(parse_year("x")).collect()]
    assert got == [2019, 2019, 2019, 2000, -5, None]


def test_pad_code(spark):
    got = [r[0] for r in one_column(spark, ["110", "0110", "12345", " 110", "2", "", None]).select(
        pad_code("x", 4), pad_code(pad_code("x", 4), 4)).collect()]
    assert got == ["0110", "0110", "12345", " 110", "0002", "0000", None]


def test_clean_text(spark):
    values = [" Developers ", "\tAdmins ", "a  b", None, " x　"]
    rows = one_column(spark, values).select(clean_text("x"), strip_text("x"), clean_text(clean_text("x"))).collect()
    assert [r[0] for r in rows] == ["Developers", "Admins", "a  b", "", "x"]
    assert [r[1] for r in rows] == ["Developers", "Admins", "a  b", None, "x"]
    assert [r[0] for r in rows] == [r[2] for r in rows]


def test_display_label(spark):
    df = spark.createDataFrame([("011", "Officers"), ("2", "")], "code string, label string")
    assert [r[0] for r in df.select(display_label("code", "label")).collect()] == ["011 - Officers", "2 - "]


def test_filter_years_null_semantics(spark):
    df = spark.createDataFrame([(2019,), (2020,), (None,)], "year int")
    assert df.transform(lambda d: H.filter_years(d, None, None)).count() == 3
    assert sorted(r[0] for r in H.filter_years(df, 2020, None).collect()) == [2020]
    assert sorted(r[0] for r in H.filter_years(df, None, 2019).collect()) == [2019]


def test_repeated_label_fails_instead_of_multiplying(spark):
    labels = spark.createDataFrame([(3, "251", "ICT"), (3, "251", "Other")], "level int, code string, label string")
    with pytest.raises(Exception, match="repeated label"):
        unique_labels(labels).collect()


def test_child_counts_count_distinct_children(spark):
    paths = spark.createDataFrame(
        [("R", 2020, "2511", "251", "25", "2"), ("R", 2020, "2512", "251", "25", "2"), ("R", 2020, "2521", "252", "25", "2"),
         ("R", 2021, "2511", "251", "25", "2")],
        "region_code string, year int, code4 string, code3 string, code2 string, code1 string")
    got = {(r["level"], r["year"], r["code"]): r["n_children"] for r in H.child_counts(paths).collect()}
    assert got[(1, 2020, "2")] == 1 and got[(2, 2020, "25")] == 2 and got[(3, 2020, "251")] == 2
    assert got[(3, 2021, "251")] == 1 and got[(4, 2020, "2511")] == 1
