"""The worked example: eleven made-up cells from two releases to nineteen payload rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cubeline.operators import consolidate as C
from cubeline.operators import hierarchy as H
from cubeline.operators.labels import apply_labels
from tests.helpers import normalise

# made-up cells: (cell_pos, release, code, occupation, age, year, value)
CELLS = [
    (1, "old", "2511", "Analysts", "25-29", "2020", "100"),
    (2, "new", "2511", "Analysts", "25-29", "2020", "110"),
    (3, "old", "2511", "Analysts", "30-34", "2020", "40"),
    (4, "old", "2512", " Developers ", "25-29", "2020", "70"),
    (5, "new", "2512", " Developers ", "25-29", "2020", ".."),
    (6, "new", "2521", "Admins", "25-29", "2020", "5"),
    (7, "new", "110", "Officers", "25-29", "2020", "7"),
    (8, "new", "0002", "Unknown", "25-29", "2020", "999"),
    (9, "new", "2511", "Analysts", "25-29", "n/a", "1"),
    (10, "new", "2511", "Analysts", "25-29", "2021", "120"),
    (11, "new", "2511", "Analysts", "65-69", "2020", "9"),
]
PRIORITY = {"old": 0, "new": 1}
LABELS = [(1, "2", "Professionals"), (3, "251", "ICT"), (3, "252", "ICT"), (4, "2511", "System analysts")]
EXPECTED = [
    (1, "0", "0", 2020, 1, "25-29", 7, 7), (1, "2", "Professionals", 2020, 1, "25-29", 115, 155),
    (1, "2", "Professionals", 2020, 1, "30-34", 40, 155), (1, "2", "Professionals", 2021, 1, "25-29", 120, 120),
    (2, "01", "01", 2020, 1, "25-29", 7, 7), (2, "25", "25", 2020, 2, "25-29", 115, 155),
    (2, "25", "25", 2020, 2, "30-34", 40, 155), (2, "25", "25", 2021, 1, "25-29", 120, 120),
    (3, "011", "011", 2020, 1, "25-29", 7, 7), (3, "251", "ICT", 2020, 2, "25-29", 110, 150),
    (3, "251", "ICT", 2020, 2, "30-34", 40, 150), (3, "251", "ICT", 2021, 1, "25-29", 120, 120),
    (3, "252", "ICT", 2020, 1, "25-29", 5, 5), (4, "0110", "Officers", 2020, 1, "25-29", 7, 7),
    (4, "2511", "System analysts", 2020, 1, "25-29", 110, 150), (4, "2511", "System analysts", 2020, 1, "30-34", 40, 150),
    (4, "2511", "System analysts", 2021, 1, "25-29", 120, 120), (4, "2512", "Developers", 2020, 1, "25-29", 0, 0),
    (4, "2521", "Admins", 2020, 1, "25-29", 5, 5),
]


def golden_payload(spark):
    rows = [("R", pos, pos, src, PRIORITY[src], code, occ, age, year, value)
            for pos, src, code, occ, age, year, value in CELLS]
    cells = spark.createDataFrame(
        rows, "region_code string, response_id bigint, cell_pos int, source_table string, priority bigint, "
              "code_4 string, occupation string, age string, year string, value string")
    excluded = spark.createDataFrame([("old", "65-69"), ("new", "65-69")], "source_table string, age string")
    winners = C.exclude_codes(C.latest_source_wins(C.exclude_members(cells, excluded)))
    consolidated = winners.withColumn("value", F.col("value").try_cast("double"))
    facts = H.prepare_facts(consolidated)
    labels = spark.createDataFrame(LABELS, "level int, code string, label string")
    return apply_labels(H.unlabelled_payload(facts), labels)


def test_golden_payload(spark):
    payload = golden_payload(spark)
    got = payload.select("level", "code", "label", "year", "n_children", "age", "employment", "employment_total")
    assert normalise(got.collect()) == normalise([tuple(float(x) if i >= 6 else x for i, x in enumerate(r))
                                                  for r in EXPECTED])
    assert {r["taxonomy"] for r in payload.collect()} == {"ssyk2012"}


def test_laws_hold_on_golden_payload(spark):
    payload = golden_payload(spark)
    sums = {}
    for r in payload.collect():
        sums.setdefault((r["year"], r["level"]), 0.0)
        sums[(r["year"], r["level"])] += r["employment"]
    for year in (2020, 2021):
        assert len({sums[(year, lv)] for lv in (1, 2, 3, 4)}) == 1
    twice = apply_labels(payload, payload.sparkSession.createDataFrame(LABELS, "level int, code string, label string"))
    assert normalise(twice.collect()) == normalise(payload.collect())
