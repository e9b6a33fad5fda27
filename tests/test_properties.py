"""Laws of the cube on the given tables, plan shapes, and results that do not depend on partitioning."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cubeline.functions.scalars import NUMBER_PATTERN
from cubeline.operators import reports as R
from cubeline.plans.build import CubeBuild
from tests.helpers import normalise


def test_levels_agree_and_children_add_up(spark, data_dir):
    b = CubeBuild(spark, str(data_dir / "sf0.001"))
    payload = b.payload
    assert R.level_sum_check(payload).where("NOT consistent").count() == 0
    assert R.child_count_check(payload).where("NOT consistent").count() == 0
    # before relabelling: two source labels of one code may share an English label afterwards
    totals = b.unlabelled_payload().groupBy("region_code", "level", "code", "label", "year").agg(
        {"employment": "sum", "employment_total": "max"}).collect()
    assert all(abs(r["sum(employment)"] - r["max(employment_total)"]) < 1e-6 for r in totals)


def test_payload_does_not_depend_on_partitioning(spark, data_dir):
    root = str(data_dir / "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalise(CubeBuild(spark, root).payload_plan().collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_precedence_is_limited_before_the_shuffle(spark, data_dir):
    b = CubeBuild(spark, str(data_dir / "sf0.001"))
    text = _plan(b.winners_plan())
    assert "WindowGroupLimit" in text and "Partial" in text


def test_slice_prunes_payload_levels(spark, data_dir):
    b = CubeBuild(spark, str(data_dir / "sf0.001"))
    level_three = b.payload.where("level = 3")
    assert "PartitionFilters: [isnotnull(level" in _plan(level_three) or "level#" in _plan(level_three)
    text = level_three._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in text and "= 3" in text


# Python's float() accepts more than a plain decimal; restrict it to the same grammar.
_PLAIN = re.compile(NUMBER_PATTERN)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.from_regex(r"[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
                          st.text(alphabet="0123456789.,eE+-dnaNifx ", max_size=8)), min_size=1, max_size=20))
def test_parse_measure_matches_a_plain_python_reading(spark, texts):
    from cubeline.functions.scalars import WHITESPACE, parse_measure

    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_measure("x")).collect()]
    expected = []
    for t in texts:
        s = t.strip(WHITESPACE)
        expected.append(float(s) if _PLAIN.match(s) else None)
    assert got == expected


_CELL = st.tuples(
    st.sampled_from(["R1", "R2"]),
    st.sampled_from(["110", "0110", " 110", None]),
    st.sampled_from(["25-29", "65-69", None]),
    st.sampled_from(["2020", "2020.0", None]),
    st.integers(1, 3),
    st.integers(1, 4),
    st.sampled_from(["1", "..", None]),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(_CELL, min_size=1, max_size=30), st.randoms(use_true_random=False))
def test_precedence_matches_brute_force_in_any_order(spark, cells, rnd):
    from cubeline.operators.consolidate import latest_source_wins

    rows = [(region, code, age, year, f"rel{prio}", prio, resp, pos, value)
            for pos, (region, code, age, year, prio, resp, value) in enumerate(cells)]
    rows += rows[: len(rows) // 3]  # repeated deliveries of some elements
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "region_code string, code_4 string, age string, year string, source_table string, "
                                     "priority bigint, response_id bigint, cell_pos int, value string")
    got = [((r["region_code"], r["code_4"], r["age"], r["year"]), r["cell_pos"], r["value"])
           for r in latest_source_wins(df).collect()]
    best = {}
    for region, code, age, year, _src, prio, resp, pos, value in rows:
        key = (region, code, age, year)
        if key not in best or (prio, resp, pos) > best[key][0]:
            best[key] = ((prio, resp, pos), pos, value)
    expected = [(k, v[1], v[2]) for k, v in best.items()]
    assert sorted(got, key=str) == sorted(expected, key=str)
