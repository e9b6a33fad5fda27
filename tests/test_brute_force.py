"""Queries without reference SQL, checked against brute-force computations on the given tables."""

from __future__ import annotations

import numpy as np

from cubeline.plans import jobs


def _sort_key(r):
    return (r["region_code"], r["level"], r["code"], r["year"], r["age"])


def test_positions_follow_the_payload_order(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = jobs.sorted_payload(spark, root).collect()
    positions = sorted(r["position"] for r in rows)
    assert positions == list(range(1, len(rows) + 1))
    by_position = [_sort_key(r) for r in sorted(rows, key=lambda r: r["position"])]
    assert by_position == sorted(by_position)
    head = jobs.payload_preview(spark, root).collect()
    assert [r["position"] for r in head] == [1, 2, 3, 4, 5]
    assert [_sort_key(r) for r in sorted(head, key=lambda r: r["position"])] == by_position[:5]


def test_approximate_counts_are_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    cells = jobs.scan_cells(spark, root).collect()
    exact = {}
    for r in cells:
        exact.setdefault(r["source_table"], set()).add((r["region_code"], r["code_4"], r["age"], r["year"]))
    for r in jobs.approx_keys(spark, root).collect():
        assert abs(r["approx_keys"] - len(exact[r["source_table"]])) <= 0.05 * len(exact[r["source_table"]])
    facts = jobs.facts(spark, root).collect()
    codes = {}
    for r in facts:
        codes.setdefault((r["region_code"], r["year"]), set()).add(r["code4"])
    for r in jobs.approx_codes(spark, root).collect():
        n = len(codes[(r["region_code"], r["year"])])
        assert abs(r["approx_codes"] - n) <= 0.05 * n


def test_forecast_on_the_tables_matches_numpy(spark, data_dir):
    root = str(data_dir / "sf0.001")
    series = {}
    hidden = set()
    for r in jobs.consolidate_releases(spark, root).collect():
        year, code = (r["year"] or "").strip(), (r["code_4"] or "").rjust(4, "0")
        if r["code_4"] is None or r["age"] is None or not year.removesuffix(".0").isdigit():
            continue
        key = (r["region_code"], code, r["age"].strip())
        year = int(year.removesuffix(".0"))
        if r["value"] is None:
            hidden.add((key, year))
        series.setdefault(key, {}).setdefault(year, 0.0)
        series[key][year] += r["value"] or 0.0
    series = {k: {y: v for y, v in p.items() if (k, y) not in hidden} for k, p in series.items()}
    series = {k: p for k, p in series.items() if p}
    target = max(max(p) for p in series.values()) + 1
    checked = 0
    for r in jobs.employment_forecast(spark, root).collect():
        points = series[(r["region_code"], r["code4"], r["age"])]
        if len(points) >= 2:
            slope, start = np.polyfit(np.array(list(points)) - target, list(points.values()), 1)
            expected = max(start, 0.0)
        else:
            expected = max(points.values())
        assert r["year"] == target and abs(r["forecast"] - expected) <= 1e-6 * max(1.0, abs(expected))
        checked += 1
    assert checked == len(series)

