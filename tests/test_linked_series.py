import random
from collections import defaultdict

import pytest

from cubeline.operators import linked
from cubeline.plans import jobs

SCHEMA = "region_code string, code4 string, age string, year int, source_table string, priority long, published double"


def _expected(rows):
    releases, want = defaultdict(lambda: defaultdict(dict)), {}
    for region, code, age, year, source, priority, figure in rows:
        releases[region, code][priority, source][age, year] = figure
    for series, by_release in releases.items():
        sofar = {}
        for (_, source), cells in sorted(by_release.items(), reverse=True):
            both = [c for c, x in cells.items() if x is not None and sofar.get(c, (None,))[0] is not None]
            ours, theirs = sum(sofar[c][0] for c in both), sum(cells[c] for c in both)
            factor = ours / theirs if both and ours > 0 and theirs > 0 else 1.0
            for cell, figure in cells.items():
                if cell not in sofar:
                    sofar[cell] = (None if figure is None else figure * factor, source, figure, factor)
        want |= {(*series, *cell): x for cell, x in sofar.items()}
    return want


def _made_up_releases():
    rng = random.Random(4)
    rows = []
    for region in ("01", "02", None):
        for code in ("1111", "2222", "3333"):
            for priority in rng.sample(range(1, 9), 5):
                for year in range(2010 + priority, 2013 + priority):
                    rows += [(region, code, age, year, f"r{priority}", priority, rng.choice([None, 0.0, -3.0, *[float(rng.randint(1, 90))] * 6]))
                             for age in ("16-24", "25-29") if rng.random() < 0.9]
    return rows


def _found(rows):
    return {(r.region_code, r.code4, r.age, r.year): (r.employment, r.source_table, r.published, r.factor) for r in rows}


@pytest.mark.parametrize("task_rows", [200_000, 20])
def test_series_against_a_plain_fold(spark, monkeypatch, task_rows):
    monkeypatch.setattr(linked, "TASK_ROWS", task_rows)
    rows = _made_up_releases()
    got, want = _found(linked.linked_series(spark.createDataFrame(rows, SCHEMA)).collect()), _expected(rows)
    assert got.keys() == want.keys()
    for cell, (employment, source, published, factor) in want.items():
        assert got[cell][1:3] == (source, published) and got[cell][3] == pytest.approx(factor)
        assert got[cell][0] == (None if employment is None else pytest.approx(employment))
    assert linked.linked_series(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scale_of_the_oldest_release_does_not_matter(spark):
    rows = [("01", "1111", "16-24", y, s, p, v) for s, p, years, v in (("new", 2, (2012, 2013), 50.0), ("old", 1, (2010, 2011, 2012), 40.0)) for y in years]
    double = [(*r[:-1], r[-1] * 2) if r[4] == "old" else r for r in rows]
    one, two = (_found(linked.linked_series(spark.createDataFrame(x, SCHEMA)).collect()) for x in (rows, double))
    assert {k: v[0] for k, v in one.items()} == {k: v[0] for k, v in two.items()} == {("01", "1111", "16-24", y): 50.0 for y in range(2010, 2014)}


def test_job_covers_every_consolidated_cell(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    series = jobs.employment_series(spark, folder)
    key = ["region_code", "code4", "age", "year"]
    cells = jobs._level4_cells(jobs.cells_with_stated_codes(spark, folder), jobs.parse_measure("value")).select(key).distinct()
    assert series.count() == series.select(key).distinct().count() == cells.join(series, key, "left_semi").count() == cells.count()
