"""Long employment series across releases, without jumps where one release takes over from another."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["region_code", "code4"]
TASK_ROWS = 200_000

_LINKED = "region_code string, code4 string, age string, year int, source_table string, published double, factor double, employment double"


def link_releases(series: np.ndarray, cell: np.ndarray, turn: np.ndarray, published: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows end up in their series, and the factor of each row's release there.

    Rows are cells of many series at once: ``cell`` numbers the place (series, age and year), and ``turn``
    counts a series' releases from the newest, 0. All series take in their next release together. NaN is no number.
    """
    held, value = np.zeros(cell.max(initial=-1) + 1, bool), np.full(cell.max(initial=-1) + 1, np.nan)
    kept, factors = np.zeros(len(cell), bool), np.ones(len(cell))
    by_turn = np.argsort(turn, kind="stable")
    for rows in np.split(by_turn, np.flatnonzero(np.diff(turn[by_turn])) + 1):
        both = rows[~np.isnan(value[cell[rows]]) & ~np.isnan(published[rows])]
        some = series[rows]
        sofar, own = (np.bincount(series[both], weights=x[both], minlength=some.max(initial=-1) + 1) for x in (value[cell], published))
        usable = (sofar > 0) & (own > 0)
        factor = np.where(usable, sofar / np.where(usable, own, 1), 1.0)[some]
        factors[rows] = factor
        new = ~held[cell[rows]]
        kept[rows] = new
        held[cell[rows[new]]] = True
        value[cell[rows[new]]] = published[rows[new]] * factor[new]
    return kept, factors


def _numbered(table: pa.Table, columns: list[str]) -> np.ndarray:
    """The same number for rows that are equal in all columns."""
    number = np.zeros(len(table), np.int64)
    for name in columns:
        codes = table[name].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        number = np.unique(number * (codes.max(initial=0) + 1) + codes, return_inverse=True)[1]
    return number


def _link(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    series, priority = _numbered(table, SERIES), table["priority"].to_numpy()
    order = np.lexsort((-priority, series))
    new_series = np.diff(series[order], prepend=-1) != 0
    step = np.cumsum(new_series | (np.diff(priority[order], prepend=0) != 0))
    turn = np.empty(len(order), np.int64)
    turn[order] = step - np.repeat(step[new_series], np.diff(np.append(np.flatnonzero(new_series), len(order))))
    published = table["published"].to_numpy(zero_copy_only=False)
    kept, factor = link_releases(series, _numbered(table, [*SERIES, "age", "year"]), turn, published)
    rows = table.filter(pa.array(kept))
    employment = pa.array(published[kept] * factor[kept], from_pandas=True)
    return rows.select([*SERIES, "age", "year", "source_table", "published"]).append_column("factor", pa.array(factor[kept])).append_column(
        "employment", employment)


def linked_series(figures: DataFrame) -> DataFrame:
    """One series per region and occupation, joined from the figures of all releases.

    ``figures`` holds region_code, code4, age, year, source_table, priority and published, one row per
    release and cell. The newest release stands as it is. Every older one fills in the ages and years still
    missing, scaled so that it agrees with the series so far on the sum of the cells that both have;
    where they share none, or a sum isn't positive, it is taken unscaled.
    """
    tasks = max(1, figures.count() // TASK_ROWS)
    dealt = figures.withColumn("_task", F.pmod(F.xxhash64(*SERIES), F.lit(tasks)))
    return dealt.groupBy("_task").applyInArrow(_link, _LINKED)
