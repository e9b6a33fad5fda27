"""Spark-native build of an employment statistics cube.

Landed API responses from overlapping statistical releases are merged by
precedence, cleaned, rolled up a four-level prefix-coded occupation hierarchy
with all-age totals and child counts, labelled from a label workbook, stored
as a versioned table and sliced into time series for dashboard selections.

Every step is a ``DataFrame -> DataFrame`` function built on Spark's own
functions; composite jobs live in :mod:`cubeline.plans`.
"""

from cubeline.config import CubeConfig, DEFAULT_CONFIG

__all__ = ["CubeConfig", "DEFAULT_CONFIG"]
