"""Every query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from cubeline.operators.hierarchy import NoCellsError
from cubeline.plans import jobs
from cubeline.plans import reference_sql as Q
from tests.helpers import assert_same, duck

CASES = [
    (jobs.scan_cells, Q.CUBE_SCAN),
    (jobs.dimensions, Q.RESOLVE_DIMENSIONS),
    (jobs.occupation_members, Q.MEMBER_LABELS),
    (jobs.rejected_releases, Q.REJECTED_RELEASES),
    (jobs.cells_with_member_label, Q.CELLS_WITH_MEMBER_LABEL),
    (jobs.cells_with_priority, Q.CELLS_WITH_PRIORITY),
    (jobs.accepted_cells, Q.ACCEPTED_CELLS),
    (jobs.cells_without_excluded_ages, Q.CELLS_WITHOUT_EXCLUDED_AGES),
    (jobs.latest_cells, Q.LATEST_CELLS),
    (jobs.cells_with_stated_codes, Q.STATED_CELLS),
    (jobs.consolidate_releases, Q.CONSOLIDATED_CELLS),
    (jobs.measures, Q.MEASURES),
    (jobs.years, Q.YEARS),
    (jobs.padded_codes, Q.PADDED_CODES),
    (jobs.cleaned_texts, Q.CLEANED_TEXTS),
    (jobs.valid_keys, Q.VALID_KEYS),
    (jobs.facts, Q.FACTS),
    (jobs.facts_in_years, Q.FACTS_2014_2023),
    (jobs.code_paths, Q.CODE_PATHS),
    (jobs.children, Q.CHILD_COUNTS),
    (jobs.rollup, Q.ROLLUP_BY_AGE),
    (jobs.totals, Q.ROLLUP_TOTALS),
    (jobs.rollup_with_totals, Q.ROLLUP_WITH_TOTALS),
    (jobs.rollup_with_children, Q.ROLLUP_WITH_CHILDREN),
    (jobs.unlabelled_payload, Q.UNLABELLED_PAYLOAD),
    (jobs.stacked_levels, Q.UNLABELLED_PAYLOAD),
    (jobs.sheet_rows, Q.SHEET_ROWS),
    (jobs.clean_sheet_rows, Q.CLEAN_SHEET_ROWS),
    (jobs.labelled_sheet_rows, Q.LABELLED_SHEET_ROWS),
    (jobs.level_labels, Q.LEVEL_LABELS),
    (jobs.relabelled_payload, Q.PAYLOAD),
    (jobs.build_payload, Q.PAYLOAD),
    (jobs.stored_csv_payload, Q.PAYLOAD),
    (jobs.materialized_payload, Q.PAYLOAD),
    (jobs.selection_slices, Q.SELECTION_SLICES),
    (jobs.choices, Q.CHOICES),
    (jobs.displays, Q.DISPLAYS),
    (jobs.pruned_selections, Q.PRUNED_SELECTIONS),
    (jobs.points, Q.POINTS),
    (jobs.series, Q.SERIES),
    (jobs.slots, Q.SLOTS),
    (jobs.panels, Q.PANELS),
    (jobs.answer_selections, Q.ANSWERED_SELECTIONS),
    (jobs.landing_quality, Q.LANDING_QUALITY),
    (jobs.duplicate_cells, Q.DUPLICATE_CELLS),
    (jobs.revisions, Q.REVISIONS),
    (jobs.revision_changes, Q.REVISION_CHANGES),
    (jobs.coverage, Q.COVERAGE),
    (jobs.labels_coverage, Q.LABELS_COVERAGE),
    (jobs.level_sums, Q.LEVEL_SUMS),
    (jobs.child_sums, Q.CHILD_SUMS),
    (jobs.late_landings, Q.LATE_LANDINGS),
    (jobs.failed_requests, Q.FAILED_REQUESTS),
    (jobs.county_totals, Q.COUNTY_TOTALS),
    (jobs.cohort_changes, Q.COHORT_CHANGES),
    (jobs.release_overlaps, Q.RELEASE_OVERLAPS),
    (jobs.served_selections, Q.SERVED_SELECTIONS),
    (jobs.employment_shift_share, Q.SHIFT_SHARE),
    (jobs.year_on_year, Q.YEAR_ON_YEAR),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    con = duck(folder)
    no_cells = con.sql(Q.CONSOLIDATED_CELLS).fetchall() == []
    try:
        result = job(spark, folder)
    except NoCellsError:
        # every release of this folder is rejected: the build must stop, not return rows
        assert no_cells
        return
    assert_same(result, con, sql)
