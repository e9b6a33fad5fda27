"""Queries move their rows no more often than they need to, and spread large tables over more tasks."""

from cubeline.operators.consolidate import attach_member_label
from cubeline.operators.hierarchy import prepare_facts, unlabelled_payload
from cubeline.operators.reports import cell_quality_flags, duplicate_cells_report, landing_quality_report, revision_history
from cubeline.schemas import CONSOLIDATED, LANDED_CELLS, REGIONS
from cubeline.sources.cells import cube_scan
from cubeline.sources.responses import latest_fetched


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def _slice(spark):
    rows = [(1, "A", "25-29", 2020, 1.0), (1, "A", "25-29", 2021, 2.0), (1, "A", "30-34", 2021, 4.0), (1, "B", "25-29", 2021, None)]
    return spark.createDataFrame(rows, "selection_id bigint, label string, age string, year int, employment double")


def _landed(spark):
    # made-up cells: the first one was delivered twice, and its key has a correction behind it
    rows = [(1, 0, "T", "R", ["1111", "25-29", "2020"], ["5"], None)] * 2 + [
        (1, 1, "T", "R", ["1111", "25-29", "2020"], ["6"], None), (2, 0, "U", "R", [None, "25-29", "2020"], [".."], None)]
    return spark.createDataFrame(rows, LANDED_CELLS)


def test_large_sources_are_read_by_more_tasks(spark, capsys):
    cells = cube_scan(_landed(spark), source_bytes=1 << 30)
    assert "hashpartitioning(response_id" in (plan := _plan(cells, capsys)) and ", 128)" in plan
    assert sorted((r.response_id, r.cell_pos) for r in cells.collect()) == [(1, 0), (1, 1), (2, 0)]


def test_cells_meet_their_texts_where_copies_are_dropped(spark, capsys):
    members = spark.createDataFrame([("T", "1111", "Clerks")], "source_table string, code string, text string")
    cells = attach_member_label(cube_scan(_landed(spark), by=("source_table", "code_4")), members.hint("merge"))
    assert _plan(cells, capsys).count("Exchange ") == 2  # one for the cells, one for the texts
    assert sorted((r.response_id, r.cell_pos, r.occupation) for r in cells.collect()) == [(1, 0, "Clerks"), (1, 1, "Clerks"), (2, 0, None)]


def test_repeated_keys_are_found_in_one_shuffle(spark, capsys):
    report = duplicate_cells_report(cube_scan(_landed(spark), by=("source_table", "region_code")))
    assert _plan(report, capsys).count("Exchange ") == 1
    assert [(r.n_positions, r["values"], r.winner_value) for r in report.collect()] == [(2, ["5", "6"], "6")]


def test_flags_of_a_cell_travel_as_one_number(spark, capsys):
    regions = spark.createDataFrame([("R", "", "", 1)], REGIONS)
    report = landing_quality_report(cell_quality_flags(_landed(spark), regions), 1 << 30)
    assert "max(n_" not in (plan := _plan(report, capsys)) and ", 128)" in plan
    rows = {r.source_table: (r.n_rows, r.n_cells, r.n_suppressed, r.n_null_code, r.n_unknown_region) for r in report.collect()}
    assert rows == {"T": (3, 2, 0, 0, 0), "U": (1, 1, 1, 1, 0)}


def test_revisions_are_ranked_where_releases_are_reduced(spark, capsys):
    cells = cube_scan(_landed(spark), dedupe=False).selectExpr("*", "1L AS priority")
    history = revision_history(cells)
    assert _plan(history, capsys).count("Exchange ") == 1
    assert sorted((r.source_table, r.value, r.is_winner) for r in history.collect()) == [("T", "6", True), ("U", "..", True)]


def test_levels_are_summed_where_facts_are_dealt_out(spark, capsys):
    # made-up cells: two occupations of one group
    cells = [("R", code, code, "25-29", year, value, "T") for code, year, value in (("1111", "2020", 5.0), ("1112", "2020.0", 7.0))]
    payload = unlabelled_payload(prepare_facts(spark.createDataFrame(cells, CONSOLIDATED)), source_bytes=1 << 30)
    assert _plan(payload, capsys).count(", 128), REPARTITION") == 2  # the facts, and their codes to count
    assert {(r.code, r.n_children, r.employment_total) for r in payload.collect()} == {
        ("1", 1, 12.0), ("11", 1, 12.0), ("111", 2, 12.0), ("1111", 1, 5.0), ("1112", 1, 7.0)}


def test_fetched_cells_are_moved_once_by_more_tasks(spark, capsys):
    # made-up documents: the second one, fetched later, corrects the first
    element = "array<struct<key: array<string>, values: array<string>>>"
    documents = spark.sql(f"""SELECT 'T' source_table, 'R' region_code, make_timestamp_ntz(2024, 1, int(id), 0, 0, 0) requested_at, id response_id,
        CAST(array(named_struct('key', array('1111', '25-29', '2020'), 'values', array(string(id)))) AS {element}) data
        FROM VALUES (1L), (2L) AS t(id)""")
    latest = latest_fetched(documents, spark.createDataFrame([], "source_table string"), 1 << 30)
    assert ", 128), REPARTITION" in (plan := _plan(latest, capsys)) and "ENSURE_REQUIREMENTS" not in plan.split("REPARTITION")[0]
    assert [(r.value, r.n_elements, r.fetched_at.day) for r in latest.collect()] == [("2", 2, 2)]
