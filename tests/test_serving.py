"""The stored payload follows its input, and release impact equals two builds."""

from pyspark.sql import functions as F

from cubeline.operators.hierarchy import NoCellsError
from cubeline.plans import jobs
from cubeline.plans.build import PAYLOAD_INPUTS, CubeBuild
from cubeline.sources.responses import latest_fetched, read_fetched_documents, unusable_releases
from tests.helpers import normalise


def _copy(spark, source, target, without=None):
    for name in [*PAYLOAD_INPUTS, "regions", "selections"]:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        if without and "source_table" in rows.columns:
            rows = rows.where(F.col("source_table") != without)
        rows.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_impact_equals_the_difference_of_two_builds(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    found = jobs.newest_release_impact(spark, folder).collect()
    newest = found[0].source_table
    _copy(spark, folder, scratch, without=newest)
    key = ["region_code", "level", "code", "year", "age"]
    figures = []
    for root in (folder, scratch):
        rows = CubeBuild(spark, root).payload.groupBy(*key).agg(F.sum("employment").alias("e")).collect()
        figures.append({tuple(r[k] for k in key): r.e for r in rows})
    after, before = figures
    want = [(newest, *k, before.get(k), after.get(k), (after.get(k) or 0.0) - (before.get(k) or 0.0)) for k in after.keys() | before.keys()
            if k not in after or k not in before or abs(after[k] - before[k]) > 1e-9 * max(abs(after[k]), abs(before[k]))]
    assert want and normalise(found) == normalise(want)


def test_stored_payload_is_reused_until_its_input_changes(spark, data_dir, scratch):
    _copy(spark, str(data_dir / "sf0.001"), scratch)
    first = CubeBuild(spark, scratch).served
    again = CubeBuild(spark, scratch).served
    assert set(first.inputFiles()) == set(again.inputFiles())
    rows = normalise(jobs.served_selections(spark, scratch).collect())
    assert rows == normalise(jobs.served_selections(spark, scratch).collect())
    spark.read.parquet(str(data_dir / "sf0.001" / "responses.parquet")).withColumn("http_status", F.lit(500)).write.mode(
        "overwrite").parquet(f"{scratch}/responses.parquet")
    try:
        CubeBuild(spark, scratch).served
        raise AssertionError("no release is left, so the build must stop")
    except NoCellsError:
        pass


def test_document_fetched_later_wins(spark, scratch):
    # made-up documents: r1 corrects a cell, r2 holds a cut-off one, r3 a short key
    text = lambda *cells: '{"data":[' + ",".join(cells) + "]}"
    cell = lambda value: '{"key":["0110","16-24","2020"],"values":["%s"]}' % value
    rows = [("r1", "01", "2021-01-02 00:00:00", 1, text(cell("7"), cell("8"))), ("r1", "01", "2021-01-01 00:00:00", 9, text(cell("5"))),
            ("r2", "01", "2021-01-01 00:00:00", 2, text(cell("5"))[:20]), ("r2", "01", "2021-01-01 00:00:00", 3, text(cell("5"))),
            ("r3", "01", "2021-01-01 00:00:00", 4, text('{"key":["0110","2020"]}')), ("r4", "01", "2021-01-01 00:00:00", 5, text())]
    spark.createDataFrame(rows, "source_table string, region_code string, requested_at string, response_id long, document string").write.json(
        f"{scratch}/documents")
    documents = read_fetched_documents(spark, f"{scratch}/documents")
    unusable = unusable_releases(documents)
    assert {r.source_table: (r.n_unreadable, r.n_short_keys, r.n_empty_values) for r in unusable.collect()} == {"r2": (1, 0, 0), "r3": (0, 1, 0)}
    assert [(r.source_table, r.value, r.n_elements) for r in latest_fetched(documents, unusable).collect()] == [("r1", "8", 3)]
