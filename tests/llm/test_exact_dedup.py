import hashlib
import re

import pytest
from pyspark.sql import functions as F

from cubeline.llm import exact_dedup
from tests.llm.rows import documents, texts

MORE = ["one\n", "o n e", "One", " o\tn\ve \f\r", "x y", "xy", "x\x1cy", "été ", "é té", None, "\t"]


def _expected(values):
    groups = {}
    for k, text in enumerate(values):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(k)
    want = {}
    for content, ids in groups.items():
        keep = min(ids, key=lambda k: (-len(values[k] or ""), k))
        for k in ids:
            want[k] = (keep, len(ids), k == keep, hashlib.sha256(content.encode()).hexdigest())
    return want


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)], ids=["128 bits", "4 bits"])
def test_equal_texts_against_plain_grouping(spark, content_hash):
    values = texts() + MORE
    rows = exact_dedup.mark_exact_copies(documents(spark, values), content_hash).collect()
    assert len(rows) == len(values)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == _expected(values)


def test_one_text_of_each_group_stays_as_it_was(spark):
    docs = documents(spark, texts() + MORE)
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    kept = {k for k, (_, _, stays, _) in _expected(texts() + MORE).items() if stays}
    assert {r.doc_id: r.text for r in left.collect()} == {k: (texts() + MORE)[k] for k in kept}
    assert exact_dedup.mark_exact_copies(documents(spark, [])).count() == 0


def test_large_negative_and_repeated_ids(spark):
    rows = [(2**62, "a b"), (-(2**62), "ab "), (5, None), (5, "")]
    found = exact_dedup.mark_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == [
        (-(2**62), -(2**62), 2, True), (5, 5, 2, True), (5, 5, 2, True), (2**62, -(2**62), 2, False)]
