import corpus_pipeline
from tests.llm.rows import documents, texts


def test_all_stages_take_odd_rows_and_an_empty_table(spark, tmp_path):
    labels = spark.createDataFrame([(k, k % 2) for k in range(10)], "doc_id long, quality int")
    for name, values in (("odd", texts()), ("none", [])):
        documents(spark, values).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    rows = corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()
    assert rows and all(r.exact and r.n_tokens == len(r.token_ids) for r in rows)
    assert {r.doc_id for r in rows} <= {k for k, t in enumerate(texts()) if t and len(t.split()) >= 50}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
