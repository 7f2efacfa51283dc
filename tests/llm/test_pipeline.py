"""The dropping stages of the corpus pipeline on repeated and missing ids."""

import corpus_pipeline

PASSAGE = "every morning nine quiet herons crossed that narrow river before anyone else woke up today"


def test_stages_decide_by_row(spark, tmp_dir):
    # Documents made up for the test: rows delivered twice, ids missing, one id with two texts.
    rows = [(1, "a green lamp stood by the open door all night"), (1, "a green lamp stood by the open door all night"),
            (None, "seven boats left the old harbour at noon"), (None, "seven boats left the old harbour at noon"),
            (None, f"as they say {PASSAGE}"), (4, f"once more {PASSAGE} again"), (4, "clean words under a shared number"),
            (3, "Seven Boats left the old harbour at noon"), (2, "a green  lamp stood by the open door all night")]
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    numbered = corpus_pipeline.numbered(docs)
    numbered.write.parquet(f"{tmp_dir}/0")
    docs = spark.read.parquet(f"{tmp_dir}/0")
    ids = [r.doc_id for r in docs.orderBy("row_id").collect()]
    assert ids == [1, 1, 2, 3, 4, 4, None, None, None]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[1:4], 1):
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{number}")
        docs = spark.read.parquet(f"{tmp_dir}/{number}")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [
        (2, rows[8][1]), (3, rows[7][1]), (4, rows[6][1])]
