from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_whole_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, rows = docs.columns, [docs.count()]
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).cache()
            assert docs.columns == columns
            rows.append(docs.count())
        assert rows[0] >= rows[1] == rows[2] > rows[3] > 0 and rows[4] > 0
        tokens = corpus_pipeline.run(spark, folder)
        assert tokens.count() == rows[4] and tokens.where("n_tokens = 0 or not decodes").isEmpty()


def test_stages_take_empty_tables_and_extra_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    extra = docs.withColumn("removed_lines", F.lit("own")).withColumn("decoded", F.lit("own"))
    for start in (docs.limit(0), extra):
        stage_docs = start
        for _, stage in corpus_pipeline.STAGES[:-1]:
            stage_docs = stage(spark, stage_docs, small_dir).cache()
            assert stage_docs.columns == start.columns
        assert stage_docs.isEmpty() == start.isEmpty()
        assert corpus_pipeline.encoded(spark, stage_docs, small_dir).where("not decodes").isEmpty()
    assert {r.removed_lines for r in stage_docs.select("removed_lines").distinct().collect()} == {"own"}


def test_encoding_holds_one_python_worker_a_task(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(20)
    plan = corpus_pipeline.encoded(spark, docs, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
