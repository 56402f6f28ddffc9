"""The corpus pipeline drops copies, near copies and leaks, and keeps clean documents."""
from pyspark.sql import functions as F

import corpus_pipeline


def test_null_ids_and_own_columns(spark, tmp_path):
    text = lambda n: " ".join(f"{'abcdefgh'[i % 8]}word{n}x{i * i % 97}" for i in range(60))
    rows = [(None, text(1), "en", 0.5), (None, text(2), "en", 0.6), (4, text(3), "en", 0.7), (4, text(4), "en", 0.8), (5, text(1), "en", 0.9), (6, "これは日本語の文章です", None, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    spark.createDataFrame([(1, "of no document")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
    kept = [tuple(r) for r in docs.collect()]
    assert sorted(r[1] for r in kept) == sorted(map(text, (1, 2, 3, 4))) and set(kept) <= set(rows)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    from complaintlake.llm import jobs

    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    for job in (jobs.secrets, jobs.exact_copies, jobs.languages, jobs.benchmark_leaks, jobs.shards, jobs.sequences, jobs.token_archive, jobs.page_archive, jobs.license_statements, jobs.similar_texts):
        assert job(spark, str(tmp_path)).count() == 0
