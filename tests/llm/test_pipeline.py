"""The whole pipeline over the small test tables."""

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, n = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.dtypes == columns
    assert 0.5 * n < docs.count() < n


def test_run_over_tables_with_nulls_and_repeated_rows(spark, odd):
    out = corpus_pipeline.run(spark, odd).collect()
    assert out and all(len(r.ids) > 0 for r in out)
