"""The corpus pipeline from stage to stage."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, sf_small), name)
        assert docs.columns == columns
        assert 0.8 * kept < docs.count() <= kept
    assert docs.where("text like '%[secret]%'").count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_rows_clashing_names_and_no_rows(spark, odd_docs, odd_rows, no_docs, sf_small):
    docs = odd_docs.selectExpr("doc_id", "text", "lang", "source", "id AS row_digest", "score AS places")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.staged(stage(spark, docs, sf_small), name)
        assert kept.columns == docs.columns
        assert kept.where("row_digest = 7 and places = 0.5").count() == kept.count() > 30
        docs = kept
    assert docs.select("doc_id").distinct().count() == docs.count()  # a repeated row stays once
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, sf_small).count() == 0
