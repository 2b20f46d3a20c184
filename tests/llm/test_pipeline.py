"""The corpus pipeline, stage by stage."""

import corpus_pipeline


def test_stages(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, small_tables), "test")
        sizes.append(docs.count())
        if stage is not corpus_pipeline.encode:
            assert docs.columns == columns
            assert docs.where("n_chars != length(text)").isEmpty()
    good, single, cut, mixed, encoded = sizes[1:]
    assert 0.75 * sizes[0] < good < sizes[0] and 0.8 * good < single < good and cut == single and encoded == mixed
    assert docs.where("ids is null or size(ids) = 0").isEmpty()


def test_no_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, small_tables), "test")
    assert docs.count() == 0


def test_odd_documents(spark, odd_tables):
    assert corpus_pipeline.run(spark, odd_tables).count() > 500
