import corpus_pipeline


def test_stages_pass_documents_on(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, small).persist()
        assert docs.count() > 0, name
        if name != "sharding":
            assert docs.schema.simpleString() == before.schema.simpleString()
        assert docs.join(before, "doc_id", "left_anti").count() == 0
    assert corpus_pipeline.run(spark, small).count() == docs.count()
