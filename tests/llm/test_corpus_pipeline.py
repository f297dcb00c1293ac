"""The stages one after another over the small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_end_in_shards(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.01")
    assert set(out.columns) == {"doc_id", "text", "lang", "source", "n_chars", "shard", "place"}
    n = out.count()
    assert 400 < n < 1000 and out.select("doc_id").distinct().count() == n


def test_every_stage_takes_an_empty_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs.limit(0), base)
        assert out.count() == 0 and (name == "sharding" or out.columns == docs.columns), name
