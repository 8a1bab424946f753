import os

import corpus_pipeline


def test_stages_narrow_then_mix_then_write(spark, root_mid):
    docs = spark.read.parquet(os.path.join(root_mid, "documents.parquet"))
    seen = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, root_mid)
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        now = {r.doc_id for r in docs.select("doc_id").collect()}
        assert now <= seen and now, name
        seen = now
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, root_mid).collect()
    assert len(rows) == docs.count() and {r.doc_id for r in rows} == seen
