from __future__ import annotations

import corpus_pipeline


def test_odd_documents_go_through(spark, odd_docs, no_docs, scratch):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        folder = f"{scratch}/{name}"
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, 0, 0), (5, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        left = docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, folder)
            assert left.columns == docs.columns
        done = corpus_pipeline.run(spark, folder)
        assert done.count() == left.count() and (done.count() > 0) == (name == "odd")
