"""Every pipeline stage on small made-up documents: what goes, what stays, and the columns."""

import corpus_pipeline
from conftest import PASSAGE


def test_stages_keep_clean_documents(spark, odd_docs, tmp_path):
    folder = str(tmp_path)
    clean = [(900 + i, " ".join(f"own{i}x{k}" for k in range(80)), "en", "src", 1, 1, "k") for i in range(5)]
    docs = odd_docs.union(spark.createDataFrame(clean, odd_docs.schema))
    spark.createDataFrame([(i, 0) for i in range(900, 905)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(PASSAGE.split()[5:25]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, kept, folder), name)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} >= set(range(900, 905)), name
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {20, 21, 22, 23, 33, 34, 35} and 32 in ids
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == ids
