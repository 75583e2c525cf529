"""The pipeline's stages on odd rows: columns stay, decisions take effect."""

from __future__ import annotations

import corpus_pipeline

from .rows import documents, odd_texts, prose


def test_stages(spark, scratch_dir):
    insult = "grumbolo"  # an invented word that marks toxic documents
    texts = [prose(i, 60) + (f" {insult}" * 3 if i % 5 == 0 else "") for i in range(200)] + odd_texts()
    folder = f"{scratch_dir}/corpus"
    documents(spark, texts, sources=("a", "b", None)).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == columns, name
        if name == "toxicity":
            kept = {r.doc_id for r in docs.collect()}
            assert not kept & set(range(0, 200, 5)) and len(kept & set(range(200))) > 155
        if name == "near_duplicates":
            assert len({r.text for r in docs.where("length(text) > 9").collect()}) == docs.where("length(text) > 9").count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
