import corpus_pipeline
from lotwise.llm.decontamination import contamination
from lotwise.llm.ngram_join import similar_documents


def test_every_stage_takes_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    kept = [set(before)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, odd), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.count() == len(kept[-1])
        if name == "near_duplicates":
            assert similar_documents(docs).where("doc_id != component_id").isEmpty()
        if name == "benchmark":
            assert contamination(docs, spark.read.parquet(f"{odd}/benchmark.parquet")).where("contaminated").isEmpty()
    toxicity, duplicates, benchmark, private = kept[1:]
    assert kept[0] > toxicity > duplicates > benchmark == private
    assert any(r.text != before[r.doc_id].text for r in docs.collect())
    packed = corpus_pipeline.pack(spark, docs, odd)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == private


def test_no_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
