"""The corpus pipeline on the smallest sample tables and on an empty corpus."""

import corpus_pipeline
from marketlens.llm.storage import read_table


def test_pipeline_keeps_clean_documents_and_removes_the_rest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents")
    before = {r.doc_id: r for r in docs.collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    rows = kept.collect()
    assert all(r == before[r.doc_id] for r in rows) and 0.4 * len(before) < len({r.doc_id for r in rows}) < len(before)
    out = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in out) == sorted(r.doc_id for r in rows)
    assert len({(r.shard, r.slot) for r in out}) == len(out)


def test_every_stage_takes_an_empty_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
