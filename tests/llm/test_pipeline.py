"""The corpus pipeline: every stage keeps the columns, and its decisions take effect."""

import corpus_pipeline
from pregao.llm.texts import documents


def test_stages_over_real_and_odd_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = documents(spark, folder)
        columns, before = docs.columns, docs.count()
        for _, stage in corpus_pipeline.STAGES[:3]:
            docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
            assert docs.columns == columns and 0 < docs.count() <= before
            before = docs.count()
        docs = corpus_pipeline.mixed(spark, docs, folder)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, small_dir).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
