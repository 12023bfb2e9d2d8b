"""The stages in order: each keeps clean documents and the columns of its input."""

from corpus_pipeline import STAGES, run


def test_stages_hand_on_documents(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    docs, total = documents, documents.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == documents.columns, name
        docs = docs.checkpoint()
        assert total * 0.6 < docs.count() <= total, name
    mix = run(spark, odd)
    assert mix.columns == [*documents.columns, "copies"] and 0 < mix.count() <= docs.count()
