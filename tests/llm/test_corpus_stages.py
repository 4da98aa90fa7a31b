"""Stages of the corpus pipeline on rows that are easily lost."""

import corpus_pipeline


def test_near_copies_go_and_documents_without_id_stay(spark):
    words = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"thing{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(3, words), (1, words + " more"), (2, other), (2, other), (None, words), (None, None), (4, None), (5, "")],
        "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "unused")
    assert kept.schema == docs.schema
    got = sorted(((r.doc_id or 0), r.text or "") for r in kept.collect())
    assert got == sorted([(1, words + " more"), (2, other), (0, words), (0, ""), (4, ""), (5, "")])
