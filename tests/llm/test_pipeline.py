"""The whole corpus pipeline on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from lapsewise.llm import bpe, jobs


def test_pipeline_keeps_each_text_once_and_returns_its_tokens(spark, odd):
    docs = jobs.table(spark, odd, "documents")
    result = corpus_pipeline.run(spark, odd)
    texts = bpe.decode(result, bpe.read_ranks(jobs.ranks_path())).select("doc_id", F.col("decoded").cast("string").alias("text")).collect()
    known = {(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()}
    assert 0 < len(texts) < len(known)
    assert {r.doc_id for r in texts} <= {i for i, _ in known}
    assert len({r.text for r in texts if r.doc_id is not None}) == len([r for r in texts if r.doc_id is not None])
    # Most texts hold no personal data and come through unchanged.
    assert sum((r.doc_id, r.text) in known for r in texts) > 0.8 * len(texts)
    passages = [r.text for r in jobs.table(spark, odd, "benchmark").collect() if r.text and len(r.text.split()) >= 12]
    assert not any(p in r.text for p in passages for r in texts)
