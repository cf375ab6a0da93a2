"""The whole pipeline on a small corpus: bad, copied and leaking documents go, the others stay."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as pipeline
from pyspark.sql import functions as F


def test_stages_on_the_small_tables(spark, mid_dir):
    read = lambda name: spark.read.parquet(f"{mid_dir}/{name}.parquet")
    docs, seen = read("documents"), {}
    for name, stage in pipeline.STAGES[:-1]:
        after = stage(spark, docs, mid_dir)
        assert after.columns == docs.columns
        after = pipeline.stored(after, "stage")
        seen[name] = ({r.doc_id for r in docs.select("doc_id").collect()}, {r.doc_id for r in after.select("doc_id").collect()})
        docs = after
    before, kept = seen["quality classifier"]
    labels = {r.doc_id: r.quality for r in read("labels").collect() if r.doc_id in before}
    assert sum((i in kept) == bool(q) for i, q in labels.items()) >= 0.95 * len(labels)
    texts = {r.doc_id: r.text for r in read("documents").collect()}
    before, kept = seen["near-duplicate removal"]
    assert max(Counter(texts[i] for i in kept).values()) == 1 and {texts[i] for i in kept} <= {texts[i] for i in before}
    before, kept = seen["benchmark decontamination"]
    items = [r.text for r in read("benchmark").collect()]
    leaking = {i for i in before if any(t in texts[i] for t in items)}
    assert leaking and not leaking & kept
    out = pipeline.write_tokens(spark, docs, mid_dir)
    assert out.count() == docs.count() and out.agg(F.max(F.col("start") + F.col("n_tokens")) == F.sum("n_tokens")).first()[0]


def test_odd_rows_pass_every_stage(spark, documents, mid_dir, odd_texts):
    docs = documents([*odd_texts, (None, "no id"), (1, ""), (1, "")]).withColumn("id", F.lit("x")).withColumn("row", F.lit(None).cast("string")).withColumn("copy", F.lit("of a letter"))
    for rows in (docs, docs.limit(0)):
        for _, stage in pipeline.STAGES[:-1]:
            after = stage(spark, rows, mid_dir)
            assert after.dtypes == docs.dtypes and (after.count() > 0) == (rows is docs)
            assert not after.filter("copy <> 'of a letter'").count()
        assert pipeline.write_tokens(spark, rows, mid_dir).count() == rows.count()
