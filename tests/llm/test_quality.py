"""The quality classifier on held-out rows."""

import os

from pyspark.sql import functions as F

from starmart.llm.quality import fit_quality, held_out, score_quality
from starmart.sources.tables import read_table


def test_held_out_documents_are_told_apart(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_quality(docs, fit_quality(docs, labels)).where(held_out()).join(labels, "doc_id")
    rows = scored.select("quality", "SCORE").collect()
    good, bad = [r.SCORE for r in rows if r.quality == 1], [r.SCORE for r in rows if r.quality == 0]
    ranked = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    right = sum((r.SCORE >= 0.5) == (r.quality == 1) for r in rows) / len(rows)
    print(f"ranked right {ranked:.4f}, right {right:.4f}, kept good {sum(g >= .5 for g in good) / len(good):.4f}, {len(rows)} rows")
    assert ranked > 0.97 and right > 0.95 and right > len(good) / len(rows) + 0.05


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a " * 90_000, "x")], "doc_id long, text string, LABEL string")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "LABEL", "SCORE"]
    assert [r.SCORE for r in scored.collect()] == [0.5, 0.5, 0.5]
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels.limit(0))).count() == 0
