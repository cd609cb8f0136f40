"""The pipeline's stages, one after the other, on a small table."""

import os

import corpus_pipeline
import numpy as np

from starmart.llm.ngram_join import near_duplicates
from starmart.llm.secrets import find_secrets
from starmart.sources.tables import read_table


def test_each_stage_acts_on_what_came_before(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    docs = docs.union(docs.where("doc_id = 3")).union(spark.createDataFrame([(None,) * 5, (9_999_999, "", None, None, 0)], docs.schema)).cache()
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        seen.append(docs)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    good, single, masked, mixed, packed = seen
    assert 0 < single.count() < good.count()
    assert near_duplicates(single.where("doc_id IS NOT NULL")).where("doc_id <> COMPONENT_ID").count() == 0
    assert single.groupBy("doc_id").count().where("count > 1").count() == 0
    assert masked.count() == single.count() and find_secrets(masked).where("size(SPANS) > 0").count() == 0
    assert mixed.join(masked, "doc_id", "left_anti").count() == 0
    places = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == places.get(r.sequence_id, 0) and len(np.frombuffer(r.ids, "<u4")) == r.length
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 4096


def test_unrelated_texts_with_one_id_both_stay(spark):
    first, second, third = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "green", "blue"))
    rows = [(5, first), (5, second), (5, second), (5, second + " more"), (7, first), (3, third), (5, third), (9, ""), (9, None), (None, first)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    greens = [r for r in kept if r[0] == 5 and r[1].startswith("green")]
    assert len(greens) == 1
    assert sorted(map(str, kept)) == sorted(map(str, greens + [(5, first), (3, third), (9, ""), (9, None), (None, first)]))


def test_odd_tables_pass_through_all_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents").limit(30)
    long = spark.createDataFrame([(77_777, " ".join(f"word{i}" for i in range(60_000)), "en", None, 5)], docs.schema)
    more = docs.union(long).selectExpr("*", "'x' AS score", "3 AS SPANS", "doc_id AS `row`")
    for rows in (more, more.limit(0)):
        given, kept = rows, []
        for _, stage in corpus_pipeline.STAGES[:-1]:
            given = stage(spark, given, folder).cache()
            assert given.columns == more.columns
            kept.append(given.count())
        assert corpus_pipeline.pack_sequences(spark, given, folder).count() >= kept[-1]
    assert kept == [0] * 4
