"""The change feed merged into a stored star, in batch and as a stream that is stopped."""

import uuid

import pytest

from starmart.operators import feed as ops
from starmart.plans import feed as jobs
from starmart.plans import sales
from starmart.sources import hadoopfs, store, tables
from starmart.streaming import feed_stream as fs


def same(one, other):
    return one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def star(spark, folder, scratch):
    root, name = sales.stored_sales_star(spark, folder)
    store.branch_star(spark, root, name, scratch)
    return scratch, name


@pytest.fixture
def landing(spark, folder, scratch):
    """The feed in three arrivals."""
    feed = tables.sales_feed(spark, folder)
    at = f"{scratch}/landing-{uuid.uuid4().hex}"
    third = feed.count() // 3 + 1
    low = feed.agg({"FEEDOFFSET": "min"}).first()[0]
    for i in range(3):
        part = feed.where(f"floor((FEEDOFFSET - {low}) / {third}) {'>=' if i == 2 else '='} {i}")
        part.coalesce(1).write.mode("append").parquet(at)
    return at


def test_merged_feed_keeps_base_files_and_counts_once(spark, folder, star):
    feed = tables.sales_feed(spark, folder)
    base = store.load_star(spark, *star)
    expected = ops.merge_into_fact(base.star.fact, feed)
    path = base.listing.tables[-1].path
    before = hadoopfs.fingerprint(spark, path)
    for label in ("a", "a", "b"):
        listing = store.merge_feed(spark, *star, feed, label)
    assert listing.tables[-1].path == path and hadoopfs.fingerprint(spark, path) == before
    assert list(listing.tables[-1].changes) == ["a", "b"]
    assert same(store.load_star(spark, *star).star.fact, expected)
    assert not store.compact(spark, *star).tables[-1].changes
    assert same(store.load_star(spark, *star).star.fact, expected)


def test_stream_stopped_in_mid_batch_gives_the_batch_results(spark, folder, landing, star, scratch):
    log = fs.feed_log(spark, landing, f"{scratch}/log")

    def stops(rows, batch):
        if batch == 1:
            rows.write.parquet(f"{scratch}/log/{batch:012d}-stopped")
            raise RuntimeError("stopped before the commit")
        log(rows, batch)

    with pytest.raises(Exception, match="stopped before the commit"):
        fs.run_feed_job(spark, landing, stops, f"{scratch}/progress")
    assert list(log.batches()) == [0]
    fs.run_feed_job(spark, landing, log, f"{scratch}/progress")
    assert same(fs.fresh_rows(log), jobs.feed_dedup_resends(spark, folder))
    lines = jobs.feed_current_lines(spark, folder)
    assert sum(r.LINES for r in fs.monthly_lines(log).collect()) == lines.where("ORDERDATE IS NOT NULL").count()

    fs.run_feed_job(spark, landing, fs.into_star(spark, *star, "feed"), f"{scratch}/progress-star")
    assert same(store.load_star(spark, *star).star.fact, jobs.feed_upsert_fact(spark, folder))
