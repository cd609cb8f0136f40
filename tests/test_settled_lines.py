"""Settled order lines against a loop over the whole feed, with a stop and batches of different size."""

import datetime as dt

import pytest

from starmart.operators.feed import drop_resends
from starmart.sources import tables
from starmart.streaming.feed_stream import feed_stream
from starmart.streaming.settled import SettledLines, run_settled_job

PERIOD = dt.timedelta(days=30)


def expected(feed):
    latest = feed.agg({"RECEIVEDAT": "max"}).first()[0]
    lines = {}
    for r in sorted(drop_resends(feed).collect(), key=lambda r: (r.RECEIVEDAT, r.FEEDOFFSET)):
        lines.setdefault((r.ORDERID, r.PRODUCTID), []).append(r)
    found = set()
    for key, changes in lines.items():
        for r, later in zip(changes, [*changes[1:], None], strict=True):
            due = r.RECEIVEDAT + PERIOD
            if r.CHANGETYPE != "delete" and (later.RECEIVEDAT if later else latest) >= due:
                found.add((*key, r.FEEDOFFSET, due, str(r.REVENUE)))
                break
    return found


@pytest.mark.parametrize("files", [3, 7])
def test_lines_settle_once(spark, data_dir, scratch, files):
    feed = tables.sales_feed(spark, f"{data_dir}/sf0.001").cache()
    landing = f"{scratch}/landing"
    offsets = sorted(r.FEEDOFFSET for r in feed.select("FEEDOFFSET").collect())
    cuts = [*offsets[::-(-len(offsets) // files)], offsets[-1] + 1]
    for low, high in zip(cuts, cuts[1:]):
        feed.where(f"FEEDOFFSET >= {low} AND FEEDOFFSET < {high}").coalesce(1).write.mode("append").parquet(landing)
    settled, reported = SettledLines(spark, f"{scratch}/out"), []

    def stops(changes, batch):
        settled(changes, batch)
        reported.append(settled.lines().count())
        if len(reported) == 2:
            raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped|terminated"):
        run_settled_job(feed_stream(spark, landing, feed.schema), stops, f"{scratch}/progress")
    run_settled_job(feed_stream(spark, landing, feed.schema), stops, f"{scratch}/progress")
    found = [(r.ORDERID, r.PRODUCTID, r.FEEDOFFSET, r.SETTLEDAT, str(r.REVENUE)) for r in settled.lines().collect()]
    assert len(found) == len(set(found)) and set(found) == expected(feed)
    assert 0 < reported[-2] < reported[-1]  # reported as they settle, not at the end
