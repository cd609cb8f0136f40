"""Stars that grow by landing workbooks, and the removal of replaced ones.  All content is made up."""

import datetime as dt
import time

import pytest
from pyspark.sql import types as T

from starmart.operators.layout import StarSpec
from starmart.operators.star import split_star
from starmart.sources import hadoopfs, store
from starmart.streaming import workbook_stream
from tests.fixtures import edge_sheet, edge_spec
from tests.test_workbooks import ROWS_A, ROWS_B, files_frame, workbook

COLUMNS = (T.StructType().add("ORDERID", "long").add("REVENUE", "double").add("CUSTOMERNAME", "string").add("DELIVERYDATE", "string")
           .add("BOXCOST", "double"))
SPEC = StarSpec.of("Sales", {"ORDER": ["DELIVERYDATE"]}, [])


def rows(df):
    return sorted(map(str, df.collect()))


def land(spark, folder, items):
    for path, content in items:
        files_frame(spark, [(path, content)]).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(spark.read.parquet(folder).schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_workbooks_enter_the_star_once_in_any_order(spark, scratch):
    files = [("file:/in/a.xlsx", workbook(ROWS_A)), ("file:/in/b.xlsx", workbook(ROWS_B)), ("file:/in/~$a.xlsx", b"made-up lock bytes"),
             ("file:/in/copy.xlsx", workbook(ROWS_A + ROWS_B)), ("file:/in/cut.xlsx", workbook(ROWS_A)[:400])]
    facts = []
    for n, order in enumerate([files, files[::-1]]):
        landing, root = f"{scratch}/landing{n}", f"{scratch}/star{n}"
        add, calls = workbook_stream.into_star(root, SPEC, "Sales", COLUMNS), []

        def stops(batch_rows, batch):
            add(batch_rows, batch)
            calls.append(batch)
            if len(calls) == 2:
                raise RuntimeError("stopped after a publish that Spark has not noted")

        land(spark, landing, order[:3])
        with pytest.raises(Exception, match="stopped after|terminated"):
            workbook_stream.run_workbook_job(stream(spark, landing), stops, f"{scratch}/progress{n}")
        workbook_stream.run_workbook_job(stream(spark, landing), stops, f"{scratch}/progress{n}")
        land(spark, landing, order[3:])
        workbook_stream.run_workbook_job(stream(spark, landing), stops, f"{scratch}/progress{n}")
        loaded = store.load_star(spark, root, "Sales", convert_dates=False)
        assert loaded.listing.tables[1].rowcount == loaded.star.fact.count() == 4
        assert loaded.star.fact.columns == ["ORDERID", "REVENUE", "CUSTOMERNAME", "BOXCOST"]
        rejected = next(t for t in loaded.listing.tables if t.role == store.REJECTED)
        assert {r.SOURCEPATH for r in store.read_stored(spark, rejected).collect()} == {"file:/in/~$a.xlsx", "file:/in/cut.xlsx"}
        facts.append((rows(loaded.star.fact), rows(loaded.star.dims["ORDER"])))
    assert facts[0] == facts[1]


def test_rows_with_nulls_are_added_once(spark, scratch):
    sheet = edge_sheet(spark)
    first = store.add_rows(split_star(sheet.where("`Order ID` < 4"), edge_spec()), scratch)
    store.add_rows(split_star(sheet, edge_spec()), scratch)
    again = store.add_rows(split_star(sheet, edge_spec()), scratch)
    assert again.generation == first.generation + 1  # nothing was new the second time
    whole = split_star(sheet, edge_spec())
    star = store.load_star(spark, scratch, "Sales").star
    assert rows(star.fact) == rows(whole.fact)
    assert all(rows(star.dims[d]) == rows(whole.dims[d]) for d in whole.dims)


def test_replaced_stars_are_removed_in_time(spark, scratch):
    root, branch = f"{scratch}/a", f"{scratch}/b"
    star = split_star(edge_sheet(spark), edge_spec())
    store.publish_star(star, root)
    reader = store.load_star(spark, root, "Sales")
    store.publish_star(star, root)
    store.branch_star(spark, root, "Sales", branch)
    store.publish_star(split_star(edge_sheet(spark).limit(3), edge_spec()), root)
    assert store.remove_replaced(spark, root, "Sales", dt.timedelta(hours=1)) == []
    assert reader.star.fact.count() > 0
    time.sleep(0.01)
    gone = store.remove_replaced(spark, root, "Sales", dt.timedelta(0))
    assert sorted(gone) == sorted(t.path for t in reader.listing.tables)
    assert not any(hadoopfs.exists(spark, f) for f in gone)
    for where in (root, branch):
        assert store.load_star(spark, where, "Sales").star.fact.count() > 0
    assert store.remove_replaced(spark, root, "Sales", dt.timedelta(0)) == []
