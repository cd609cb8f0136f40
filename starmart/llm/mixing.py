"""Mix sources to target weights along a time-varying curriculum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import broadcast_if_small, numbered, with_running_total
from starmart.session import saved

#: A document is used at most this many times.
MOST_PASSES = 3

#: How a source's share changes from start to end of training, by its weight: from 1 - drift to
#: 1 + drift times its mean.  Light sources fade, heavy ones grow.
DRIFT = {1: -0.5, 2: 0.0, 3: 0.5}


def word_count(text: str) -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """Add WEIGHT and TARGET to one row per SOURCE with its SOURCE_SIZE.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2 and so on and
    share the sum of all sizes.  No target exceeds ``passes`` times its source;
    what that leaves is shared by the others.  So every target is its weight
    times one common rate, or its limit, and the rate follows from the
    sources whose limits lie below it.
    """
    limit = F.col("SOURCE_SIZE") * passes
    by_name = Window.orderBy(F.asc_nulls_last("SOURCE"))
    by_limit = Window.orderBy(limit / F.col("WEIGHT"), F.asc_nulls_last("SOURCE"))
    every = Window.partitionBy(F.lit(1))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rate = ((F.sum("SOURCE_SIZE").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
            / (F.sum("WEIGHT").over(every) - F.coalesce(F.sum("WEIGHT").over(before), F.lit(0))))
    rated = sources.withColumn("WEIGHT", 1 + (F.row_number().over(by_name) - 1) % 3).withColumn("_rate", rate)
    # Setting a source aside raises the rate only if its limit lies below it.
    common = F.max("_rate").over(every)
    return (rated.withColumn("_common", common)
            .withColumn("TARGET", F.least(limit.cast("double"), F.col("_common") * F.col("WEIGHT"))).drop("_rate", "_common"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 11, passes: int = MOST_PASSES, keep: tuple[str, ...] = ()) -> DataFrame:
    """When each document is trained on, in the order of its first use.

    A source's documents, shuffled by ``seed``, follow each other and start
    anew up to ``passes`` times; those that begin before its target are taken.  The source's
    share of training changes evenly over time, and the time at which the
    share so far reaches a document's place is its position.

    Returns per row of ``docs``: ID, SIZE, SOURCE_SIZE, TARGET, TAKEN (words,
    repeats counted), POSITIONS (one in [0, 1] for each use).  Texts without
    words and rows beyond the target have none; they come last.  Null ids, repeated rows and a null source are
    treated as any others.  Columns of ``docs`` named in ``keep`` are added.
    """
    rows = docs.select(F.col(id_col).alias("ID"), F.col(source_col).alias("SOURCE"), word_count(text_col).alias("SIZE"),
                       F.crc32(text_col).alias("CRC"), *keep)
    place = F.pmod(F.xxhash64("ID", "CRC", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = with_running_total(rows.withColumn("PLACE", place), "SOURCE", "PLACE", "ID", "SIZE", "mixing")

    sources = targets(rows.groupBy("SOURCE").agg(F.sum("SIZE").alias("SOURCE_SIZE")), passes)
    drift = F.element_at(F.create_map(*(F.lit(x) for pair in DRIFT.items() for x in pair)), F.col("WEIGHT").cast("int"))
    sources = sources.select(F.col("SOURCE").alias("_of"), "SOURCE_SIZE", "TARGET", drift.alias("DRIFT"))
    rows = rows.join(broadcast_if_small(sources), F.col("SOURCE").eqNullSafe(F.col("_of")))

    starts = F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda n: n * F.col("TOTAL") + F.col("BEFORE"))
    taken = F.filter(starts, lambda start: (F.col("SIZE") > 0) & (start + F.col("SIZE") / 2 < F.col("TARGET")))

    def when(start: Column) -> Column:
        """Solve share(t) = start / target, share(t) = t + drift * (t * t - t)."""
        share, slack = start / F.col("TARGET"), 1 - F.col("DRIFT")
        return 2 * share / (slack + F.sqrt(slack * slack + 4 * F.col("DRIFT") * share))

    return (rows.withColumn("POSITIONS", F.transform(taken, when))
            .select("ID", "SIZE", "SOURCE_SIZE", "TARGET", (F.size("POSITIONS") * F.col("SIZE")).cast("long").alias("TAKEN"),
                    "POSITIONS", "CRC", *keep)
            .orderBy(F.asc_nulls_last(F.get("POSITIONS", F.lit(0))), "ID"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          seed: int = 11) -> DataFrame:
    """The documents as trained on: in order of position, each as often as the plan uses it.

    Rows that repeat in every column are each used as planned.  Texts without words are never used,
    nor are null ones.
    """
    names, rows = docs.columns, numbered(docs)
    given = {new: f"_{names.index(old)}" for new, old in (("id_col", id_col), ("text_col", text_col), ("source_col", source_col))}
    rows = rows.withColumn("ROW", F.xxhash64(*rows.columns))
    plan = saved(mixing_plan(rows, **given, seed=seed, keep=("ROW",)), "mixing-plan")
    often = plan.groupBy("ROW").count().where("count > 1").select("ROW")
    if not often.isEmpty():  # equal rows are joined once with the uses of all of them
        often = broadcast_if_small(often)
        rows = rows.join(often, "ROW", "left_anti").unionByName(rows.join(often, "ROW", "left_semi").dropDuplicates(["ROW"]))
    uses = plan.select("ROW", "ID", F.explode("POSITIONS").alias("POSITION"))
    return rows.join(uses, "ROW").orderBy("POSITION", "ID").select(*(f"_{i}" for i in range(len(names)))).toDF(*names)
