"""Split a wide table into a star and join the star back together.

Splitting only reads the schema and yields one logical plan per table:
each dimension is the distinct rows of its columns, and the fact is the
distinct rows of the keys, pinned and unclaimed columns (identical sheet
lines count once).  Distinct compares whole rows, with null equal to null
and NaN equal to NaN.  Dimension rows repeat often and collapse before the
shuffle.  Fact rows seldom repeat, so they are shuffled first and compared
in partitions whose size doesn't depend on the input files.

Joining is an inner equi-join of the fact with each dimension on
``<DIM>ID`` where a null key matches a null key.  Dimensions are distinct
by whole row, not by key, so a key with k attribute versions yields k
joined rows per fact row; :func:`dimension_key_conflicts` finds such keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.headers import normalize_headers, quote
from starmart.operators.layout import Routing, StarSpec, check_layout, route_columns


@dataclass
class Star:
    """A fact table and its dimensions, in layout order."""

    spec: StarSpec
    fact: DataFrame
    dims: dict[str, DataFrame] = field(default_factory=dict)

    def tables(self) -> list[tuple[str, DataFrame]]:
        """Stored table names and frames: dimensions first, fact last."""
        return [(self.spec.dim_table(d), df) for d, df in self.dims.items()] + [
            (self.spec.fact_table, self.fact)]


def select_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(quote(c)) for c in columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct: nulls equal, NaN equal, text compared exactly."""
    return df.distinct()


def dealt_by_content(df: DataFrame) -> DataFrame:
    """Shuffle ``df`` so that equal rows meet; grouping by all columns then needs no further shuffle.

    It suits tables whose rows seldom repeat: grouping them before a shuffle would only fill memory.
    Numbers with a fraction are left out, since equal ones can differ in their bits.
    """
    exact = [F.col(quote(f.name)) for f in df.schema if not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    return df.repartition(*exact) if exact else df


def split_star(wide: DataFrame, spec: StarSpec, normalize: bool = True,
               validate: bool = True) -> Star:
    """Split ``wide`` by ``spec`` into a de-duplicated fact and dimensions.

    With ``normalize`` the headers are normalised first (rejecting
    collisions).  With ``validate`` the layout is checked against the
    headers before any plan is built.
    """
    raw = wide.columns
    if validate:
        check_layout(raw, spec)
    table = normalize_headers(wide) if normalize else wide
    routing = route_columns(table.columns, spec)
    return star_from_routing(table, routing)


def star_from_routing(table: DataFrame, routing: Routing) -> Star:
    dims = {d: distinct_rows(select_columns(table, cols)) for d, cols in routing.dim_columns.items()}
    fact = distinct_rows(dealt_by_content(select_columns(table, routing.fact_columns)))
    return Star(routing.spec, fact, dims)


def conformed_star(wide: DataFrame, spec: StarSpec) -> Star:
    """Split ``wide`` like :func:`split_star`, with one row per key in every dimension.

    That is the key's commonest row in ``wide``; ties go to the one that sorts first,
    nulls last.  A null key has one row without attributes.  Joining such a star never repeats a line.
    """
    star, table = split_star(wide, spec), normalize_headers(wide)
    dims = {}
    for dim, rows in star.dims.items():
        key = F.col(quote(star.spec.key_of(dim)))
        columns = [F.col(quote(c)) for c in rows.columns]
        known = table.select(*[F.when(key.isNotNull(), c).alias(name) for c, name in zip(columns, rows.columns, strict=True)])
        best = Window.partitionBy(key).orderBy(F.desc("__n"), *[c.asc_nulls_last() for c in columns])
        dims[dim] = (known.groupBy(*columns).agg(F.count("*").alias("__n"))
                     .withColumn("__r", F.row_number().over(best)).where("__r = 1").select(*columns))
    return Star(star.spec, star.fact, dims)


#: Lines without a key are dealt to so many groups, each of which meets all rows of the dimension that have none.
UNKEYED_GROUPS = 64

#: How often a joined row stands for itself, in joins with counted dimensions.
COPIES = "LINECOPIES"


def line_copies(joined: DataFrame) -> Column:
    """How many joined rows each row stands for."""
    return F.col(COPIES) if COPIES in joined.columns else F.lit(1).cast("bigint")


def join_star(star: Star, only: list[str] | None = None, counted: tuple[str, ...] = ()) -> DataFrame:
    """Join the fact to each dimension (or to ``only`` those), in layout order.

    Output: the fact's columns, then each joined dimension's non-key columns.
    The dimension key is renamed before the join, so a star split in memory
    (fact and dimensions sharing one lineage) joins as cleanly as a stored
    one.  Spark picks broadcast or sort-merge per dimension from its size;
    adaptive execution splits partitions of skewed keys.

    Dimensions with few columns are joined first, so that rows stay narrow while they are
    shuffled, and those with the most attributes, hence the most versions of a key, multiply rows last.  Every line
    without a key matches all rows without one; these lines are spread over many tasks.

    Dimensions in ``counted`` give no columns.  Where they have several rows for a key, the
    line is not repeated: the column LINECOPIES says how many rows it stands for.
    """
    names = list(star.dims) if only is None else [n for n in star.dims if n in set(only)]
    joined = star.fact
    out_cols = [F.col(quote(c)) for c in star.fact.columns]
    tables = {}
    for i, dim in enumerate(names):
        key = star.spec.key_of(dim)
        if key not in joined.columns:
            raise ValueError(f"fact has no key column {key} for dimension {dim}")
        table = star.dims[dim]
        if key not in table.columns:
            raise ValueError(f"dimension {dim} has no key column {key}")
        if dim in counted:
            table = table.groupBy(quote(key)).agg(F.count("*").alias(f"__n{i}"))
        else:
            out_cols += [F.col(quote(c)) for c in table.columns if c != key]
        tables[dim] = table
    keys = [F.col(quote(k)) for k in map(star.spec.key_of, star.dims) if k in joined.columns]
    for dim, table in sorted(tables.items(), key=lambda one: len(one[1].columns)):
        key = F.col(quote(star.spec.key_of(dim)))
        right = table.withColumnRenamed(star.spec.key_of(dim), "__key")
        same = key.eqNullSafe(F.col("__key"))
        if dim not in counted:
            groups = F.when(F.col("__key").isNull(), F.sequence(F.lit(0), F.lit(UNKEYED_GROUPS - 1))).otherwise(F.array(F.lit(0)))
            right = right.withColumn("__group", F.explode(groups))
            same &= F.when(key.isNull(), F.pmod(F.hash(*keys), F.lit(UNKEYED_GROUPS))).otherwise(0) == F.col("__group")
        joined = joined.join(right, same, "inner").drop("__key", "__group")
    if counted:
        copies = F.lit(1).cast("bigint")
        for i, dim in enumerate(names):
            copies = copies * F.col(f"__n{i}") if dim in counted else copies
        out_cols.append(copies.alias(COPIES))
    return joined.select(*out_cols)


def with_version(lines: DataFrame, star: Star, dim: str, number: str) -> DataFrame:
    """Join to each line one of its rows in ``dim``: the one that column ``number`` says, from 1.

    ``lines`` come from :func:`join_star` with ``dim`` counted.  The result has the columns of the whole join.
    """
    key, table = star.spec.key_of(dim), star.dims[dim]
    in_order = Window.partitionBy(quote(key)).orderBy(*[F.col(quote(c)) for c in table.columns])
    versions = table.withColumn("__v", F.row_number().over(in_order)).withColumnRenamed(key, "__key")
    joined = lines.join(versions, F.col(quote(key)).eqNullSafe(F.col("__key")) & (F.col(number) == F.col("__v")))
    attributes = [c for d, rows in star.dims.items() for c in rows.columns if c != star.spec.key_of(d)]
    return select_columns(joined, star.fact.columns + attributes)


def dimension_key_conflicts(star: Star) -> DataFrame:
    """Keys with two or more distinct attribute rows in their dimension.

    One row per (DIMENSION, KEYVALUE) with VERSIONS, the number of distinct
    rows; a null key is a key value.  The dimensions are already distinct,
    so this is a grouped count per dimension, combined on the map side.
    """
    parts = []
    for dim, table in star.dims.items():
        key = star.spec.key_of(dim)
        parts.append(table.groupBy(F.col(quote(key)).alias("KEYVALUE"))
                     .agg(F.count(F.lit(1)).alias("VERSIONS"))
                     .where(F.col("VERSIONS") > 1)
                     .select(F.lit(dim).alias("DIMENSION"), F.col("KEYVALUE").cast("bigint"), "VERSIONS"))
    if not parts:
        raise ValueError("the star has no dimensions")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class KeyConflictError(ValueError):
    """A dimension key carries more than one attribute row."""


def check_keys(star: Star) -> None:
    """Raise when any dimension key has several attribute rows."""
    sample = dimension_key_conflicts(star).limit(5).collect()
    if sample:
        found = ", ".join(f"{r.DIMENSION}:{r.KEYVALUE} ({r.VERSIONS} rows)" for r in sample)
        raise KeyConflictError(f"dimension keys with several attribute rows: {found}")
