"""Header normalisation: delete U+0020 spaces, then upper-case.

Sheet exports carry headers such as ``Order Date``; the star model works on
``ORDERDATE``.  Only the plain space character is removed; tabs,
underscores, dots and every other character stay, so ``unit_price`` becomes
``UNIT_PRICE`` and ``a.b`` becomes ``A.B``.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def normalize_name(name: str) -> str:
    """``Order  Date`` -> ``ORDERDATE``: delete spaces, upper-case by Unicode rules."""
    return name.replace(" ", "").upper()


def quote(name: str) -> str:
    """Back-quote a column name so dots and other characters stay literal."""
    return "`" + name.replace("`", "``") + "`"


def header_collisions(names: list[str]) -> "OrderedDict[str, list[str]]":
    """Normalised names shared by two or more raw names, raw names in order."""
    groups: "OrderedDict[str, list[str]]" = OrderedDict()
    for raw in names:
        groups.setdefault(normalize_name(raw), []).append(raw)
    return OrderedDict((k, v) for k, v in groups.items() if len(v) > 1)


class HeaderCollisionError(ValueError):
    """Two raw headers normalise to the same name."""


def check_headers(names: list[str]) -> None:
    collisions = header_collisions(names)
    if collisions:
        detail = "; ".join(f"{', '.join(repr(r) for r in raws)} -> {name!r}"
                           for name, raws in collisions.items())
        raise HeaderCollisionError(f"headers normalise to the same name: {detail}")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; raise on collisions.

    Only the schema changes, so this costs nothing at run time.
    """
    check_headers(df.columns)
    return df.toDF(*[normalize_name(c) for c in df.columns])


def header_table(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column: POSITION, RAWNAME, NAME (raises on collisions)."""
    check_headers(names)
    schema = T.StructType([
        T.StructField("POSITION", T.IntegerType(), False),
        T.StructField("RAWNAME", T.StringType(), False),
        T.StructField("NAME", T.StringType(), False),
    ])
    rows = [(i + 1, raw, normalize_name(raw)) for i, raw in enumerate(names)]
    return spark.createDataFrame(rows, schema)


def header_collision_table(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per shared normalised NAME with its RAWNAMES in sheet order."""
    schema = T.StructType([
        T.StructField("NAME", T.StringType(), False),
        T.StructField("RAWNAMES", T.ArrayType(T.StringType(), False), False),
    ])
    rows = [(name, raws) for name, raws in header_collisions(names).items()]
    return spark.createDataFrame(rows, schema)
