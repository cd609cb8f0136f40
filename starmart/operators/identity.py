"""Identity resolution: customer ids linked through shared name spellings.

Two ids are linked when rows of both carry the same name after trimming,
NFC normalisation and Unicode case-folding.  Groups are the connected
components of the bipartite id-name graph, labelled by their smallest id.

Each name links its ids to the smallest of them, so a name shared by very
many ids gives as many links as it has ids.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.components import connected_components
from starmart.session import ship_code


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Trim white space, NFC-normalise and case-fold; empty gives null."""
    def fold(x):
        if x is None:
            return None
        folded = unicodedata.normalize("NFC", x.strip()).casefold()
        return folded or None
    return names.map(fold)


def resolve_identities(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One row per distinct non-null id: CUSTOMERID, GROUPID."""
    ship_code(df.sparkSession)
    ids = df.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("ID")).distinct()
    edges = (df.where(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
             .select(F.col(id_col).alias("ID"), F.col(name_col).alias("RAW")).distinct()
             .select("ID", fold_name(F.col("RAW")).alias("NAME")).where(F.col("NAME").isNotNull()))
    first = edges.groupBy("NAME").agg(F.min("ID").alias("B"))
    groups = connected_components(edges.join(first, "NAME").select(F.col("ID").alias("A"), "B"))
    return ids.join(groups, ids.ID == groups.NODE, "left").select(
        F.col("ID").alias("CUSTOMERID"), F.coalesce("COMPONENT", "ID").alias("GROUPID"))
