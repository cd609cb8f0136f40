"""Date columns: find them by name, classify text layouts, parse them.

Any column whose (normalised) name contains ``DATE`` holds dates.  Stored
sheets keep delivery dates as text in two layouts, ISO ``2017-03-04`` and
month-first ``3/4/2017`` with an optional ``H:mm`` or ``H:mm:ss`` time.
Parsing uses these explicit patterns only and never applies a time zone;
blank text is null and any other text fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.headers import quote

# Text layouts of date cells, as regular expressions over the whole value.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
US_DATETIME_MINUTES = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
US_DATETIME_SECONDS = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"

#: Nothing but white space of any script.
BLANK = r"(?U)^\s*\z"

#: Layout names reported by :func:`date_layout`.
LAYOUTS = ("null", "blank", "iso_date", "us_date", "us_datetime", "other")


def date_columns(columns: list[str], exclude: tuple[str, ...] = ()) -> list[str]:
    """Columns whose name contains ``DATE`` (case-sensitive), minus ``exclude``."""
    return [c for c in columns if "DATE" in c and c not in exclude]


def date_layout(col: Column) -> Column:
    """Name of the text layout of each value (see :data:`LAYOUTS`)."""
    return (F.when(col.isNull(), F.lit("null"))
            .when(col.rlike(BLANK), F.lit("blank"))
            .when(col.rlike(ISO_DATE), F.lit("iso_date"))
            .when(col.rlike(US_DATE), F.lit("us_date"))
            .when(col.rlike(US_DATETIME_MINUTES) | col.rlike(US_DATETIME_SECONDS), F.lit("us_datetime"))
            .otherwise(F.lit("other")))


def parse_date_text(col: Column, name: str = "value") -> Column:
    """Parse date text to ``timestamp_ntz``; blank gives null, other text fails."""
    blank = col.rlike(BLANK)
    return (F.when(col.isNull() | blank, F.lit(None).cast("timestamp_ntz"))
            .when(col.rlike(ISO_DATE), F.to_timestamp_ntz(col, F.lit("yyyy-MM-dd")))
            .when(col.rlike(US_DATE), F.to_timestamp_ntz(col, F.lit("M/d/yyyy")))
            .when(col.rlike(US_DATETIME_MINUTES), F.to_timestamp_ntz(col, F.lit("M/d/yyyy H:mm")))
            .when(col.rlike(US_DATETIME_SECONDS), F.to_timestamp_ntz(col, F.lit("M/d/yyyy H:mm:ss")))
            .otherwise(F.raise_error(F.concat(F.lit(f"unparseable date in {name}: '"), col, F.lit("'")))
                       .cast("timestamp_ntz")))


def unreadable_date(col: Column) -> Column:
    """True for text that :func:`parse_date_text` fails on, days that don't exist included."""
    layouts = {ISO_DATE: "yyyy-MM-dd", US_DATE: "M/d/yyyy", US_DATETIME_MINUTES: "M/d/yyyy H:mm",
               US_DATETIME_SECONDS: "M/d/yyyy H:mm:ss"}
    readable = col.isNull() | col.rlike(BLANK)
    for layout, pattern in layouts.items():
        readable = readable | (col.rlike(layout) & F.try_to_timestamp(col, F.lit(pattern)).isNotNull())
    return ~F.coalesce(readable, F.lit(False))


def to_timestamp_column(df: DataFrame, name: str) -> Column:
    """Expression turning column ``name`` of ``df`` into ``timestamp_ntz``."""
    dtype = df.schema[name].dataType
    col = F.col(quote(name))
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, (T.TimestampType, T.DateType)):
        return col.cast("timestamp_ntz")
    if isinstance(dtype, T.StringType):
        return parse_date_text(col, name)
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("timestamp_ntz")
    raise TypeError(f"column {name!r} of type {dtype.simpleString()} cannot hold dates; "
                    "exclude it or rename it")


def convert_date_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Turn every column whose name contains ``DATE`` into ``timestamp_ntz``.

    Other columns and the column order are unchanged.  The conversion is a
    projection, so a query that never reads a date column never parses it.
    """
    targets = set(date_columns(df.columns, exclude))
    if not targets:
        return df
    return df.select(*[
        to_timestamp_column(df, c).alias(c) if c in targets else F.col(quote(c))
        for c in df.columns
    ])
