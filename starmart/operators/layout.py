"""The star layout: which sheet columns form which dimension.

A layout names dimensions in order, columns *listed* under a dimension
(attributes whose names do not contain the dimension name) and columns
*pinned* to the fact (names that contain a dimension name but belong to
the fact).  Routing then follows the column names:

1. Each dimension starts with its listed columns; listed columns never stay
   in the fact, even when also pinned.
2. Dimensions are visited in layout order and the remaining columns in
   sheet order.
3. A column is claimed by the first dimension whose name is a case-sensitive
   substring of it, unless the column is pinned.
4. A claimed column named exactly ``<DIM>ID`` is the key: it goes to the
   dimension and stays in the fact.  Other claimed columns leave the fact.
5. Unclaimed columns stay in the fact, in sheet order.

Layout and routing look only at names, so they run on the driver before
any job starts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.headers import header_collisions, normalize_name


@dataclass(frozen=True)
class StarSpec:
    """A star layout for one sheet.

    ``dimensions`` maps each dimension name, in order, to its listed columns;
    ``pinned`` lists columns kept in the fact.  Names are normalised like
    headers when the spec is built.
    """

    name: str
    dimensions: tuple[tuple[str, tuple[str, ...]], ...]
    pinned: tuple[str, ...] = ()

    @staticmethod
    def of(sheet: str, dimensions: dict[str, list[str]] | list[tuple[str, list[str]]],
           pinned: list[str] = ()) -> "StarSpec":
        items = dimensions.items() if isinstance(dimensions, dict) else dimensions
        dims = tuple((normalize_name(d), tuple(normalize_name(c) for c in cols)) for d, cols in items)
        return StarSpec(dataset_name(sheet), dims, tuple(normalize_name(c) for c in pinned))

    @property
    def dimension_names(self) -> list[str]:
        return [d for d, _ in self.dimensions]

    def key_of(self, dimension: str) -> str:
        return f"{dimension}ID"

    @property
    def fact_table(self) -> str:
        return f"fact_{self.name}"

    def dim_table(self, dimension: str) -> str:
        return f"dim_{dimension}"

    def without(self, *dimensions: str) -> "StarSpec":
        drop = {normalize_name(d) for d in dimensions}
        return StarSpec(self.name, tuple(d for d in self.dimensions if d[0] not in drop), self.pinned)


def dataset_name(sheet: str) -> str:
    """Stored dataset name of a sheet: upper-cased, spaces kept."""
    return sheet.upper()


def spec_from_layout(layout: DataFrame, sheet: str = "Sales") -> StarSpec:
    """Build a :class:`StarSpec` from a layout table.

    The layout table has one row per entry: ``entry_id``, ``sheet``,
    ``dimension``, ``position``, ``column_name`` and ``role`` (``dimension``,
    ``listed`` or ``pinned``).  It is a handful of rows of configuration, so
    it is read to the driver.
    """
    rows = [r.asDict() for r in layout.where(F.col("sheet") == sheet).collect()]
    return spec_from_rows(rows, sheet)


def spec_from_rows(rows: list[dict], sheet: str = "Sales") -> StarSpec:
    dims = sorted((r for r in rows if r["role"] == "dimension"),
                  key=lambda r: (r["position"] if r["position"] is not None else 1 << 30, r["entry_id"]))
    listed: dict[str, list[str]] = {normalize_name(d["dimension"]): [] for d in dims}
    for r in sorted((r for r in rows if r["role"] == "listed"), key=lambda r: r["entry_id"]):
        listed.setdefault(normalize_name(r["dimension"]), []).append(normalize_name(r["column_name"]))
    pinned = [normalize_name(r["column_name"])
              for r in sorted((r for r in rows if r["role"] == "pinned"), key=lambda r: r["entry_id"])]
    unknown_roles = sorted({r["role"] for r in rows} - {"dimension", "listed", "pinned"})
    if unknown_roles:
        raise ValueError(f"unknown layout roles: {unknown_roles}")
    return StarSpec(dataset_name(sheet), tuple((d, tuple(c)) for d, c in listed.items()), tuple(pinned))


@dataclass
class Routing:
    """Where each sheet column goes: column lists per stored table."""

    spec: StarSpec
    fact_columns: list[str]
    dim_columns: dict[str, list[str]] = field(default_factory=dict)

    def tables_of(self, column: str) -> list[str]:
        out = [self.spec.dim_table(d) for d, cols in self.dim_columns.items() if column in cols]
        if column in self.fact_columns:
            out.append(self.spec.fact_table)
        return sorted(out)


def route_columns(columns: list[str], spec: StarSpec) -> Routing:
    """Apply the routing rules to normalised column names (no checks)."""
    listed_all = {c for _, cols in spec.dimensions for c in cols}
    candidates = [c for c in columns if c not in listed_all]
    fact = list(candidates)
    claimed: set[str] = set()
    dims: dict[str, list[str]] = {}
    for dim, listed in spec.dimensions:
        members = list(listed)
        for column in candidates:
            if column in claimed or column in spec.pinned or dim not in column:
                continue
            members.append(column)
            claimed.add(column)
            if column != spec.key_of(dim):
                fact.remove(column)
        dims[dim] = members
    return Routing(spec, fact, dims)


class LayoutError(ValueError):
    """The layout cannot be applied to the sheet's headers."""


def layout_problems(raw_headers: list[str], spec: StarSpec) -> list[tuple[str, str, str]]:
    """Every problem of ``spec`` against the sheet headers, as
    ``(PROBLEM, COLUMNNAME, DETAIL)``; an empty list means the layout is valid."""
    problems: list[tuple[str, str, str]] = []
    for name, raws in header_collisions(raw_headers).items():
        problems.append(("header_collision", name, "headers " + ", ".join(repr(r) for r in raws)
                         + " normalise to the same name"))
    columns = []
    for raw in raw_headers:
        n = normalize_name(raw)
        if n not in columns:
            columns.append(n)
    owners: dict[str, list[str]] = {}
    for dim, listed in spec.dimensions:
        for c in listed:
            owners.setdefault(c, []).append(dim)
    for c, dims in owners.items():
        if len(dims) > 1:
            problems.append(("listed_twice", c, "listed under " + ", ".join(dims)))
    for c in list(owners) + list(spec.pinned):
        if c not in columns:
            role = "listed" if c in owners else "pinned"
            problems.append(("unknown_column", c, f"{role} column is not a sheet header"))
    seen_unknown = set()
    problems = [p for p in problems
                if not (p[0] == "unknown_column" and (p[1] in seen_unknown or seen_unknown.add(p[1])))]
    routing = route_columns(columns, spec)
    for dim, _ in spec.dimensions:
        key = spec.key_of(dim)
        if key not in columns:
            problems.append(("missing_key", key, f"dimension {dim} has no key column {key}"))
            continue
        reasons = []
        if key in owners:
            reasons.append("listed under " + ", ".join(owners[key]))
        if key in spec.pinned:
            reasons.append("pinned to the fact")
        if key not in routing.dim_columns.get(dim, []) or key not in routing.fact_columns:
            claimers = [d for d, cols in routing.dim_columns.items() if key in cols and d != dim]
            if claimers:
                reasons.append("claimed by earlier dimension " + ", ".join(claimers))
        if reasons:
            problems.append(("key_moved", key, f"key of {dim}: " + "; ".join(reasons)))
    return problems


def check_layout(raw_headers: list[str], spec: StarSpec) -> None:
    problems = layout_problems(raw_headers, spec)
    if problems:
        raise LayoutError("invalid star layout: " + "; ".join(f"{p}: {c} ({d})" for p, c, d in problems))


def problems_table(spark: SparkSession, raw_headers: list[str], spec: StarSpec) -> DataFrame:
    schema = T.StructType([
        T.StructField("PROBLEM", T.StringType(), False),
        T.StructField("COLUMNNAME", T.StringType(), False),
        T.StructField("DETAIL", T.StringType(), False),
    ])
    return spark.createDataFrame(layout_problems(raw_headers, spec), schema)


def routing_table(spark: SparkSession, columns: list[str], spec: StarSpec) -> DataFrame:
    """One row per normalised column: POSITION, COLUMNNAME, TABLES (ascending)."""
    routing = route_columns(columns, spec)
    schema = T.StructType([
        T.StructField("POSITION", T.IntegerType(), False),
        T.StructField("COLUMNNAME", T.StringType(), False),
        T.StructField("TABLES", T.ArrayType(T.StringType(), False), False),
    ])
    rows = [(i + 1, c, routing.tables_of(c)) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, schema)
