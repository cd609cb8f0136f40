"""Find secrets in texts: known forms, and runs of characters that look random."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import numbered
from starmart.session import saved

#: Known forms: kind, pattern, the part that counts and its smallest length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "$2", 6),
    ("access", r"AKIA[A-Z0-9]{16,}", "$0", 20),
    ("hex", r"[0-9a-f]{24,}", "$0", 24),
)
#: Runs that may be random.  What an assignment holds is passed over, so it isn't found again.
RUN = FORMS[0][1] + r"|((?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,})"
#: Runs that belong to a known form.
KNOWN_RUN = r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}|(?i)(password|passwd|secret|token|api_?key)$"

#: Inferred encodings: what a run looks like, its alphabet in order, how many letters of each class
#: follow each other there, and the class of which words are made.
ENCODINGS = (
    (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef", (10, 6), 1),
    (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF", (10, 6), 1),
    (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (26, 6), 0),
    (r"^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz", (10, 26), 1),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+$",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", (26, 26, 10, 2), 1),
)

#: Of the runs set aside as not random, at most this share may be random after all.
FALSE_DISCOVERIES = 0.05

#: Private characters that mark matches while they are measured.
_OPEN, _PART, _CLOSE, _OTHER = "\ue000", "\ue001", "\ue002", "\ue003"


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The sum or maximum up to each place, by combining ever wider neighbours: n log n steps for n numbers."""
    def widen(sums: Column, power: Column) -> Column:
        apart = F.least(F.pow(F.lit(2.0), power).cast("int"), F.size(sums))
        earlier = F.concat(F.array_repeat(F.lit(0), apart), F.slice(sums, F.lit(1), F.size(sums) - apart))
        return F.zip_with(sums, earlier, combine)

    powers = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers).cast("double"))).cast("int"))
    return F.aggregate(powers, numbers, widen)


def _matches(text: str, pattern: str, part: str, least: int) -> Column:
    """Non-overlapping matches whose ``part`` has ``least`` characters, as structs of start, end and that part.

    Places are in code points.
    """
    marked = F.regexp_replace(text, pattern, f"{_OPEN}$0{_PART}{part}{_CLOSE}")
    pieces = F.split(marked, _OPEN)
    nothing = F.expr("CAST(array() AS array<struct<s:int,e:int,v:string>>)")

    def measure(piece: Column) -> Column:
        match, value, rest = (F.split(piece, f"[{_PART}{_CLOSE}]")[i] for i in range(3))
        return F.struct(F.length(match).alias("match"), value.alias("v"), F.length(rest).alias("rest"))

    def place(given: Column) -> Column:
        ends = _running(F.transform(given["pieces"], lambda x: x["match"] + x["rest"]), lambda a, b: a + b)
        return F.zip_with(given["pieces"], ends, lambda x, end: F.struct(
            (given["at"] + end - x["rest"] - x["match"]).alias("s"), (given["at"] + end - x["rest"]).alias("e"), x["v"].alias("v")))

    measured = F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), measure)
    given = F.array(F.struct(F.length(pieces[0]).alias("at"), measured.alias("pieces")))
    found = F.filter(F.transform(given, place)[0], lambda x: F.length(x["v"]) >= least)
    return F.when(F.size(pieces) > 1, found).otherwise(nothing)


def _known_form(rank: int, kind: str, pattern: str, part: str, least: int) -> Column:
    return F.transform(_matches("_clean", pattern, part, least), lambda x: F.struct(
        x["s"].alias("start"), F.lit(rank).alias("rank"), x["e"].alias("end"), F.lit(kind).alias("kind")))


def _tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (error below 0.003)."""
    size = F.abs(z)
    upper = F.exp(-0.717 * size - 0.416 * size * size) / 2
    return F.when(z > 0, upper).otherwise(1 - upper)


def _chi_squared(value: Column, free: Column) -> Column:
    """Chance of a greater chi-squared ``value`` with ``free`` degrees of freedom."""
    return _tail((F.pow(value / free, F.lit(1 / 3)) - 1 + 2 / (9 * free)) / F.sqrt(2 / (9 * free)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _neighbours(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    size = F.size(values)
    return F.zip_with(F.slice(values, F.lit(2), size - 1), F.slice(values, F.lit(1), size - 1), combine)


def _chance_if_random(run: Column) -> Column:
    """How likely the run's worst test result is if its characters are random; null without an encoding.

    Four tests by the inferred encoding: chi-squared for a uniform alphabet and for the
    share of its classes (capitals, small letters, digits, symbols), the length of runs of small letters
    (by how many follow another), and the correlation of neighbours.  Names such as ``getOrder2017``
    have too many small letters in too long runs.
    """
    encoding = F.lit(None)
    for looks, letters, classes, word in reversed(ENCODINGS):
        ends = [sum(classes[:i + 1]) for i in range(len(classes))]
        chance = [c / len(letters) for c in classes]
        own = chance[word]
        given = F.struct(F.lit(letters).alias("letters"), F.array(*map(F.lit, ends)).alias("ends"),
                         F.array(*map(F.lit, chance)).alias("chance"), F.lit(word).alias("word"),
                         F.lit(own ** 2).alias("pair"), F.lit(1 + 2 * own - 3 * own ** 2).alias("spread"))
        encoding = F.when(run.rlike(looks), given).otherwise(encoding)

    def tests(x: Column) -> Column:
        codes, size = x["codes"], F.length(x["e"]["letters"]).cast("double")
        n = F.size(codes).cast("double")
        squares = _sum(F.transform(F.array_distinct(codes), lambda code: F.pow(
            F.size(F.filter(codes, lambda c: c == code)).cast("double"), F.lit(2.0))))
        uniform = _chi_squared(squares * size / n - n, size - 1)

        classes = F.transform(codes, lambda c: F.size(F.filter(x["e"]["ends"], lambda end: end < c)))
        seen = F.transform(x["e"]["chance"], lambda c, i: F.pow(
            F.size(F.filter(classes, lambda own: own == i)).cast("double"), F.lit(2.0)) / c)
        shares = _chi_squared(F.greatest(_sum(seen) / n - n, F.lit(0.0)), F.size(seen) - F.lit(1.0))
        pairs = _sum(_neighbours(classes, lambda a, b: ((a == x["e"]["word"]) & (b == x["e"]["word"])).cast("double")))
        # Square roots of counts are near normal even for few pairs.
        runs = _tail(2 * (F.sqrt(pairs + 0.375) - F.sqrt((n - 1) * x["e"]["pair"] + 0.375)) / F.sqrt(x["e"]["spread"]))

        off = F.transform(codes, lambda c: c - (size + 1) / 2)
        power, product = _sum(F.transform(off, lambda c: c * c)), _sum(_neighbours(off, lambda a, b: a * b))
        serial = 2 * _tail(F.abs(product / F.greatest(power, F.lit(1e-9))) * F.sqrt(n))
        return F.least(F.lit(1.0), 4 * F.least(uniform, shares, runs, serial))

    codes = F.transform(F.split(F.translate(run, "-_", "+/"), ""), lambda c: F.instr(encoding["letters"], c).cast("double"))
    return F.when(encoding.isNotNull(), F.transform(F.array(F.struct(codes.alias("codes"), encoding.alias("e"))), tests)[0])


def find_secrets(docs: DataFrame, text_col: str = "text", spans_col: str = "SPANS") -> DataFrame:
    """Add ``spans_col``, the secrets of each text: kind, start and end in code points (end exclusive).

    Kinds are the known forms and ``random``: runs of at least 20 characters
    whose encoding can be inferred and which the randomness tests don't
    tell from random ones.  The limit of the tests is set per length (by powers of
    two) over all documents, so that few random runs are set aside by mistake.
    Random runs that belong to a known form are not reported again.

    Spans are ordered by start, then kind as listed.  Null and empty texts have none.
    All columns and rows are kept; a table that has a column ``spans_col`` needs another name for it.
    """
    columns = docs.columns
    docs = numbered(docs)
    clean = F.translate(F.coalesce(F.col(f"_{columns.index(text_col)}"), F.lit("")), _OPEN + _PART + _CLOSE, _OTHER * 3)
    found = docs.withColumn("_clean", clean)
    known = F.array_sort(F.concat(*(_known_form(rank, kind, *form) for rank, (kind, *form) in enumerate(FORMS))))
    runs = F.filter(_matches("_clean", RUN, "$3", 20), lambda x: ~x["v"].rlike(KNOWN_RUN))
    tested = F.transform(runs, lambda x: F.struct(
        x["s"].alias("start"), F.lit(len(FORMS)).alias("rank"), x["e"].alias("end"), F.lit("random").alias("kind"),
        F.floor(F.log2(F.length(x["v"]).cast("double"))).cast("int").alias("lengths"),
        F.floor(-10 * F.log10(F.greatest(_chance_if_random(x["v"]), F.lit(1e-30)))).cast("int").alias("odds")))
    found = saved(found.select(*docs.columns, known.alias("_known"), F.filter(tested, lambda x: x["odds"].isNotNull()).alias("_runs")),
                  "secrets")

    limits = {r.lengths: r.odds for r in _odds_of_chance(found).collect()}  # one row per power of two
    limit = F.create_map(*(F.lit(x) for pair in (limits or {-1: 0}).items() for x in pair))
    random = F.transform(
        F.filter("_runs", lambda x: x["odds"] < F.coalesce(F.element_at(limit, x["lengths"]), F.lit(1 << 30))),
        lambda x: F.struct(x["start"], x["rank"], x["end"], x["kind"]))
    spans = F.transform(F.array_sort(F.concat("_known", random)),
                        lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return found.select(*docs.columns, spans.alias(spans_col)).toDF(*columns, spans_col)


def _odds_of_chance(found: DataFrame) -> DataFrame:
    """The odds (tenths of a decade) from which on runs of a length count as not random.

    This is the Benjamini-Hochberg rule on a histogram of the odds.
    """
    by_odds = Window.partitionBy("lengths").orderBy(F.desc("odds"))
    counts = (found.select(F.explode("_runs").alias("r")).groupBy("r.lengths", "r.odds").agg(F.count("*").alias("n"))
              .withColumn("rarer", F.sum("n").over(by_odds)).withColumn("all", F.sum("n").over(Window.partitionBy("lengths"))))
    chance = F.pow(F.lit(10.0), -F.col("odds") / 10)
    return counts.where(chance <= FALSE_DISCOVERIES * F.col("rarer") / F.col("all")).groupBy("lengths").agg(
        F.min("odds").alias("odds"))


def redact(found: DataFrame, text_col: str = "text", mark: str = "[secret]", spans_col: str = "SPANS") -> DataFrame:
    """Replace the secrets of each text by ``mark`` and drop ``spans_col``.

    Overlapping spans become one mark.  Texts without spans, null ones included, stay as they are.
    """
    columns = found.columns
    at, text, spans = columns.index(text_col), F.col(f"_{columns.index(text_col)}"), F.col(f"_{columns.index(spans_col)}")
    found = numbered(found)

    def cut(given: Column) -> Column:
        """The text before each span, from where those before it end, and a mark."""
        spans, ends = given["spans"], given["ends"]
        return F.transform(spans, lambda x, i: F.when(i == 0, F.concat(F.substring(text, F.lit(1), x["start"]), F.lit(mark))).when(
            x["start"] >= F.get(ends, i - 1), F.concat(F.substring(text, F.get(ends, i - 1) + 1, x["start"] - F.get(ends, i - 1)), F.lit(mark)))
            .otherwise(F.lit("")))

    last = F.array_max(F.transform(spans, lambda x: x["end"]))
    ends = _running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
    pieces = F.transform(F.array(F.struct(spans.alias("spans"), ends.alias("ends"))), cut)[0]
    masked = F.concat(F.array_join(pieces, ""), F.substring(text, last + 1, F.length(text)))
    kept = [F.when(F.size(spans) > 0, masked).otherwise(text).alias(text_col) if i == at else F.col(f"_{i}").alias(c)
            for i, c in enumerate(columns) if c != spans_col]
    return found.select(*kept)
