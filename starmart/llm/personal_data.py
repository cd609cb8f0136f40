"""Find personal data in texts: patterns propose spans, checksums confirm them, nearby words weigh them.

Each kind has a pattern, a check of what it matched and a score of its own.
Numbers with a checksum must pass it: Luhn's for payment cards, the
remainder modulo 97 for bank accounts.  A word nearby that names the kind, such as
"phone", adds to the score.  Kinds that look like any other number, such as local
phone numbers, are only reported with such a word.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.tables import picked, slices
from starmart.session import ship_code

#: Spans with at least this score are reported.
LEAST_SCORE = 0.5

#: A fitting word within so many characters halves what the score lacks to 1.
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 15

_NOT_DIGITS = re.compile(r"[^0-9]+")
_LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def _digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def luhn(number: str) -> bool:
    """Whether the last digit fits the others: every second one from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether a bank account number fits its check digits, with letters as 10 to 35."""
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _is_address(text: str) -> bool:
    parts = (part.lstrip("0") for part in text.split("."))
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    number = _digits(text)
    return 13 <= len(number) <= 19 and luhn(number)


def _proposed(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    found = re.compile(pattern).finditer
    return lambda text: (m.span() for m in found(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ and then extended to the left.

    Trying the pattern at each character of a long text without spaces would take its length squared.
    """
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


@dataclass(frozen=True)
class Kind:
    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    words: str  #: context words, as a pattern

    def __post_init__(self) -> None:
        object.__setattr__(self, "context", re.compile(rf"(?i)(?<![^\W_])(?:{self.words})(?![^\W_])"))


#: Kinds that are reported wherever they pass their check.  Possessive repeats keep the search linear.
PLAIN = (
    Kind("email", _emails, lambda text: True, 0.9, "e-?mail|mail|contact"),
    Kind("ip", _proposed(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), _is_address, 0.6, "ip|host|address|server"),
    Kind("card", _proposed(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card, 0.6, "card|visa|mastercard|credit|debit|payment"),
    Kind("phone", _proposed(r"\+[0-9][ ().0-9-]+[0-9]"), lambda text: 9 <= len(_digits(text)) <= 15, 0.6,
         "phone|tel|telephone|call|mobile|cell|fax"),
)
#: Further kinds; what overlaps a plain one is not reported again.
FURTHER = (
    Kind("account", _proposed(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
                              r"(?![A-Za-z0-9])"), mod_97, 0.6, "iban|account|bank|bic|konto"),
    Kind("social", _proposed(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"), lambda text: True,
         0.3, "ssn|social security|taxpayer|tax id"),
    Kind("local", _proposed(r"(?<![0-9+(.-])\(?[0-9]{2,5}\)?[ /-][0-9]{3,5}(?:[ -][0-9]{2,5})?(?![0-9-])"),
         lambda text: 7 <= len(_digits(text)) <= 12, 0.3, "phone|tel|telephone|call|mobile|cell|fax"),
)


def _score(kind: Kind, text: str, start: int, end: int) -> float:
    near = f"{text[max(0, start - CONTEXT_BEFORE):start]} {text[end:end + CONTEXT_AFTER]}"
    return (1 + kind.score) / 2 if kind.context.search(near) else kind.score


def spans(text: str, least: float = LEAST_SCORE) -> list[dict]:
    """The personal data in one text, by kind as listed, then start."""
    found = [(kind, start, end) for kind in PLAIN for start, end in kind.propose(text) if kind.confirm(text[start:end])]
    taken = sorted((start, end) for _, start, end in found)
    reach = list(accumulate((end for _, end in taken), max))
    for kind in FURTHER:
        for start, end in kind.propose(text):
            before = bisect_left(taken, (end,))
            if (not before or reach[before - 1] <= start) and kind.confirm(text[start:end]):
                found.append((kind, start, end))
    scored = ({"kind": kind.name, "start": start, "end": end, "score": _score(kind, text, start, end)}
              for kind, start, end in found)
    return [span for span in scored if span["score"] >= least]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least: float = LEAST_SCORE) -> DataFrame:
    """The personal data of each text: ID and SPANS, a list of kind, start, end and score.

    Places are in code points, ends exclusive; spans are ordered by kind as
    listed, then start.  One row per row of ``docs``, repeated ids and rows included; a null id stays null.
    Null and empty texts have no spans.  Long texts are searched whole.  Other columns are left out.
    """
    ship_code(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [spans(text or "", least) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], ["ID", "SPANS"])

    rows = picked(docs, ID=id_col, TEXT=text_col)
    return rows.mapInArrow(find, f"ID {rows.schema['ID'].dataType.simpleString()}, "
                                 "SPANS array<struct<kind:string,start:int,end:int,score:double>>")
