"""Personal data finder.  All addresses and numbers are made up for these tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import personal_data
from starmart.llm.personal_data import luhn, mod_97, spans


def plain(text):
    """The plain kinds by their patterns as usually written."""
    def digits(x):
        return re.sub(r"[^0-9]", "", x)
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    )
    return [(kind, *m.span()) for kind, pattern, fits in kinds for m in re.finditer(pattern, text) if fits(m[0])]


def found(text, kinds=("email", "ip", "card", "phone")):
    return [(s["kind"], s["start"], s["end"]) for s in spans(text) if s["kind"] in kinds]


@settings(max_examples=3000, deadline=None)
@given(st.text(alphabet="ab.@+-_% 0123459()\nßé", max_size=60))
def test_plain_kinds_equal_their_patterns(text):
    assert found(text) == plain(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a@b.c", "@", "x.y@z-1.org", "4929 3483 8514 6306", "4929348385146306", "+1 (487) 555-7209", "1.2.3.4",
                                 "300.1.1.1", "0001.2.3.04", " ", ".", "-", "7", "é", "😀"]), max_size=12))
def test_joined_pieces_equal_their_patterns(pieces):
    assert found("".join(pieces)) == plain("".join(pieces))


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("GB82 WEST 1234 5698 7654 32") and not mod_97("GB82 WEST 1234 5698 7654 33")


def test_context_decides_on_unclear_numbers():
    assert found("Call me: phone 555 123 4567.", ("local",)) == [("local", 15, 27)]
    assert found("Lot 555 123 4567 was sold.", ("local",)) == []
    assert found("SSN 123-45-6789", ("social",)) and not found("Part 123-45-6789", ("social",))
    assert found("Pay to GB82 WEST 1234 5698 7654 32 now", ("account",)) == [("account", 7, 34)]
    assert not found("Pay to GB82 WEST 1234 5698 7654 33 now", ("account",))
    near, far = spans("phone +1 (487) 555-7209"), spans("+1 (487) 555-7209")
    assert near[0]["score"] > far[0]["score"] >= personal_data.LEAST_SCORE


def test_further_kinds_do_not_repeat_plain_ones():
    assert [s["kind"] for s in spans("phone +1 (487) 555-7209")] == ["phone"]


def test_long_texts_take_time_in_proportion():
    for text in ("a" * 2_000_000, "1" * 2_000_000, "999." * 500_000, " @b.c" * 500_000, "+1" + "(" * 2_000_000, "1 " * 1_000_000, "A@" * 1_000_000):
        assert spans(text) == []
    assert len(spans("me@mail.example " * 100_000)) == 100_000


def test_table_rows_are_kept(spark):
    rows = [(1, "me@mail.example", "x"), (1, "me@mail.example", "x"), (2, None, "x"), (3, "", None), (None, "😀 10.0.0.1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SPANS string")
    out = personal_data.find_personal_data(docs).collect()
    got = sorted((str(r.ID), [(s.kind, s.start, s.end) for s in r.SPANS]) for r in out)
    assert got == [("1", [("email", 0, 15)])] * 2 + [("2", []), ("3", []), ("None", [("ip", 2, 10)])]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
