"""Token counts and packing against the tokenizer itself and exact round trips."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from starmart.llm import lengths, packing, tokens

TEXTS = [None, "", " ", "\n", "Hello,  world!\nIt's 2024.", "ΟΔΟΣ ΣΑΣ.\tx y", "é ́a <|endoftext|>b",
         "\x1c\x85 mixed\r\nlines", "word " * 9000, "x" * 5000, "日本語のテキスト 👍🏽 ok", "Hello,  world!\nIt's 2024."]


def direct(text):
    tokenizer = Tokenizer.from_file(tokens.default_vocabulary())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_tokenizers():
    found = tokens.encoder(tokens.read_vocabulary(None)).encode(TEXTS)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [direct(t) for t in TEXTS]


def test_limit_totals_equal_a_direct_count(spark):
    docs = spark.createDataFrame([(t, "clash") for t in TEXTS], "text string, LENGTH string")
    sizes = [len(direct(t)) for t in TEXTS]
    rows = lengths.limit_totals(lengths.length_histogram(docs)).collect()
    assert {r.LENGTH for r in rows} == set(sizes)
    for r in rows:
        assert r.DOCUMENTS == sizes.count(r.LENGTH)
        assert r.LONGER == sum(s > r.LENGTH for s in sizes)
        assert abs(r.QUANTILE - sum(s <= r.LENGTH for s in sizes) / len(sizes)) < 1e-12
        assert (r.TOTAL, r.KEPT) == (sum(sizes), sum(min(s, r.LENGTH) for s in sizes))
    assert lengths.limit_totals(lengths.length_histogram(docs.limit(0))).count() == 0


def test_packed_pieces_give_back_every_document(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "no id", 1), (3, "\n", 1)],
                                 "doc_id long, text string, PIECE int")
    rows = packing.pack(packing.with_checksum(packing.cut(docs))).collect()
    for i, text in enumerate(TEXTS):
        ids = direct(text) + [1]
        own = sorted({(r.PIECE, r.START, r.LENGTH, r.IDS_CRC32) for r in rows if r.DOC == i})
        assert own == [(n, s, len(ids[s:s + 4096]), zlib.crc32(np.array(ids[s:s + 4096], "<u4").tobytes()))
                       for n, s in enumerate(range(0, len(ids), 4096))]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.SEQUENCE, r.OFFSET)):
        assert r.OFFSET == sequences.get(r.SEQUENCE, 0)
        sequences[r.SEQUENCE] = r.OFFSET + r.LENGTH
    assert max(sequences.values()) <= 4096
    assert len(sequences) == -(-sum(r.LENGTH for r in rows) // 4096)
    assert packing.pack(packing.with_checksum(packing.cut(docs.limit(0)))).count() == 0


def test_swaps_empty_a_bin_that_no_single_move_can():
    sizes = np.array([6, 3, 5, 3, 2, 1])  # bins of 9, 8 and 3 out of 10
    bins = packing.empty_by_swaps([[0, 1], [2, 3], [4, 5]], sizes, 10)
    assert len(bins) == 2 and sorted(x for b in bins for x in b) == list(range(6))
    assert all(sizes[b].sum() <= 10 for b in bins)


def test_search_never_makes_more_bins_or_overfills():
    rng = random.Random(2)
    for _ in range(60):
        sizes = np.array([rng.randint(1, 60) for _ in range(rng.randint(1, 50))])
        start = packing.best_fit(sizes, 100)
        bins = packing.empty_by_swaps([list(b) for b in start], sizes, 100)
        assert len(bins) <= len(start) and sorted(x for b in bins for x in b) == list(range(len(sizes)))
        assert all(sizes[b].sum() <= 100 for b in bins)


def test_exchanges_reach_every_document_of_a_full_bin():
    sizes = np.array([3] * 40 + [16, 4, 156, 14, 142, 17, 139, 18, 22, 116, 15, 141, 5, 152])
    bins = np.split(np.arange(len(sizes)), np.cumsum([42, 1, 2, 2, 3, 2]))
    found = packing.empty_by_swaps([b.tolist() for b in bins], sizes, 180)
    assert len(found) == 6 and sorted(x for b in found for x in b) == list(range(len(sizes)))
    assert all(sizes[b].sum() <= 180 for b in found)
