"""The Jaccard join against a brute-force comparison of all pairs."""

import random
import re

from starmart.llm.ngram_join import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets}


def test_groups_equal_brute_force(spark):
    # Made-up texts: near copies at every distance, a shared passage, odd ones.
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    rows = []
    for base in range(12):
        text = rng.choices(words, k=rng.choice((6, 40, 150, 300)))
        for copy in range(12):
            own = list(text)
            for _ in range(copy * len(own) // 150 + copy % 2):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((len(rows), " ".join(own) + (" " + passage if base % 3 == 0 else "")))
    odd = [None, "", " \n\t", "One two", "one  TWO\n", "one two three", "É a b c d e", "é a b c d e",
           "a b c d e f", "a b c d e f", "x y z", "long " * 50_000, "w " + "long " * 40_000]
    rows += [(1000 + i, t) for i, t in enumerate(odd)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, NODE string")
    found = {r[0]: (r[1], r[2]) for r in near_duplicates(docs).collect()}
    assert found == expected(rows)


def test_no_documents_and_no_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (3, None)]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 0, 3), (4, 2, 4), (4, 2, 4), (None, 2, None)]
