"""Shared passages against a search for every window in every document."""

import random
import re

from starmart.llm import benchmark_overlap


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def split(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))


def plain_result(docs, items):
    result = []
    for doc_id, text in docs:
        words, hits, ids = split(text), set(), set()
        for item_id, item in items:
            parts = split(item)
            size = min(10, len(parts))
            windows = {tuple(parts[n:n + size]) for n in range(len(parts) - size + 1)} if parts else set()
            at = [n for n in range(len(words) - size + 1) if tuple(words[n:n + size]) in windows] if parts else []
            hits.update(place for n in at for place in range(n, n + size))
            if at and item_id is not None:
                ids.add(item_id)
        result.append((doc_id, len(words), sorted(hits), sorted(ids)))
    return sorted(result, key=repr)


def found(spark, docs, items):
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in docs], "doc_id long, text string, row int, windows string")
    items = spark.createDataFrame([(i, t, "clash") for i, t in items], "item_id long, text string, print string")
    rows = benchmark_overlap.find_passages(docs, items).collect()
    return sorted(((r.doc_id, r.n_words, r.hits, sorted(r["items"])) for r in rows), key=repr)


def test_passages_equal_a_search_for_every_window(spark):
    rng = random.Random(4)
    vocabulary = ["a", "b", "The", "the", "été", "x9", "日本", "Word"]

    def text(words):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-_"]) for _ in range(words))

    items = [(n, text(rng.choice([10, 11, 14, 40]))) for n in range(12)]
    items += [(20, text(9)), (21, text(6)), (22, "rare phrase"), (23, "unicum"), (24, None), (25, ""), (26, " .,"),
              (3, text(12)), (None, text(12)), (27, items[0][1])]
    docs = [(n, text(rng.choice([3, 9, 10, 60, 300]))) for n in range(60)]
    docs += [(100 + n, text(20) + (item or "").upper() + " " + text(5)) for n, (_, item) in enumerate(items)]
    docs += [(200, None), (201, ""), (202, "... \x00"), (203, "RARE, phrase unicum"), (203, "other text"), (0, docs[0][1])]
    docs += [(204, "one two " * 60_000 + items[1][1])]
    expected = plain_result(docs, items)
    assert found(spark, docs, items) == expected
    assert any(hits for _, _, hits, _ in expected) and not all(hits for _, _, hits, _ in expected)


def test_empty_tables(spark):
    assert found(spark, [(1, "a b c")], []) == [(1, 3, [], [])]
    assert found(spark, [], [(1, "a b c")]) == []
