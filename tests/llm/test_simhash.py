"""SimHash groups against a comparison of every pair of documents."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from starmart.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def sample_texts():
    rng = random.Random(5)
    words = [f"w{n}" for n in range(60)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(40, 900))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append("\t".join(base))
    return texts + [None, "", " \n", "One", "one", "two words", "a b c d", "A B\x0bC D", "é É ß " * 30]


def test_groups_equal_brute_force(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(sample_texts())]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs)
             .withColumn("fingerprint", simhash.hex_fingerprint(F.col("fingerprint"))).collect()}
    prints = {i: plain_fingerprint(text) for i, text, *_ in rows}
    components = plain_components(prints, 4)
    assert found == {i: (f"{prints[i]:016x}", components[i]) for i in prints}


@pytest.mark.parametrize("groups", [5, 6, 8])
def test_grid_join_loses_no_link(spark, groups):
    rng = random.Random(groups)
    values = set()
    for _ in range(150):
        base = rng.getrandbits(64)
        values.add(base)
        for _ in range(4):
            values.add(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 6))}))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed + signed[:50]], "fingerprint long")
    found = [tuple(r) for r in simhash.linked_fingerprints(prints, 4, groups).collect()]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    assert len(found) == len(set(found)) and set(found) == expected


def test_one_document_of_each_group_stays(spark):
    long_text = " ".join(f"word{n % 97}x{n % 13}" for n in range(800))
    rows = [(3, long_text), (1, long_text + " end"), (7, "other text of its own"), (7, "other text of its own"),
            (None, "no id"), (None, "no id either"), (None, "no id"), (9, None), (8, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == [
        (0, "no id"), (0, "no id either"), (1, long_text + " end"), (7, "other text of its own"), (8, "")]


def test_a_repeated_id_loses_only_the_text_that_has_a_near_copy(spark):
    long_text = " ".join(f"word{n % 97}x{n % 13}" for n in range(800))
    rows = [(1, long_text), (5, long_text + " end"), (5, "other text under the same id")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, long_text), (5, "other text under the same id")]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
