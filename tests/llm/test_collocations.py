"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

from starmart.llm import collocations


def plain_result(docs, least, top):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if c < "\x7f" else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[n:n + size]) for n in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] <= a}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def test_collocations_equal_counts_of_every_phrase(spark, monkeypatch):
    monkeypatch.setattr(collocations, "chunks", lambda texts: [texts[:7], texts[7:]])
    rng = random.Random(5)
    phrases = ["new york city", "New York", "of the", "the", "a b c d e f", "été \x1c zz", "rare%d", "x", "x x x", "日本 語"]
    docs = []
    for n in range(120):
        text = "".join((p % rng.randrange(1000) if "%" in p else p) + rng.choice([" ", " ", "\t ", ", ", "\n", ".", "\r\n"])
                       for p in rng.choices(phrases, k=rng.choice([0, 3, 40])))
        docs.append((rng.choice(["en", "en", "de", None, "und"]), text))
    docs += [("en", None), (None, ""), ("fr", "only once"), docs[5], ("en", "the long text " * 20_000)]
    table = spark.createDataFrame([(n, lang, text, 1) for n, (lang, text) in enumerate(docs)], "doc_id int, lang string, text string, size int")
    found = collocations.find_collocations(table, least=10, top=12)
    expected = plain_result(docs, 10, 12)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 20


def test_empty_table(spark):
    table = spark.createDataFrame([], "lang string, text string")
    assert collocations.find_collocations(table).count() == 0
