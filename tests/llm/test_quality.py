"""Quality measures against plain Python, and thresholds that follow each source."""

import random
import re

from starmart.llm import quality


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "bé", "c#", "日", " ", " ", " ", "\n", "\t", "\x0b", " ", "<|>"], k=rng.randint(0, 150)))
             for _ in range(150)] + [None, "", "\n\n", "a a a a a", "x y z", "x y z x y z", "l\r\nl\r\nl"]
    rows = [(n, text, "clash") for n, text in enumerate(texts)]
    found = quality.measure(spark.createDataFrame(rows, "doc_id int, text string, kept string"))
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found.collect()} == {
        n: plain_measures(text) for n, text, _ in rows}


def test_thresholds_follow_the_source(spark):
    rng = random.Random(3)

    def text(marked):  # a source of tables, where every fifth word is a bar, next to one of prose
        return " ".join("|" if marked and n % 5 == 0 else f"word{rng.randrange(10**6)}" for n in range(80))

    rows = [(n, text(n % 2), "en" if n % 3 else None, "tables" if n % 2 else "prose") for n in range(1400)]
    rows += [(5000, text(True), "en", "prose"), (5001, text(True).replace("|", "||||||"), "en", "prose"),
             (5002, "too short", "en", "prose"), (5003, None, None, None)]
    found = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(
        spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert len(found) == len(rows)
    assert all(found[n] == (False, True) for n in range(1400))
    assert found[5001] == (False, False) and found[5002] == (True, False) and found[5003] == (True, False)


def test_small_sources_are_judged_by_their_own_spread(spark):
    rng = random.Random(7)

    def text(marked):
        return " ".join("||" if marked and n % 5 == 0 else f"word{rng.randrange(10**6)}" for n in range(80))

    rows = [(n, text(n < 199), "en", "code" if n < 199 else "prose") for n in range(1500)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    assert found.filter("NOT kept").count() == 0


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id int, text string, lang string, source string")
    assert quality.judge(empty).count() == 0
