"""Phrases whose words belong together, mined from sorted streams of phrase counts.

Only frequent phrases matter, and all parts of a frequent phrase are frequent. So words are counted first, then pairs
of frequent words, then longer phrases made of frequent pairs; a filter of fixed size carries the frequent words or pairs
to the tasks that read the texts. Tasks count by sorting, and Spark adds their counts up.

The frequent phrases are then kept as two streams, one sorted by their words from the first on and one from
the last. In the first stream a phrase comes right after all its beginnings, in the second after all its endings, so
one walk along each gives the counts of all left and right parts and finds phrases that an extension by one word
always accompanies. Both streams are merged at the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.token_counts import chunks
from starmart.llm.word_hashes import LOWER, collect_filter, passes, sequence_hashes
from starmart.session import stored
from starmart.udf import ship_by_value

ship_by_value(__name__)

UNKNOWN = "und"
BREAK = b"\n"
LOWER_PIECES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else b for b in LOWER)    # whatever ends a piece becomes a break
SHARES = 256            # tasks that may share the phrases of one language
COUNTS = "lang string, phrase string, size int, n long"


def split_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with a break after each piece."""
    words = []
    for piece in text.translate(LOWER_PIECES).split(BREAK):
        words += piece.split()
        words.append(BREAK)
    return words


def word_codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word as a number from 0, and the hash of every number's word; breaks have the code 0."""
    distinct = list(dict.fromkeys([BREAK, *words]))
    number = dict(zip(distinct, range(len(distinct))))
    return (np.fromiter(map(number.__getitem__, words), np.int64, len(words)),
            np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)))


def count_runs(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One start and the number of all starts for each distinct run of ``size`` codes, counted by sorting."""
    base, key = int(codes.max(initial=0)) + 1, codes[starts]
    for n in range(1, size):
        if n > 1:
            key = np.unique(key, return_inverse=True)[1]    # small numbers again, so that products fit
        key = key * base + codes[starts + n]
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    return starts[first], counts


def _count_words(words: list[bytes]):
    """``phrase, size, n`` for each word, and for the empty phrase the number of all words."""
    counts = Counter(words)
    del counts[BREAK]
    yield b"", 0, counts.total()
    for word, n in counts.items():
        yield word, 1, n


def _count_longer(sizes: range, bits: np.ndarray):
    """The same for phrases of the given sizes, if the filter holds all their parts one word shorter than the least size."""
    def count(words: list[bytes]):
        part = sizes[0] - 1
        codes, hashes = word_codes(words)
        known = passes(bits, sequence_hashes(hashes[codes], part))
        for n in range(part):
            known &= codes[n:n + len(known)] > 0
        together = known
        for size in sizes:
            together = together[:-1] & known[size - part:]
            for start, n in zip(*map(np.ndarray.tolist, count_runs(codes, np.flatnonzero(together), size))):
                yield b" ".join(words[start:start + size]), size, n
    return count


def _counter(count):
    def run(batches):
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang[lang].append(text)
            for lang, texts in by_lang.items():
                for part in chunks(texts):
                    found = list(count([word for text in part for word in split_words(text)]))
                    phrases, sizes, counts = zip(*found) if found else ((), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array(sizes, pa.int32()), pa.array(counts, pa.int64())], ["lang", "phrase", "size", "n"])
    return run


def _phrase_hashes(batches):
    for batch in batches:
        split = [phrase.encode().split(b" ") for phrase in batch.column(0).to_pylist()]
        size = len(split[0]) if split else 1    # all phrases of one filter have the same size
        flat = np.array([xxhash.xxh64_intdigest(word) for words in split for word in words], np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(sequence_hashes(flat, size)[::size].view(np.int64))], ["hash"])


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang, phrase, size, n`` for the phrases of ``lang, text`` that occur ``least`` times or more.

    The empty phrase stands for all words of a language.
    """
    def counted(count, name):
        sums = texts.mapInArrow(_counter(count), COUNTS).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
        return stored(sums.filter((F.col("size") == 0) | (F.col("n") >= least)), name)

    found = parts = counted(_count_words, "words")
    for sizes in filter(len, (range(2, min(longest, 2) + 1), range(3, longest + 1))):
        bits = collect_filter(parts.filter("size > 0").select("phrase").mapInArrow(_phrase_hashes, "hash long"), "hash")
        parts = counted(_count_longer(sizes, bits), "phrases")
        found = found.unionByName(parts)
    return found


def _walk(phrases: DataFrame, words: Column, longest: int, name: str) -> DataFrame:
    """The stream sorted by ``words``: each phrase with the counts of its first 1, 2, ... words in that order.

    A phrase follows all its beginnings, and whatever lies between them begins alike; so the count last seen for a
    size is that of the phrase's own beginning.
    """
    so_far = (Window.partitionBy("lang", F.get("__words", F.lit(0))).orderBy("__words")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    walked = phrases.withColumn("__words", words).withColumn(name, F.array(
        *[F.last(F.when(F.col("size") == size, F.col("n")), ignorenulls=True).over(so_far) for size in range(1, longest)]))
    return walked.drop("__words")


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language whose words attract each other most.

    Texts are put in lower case (A to Z) and cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at spaces
    and tabs. A phrase has 2 to ``longest`` words of one piece and occurs ``a`` times, at least ``least``. Of all ways to cut
    it in two, the one where its parts, occurring ``l`` and ``r`` times, meet by chance most easily gives the score
    ``1000 a n / (l r)``, rounded down; ``n`` is the number of words in the language. A phrase that only ever occurs
    inside one longer phrase is left out. Null texts count as empty, a null language as ``und``. Repeated rows count
    each time. Without frequent phrases there are no rows. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"))
    counts = frequent_phrases(texts, least, longest)
    words = F.split("phrase", " ")
    phrases = counts.filter("size > 0")
    lefts = _walk(phrases, words, longest, "lefts").filter("size > 1")
    rights = _walk(phrases, F.reverse(words), longest, "rights").filter("size > 1")

    def inside(stream: DataFrame, parts: str, start: Column) -> DataFrame:
        """Phrases that the stream's phrases hold and that occur nowhere else."""
        always = (F.col("size") > 2) & (F.get(parts, F.col("size") - 2) == F.col("n"))
        return stream.filter(always).select("lang", F.array_join(F.slice(words, start, F.col("size") - 1), " ").alias("phrase"))

    covered = inside(lefts, "lefts", F.lit(1)).unionByName(inside(rights, "rights", F.lit(2)))
    # a language is dealt over many tasks, as one of them may hold most phrases
    totals = counts.filter("size = 0").select("lang", F.col("n").alias("total"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    both = (lefts.join(rights.select("lang", "phrase", "rights").hint("merge"), ["lang", "phrase"])
            .join(covered.hint("merge"), ["lang", "phrase"], "left_anti")
            .withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).join(totals, ["lang", "share"]))

    def cut(k: Column) -> Column:
        left, right = F.get("lefts", k - 1), F.get("rights", F.col("size") - k - 1)
        together = (F.col("n") * 1000).cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)")
        apart = left.cast("decimal(19,0)") * right.cast("decimal(19,0)")
        return F.struct(F.call_function("div", together, apart).alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    scored = both.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut)))
    for group in (["lang", "share"], ["lang"]):     # the best of each share first, so that few phrases meet in one task
        best_first = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
        scored = scored.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    return (scored
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
                    F.col("total").alias("n"), "cut.score"))
