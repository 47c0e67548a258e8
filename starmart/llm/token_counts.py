"""Token counts of documents by rank-synchronous merging in numpy.

The pre-tokens of many documents lie in one ragged array of symbols. Each round finds the lowest-rank pair
of every pre-token and merges it in all of them at once, until no pair can merge; what is left is counted.
Each distinct pre-token is merged once per batch of documents and remembered.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.vocabulary import ByteLevelBpe, pre_tokens, read_json
from starmart.udf import ship_by_value

ship_by_value(__name__)

NO_MERGE = np.iinfo(np.int32).max
CHARACTERS_AT_ONCE = 2_000_000
WORDS_REMEMBERED = 500_000


class MergeCounter:
    """Merges the byte pairs of many pre-tokens at once, by the order of merges or by given ``ranks``."""

    def __init__(self, bpe: ByteLevelBpe, ranks: np.ndarray | None = None):
        self._size = max(bpe.ids.values()) + 1
        merges = np.array(bpe.merges, np.int64).reshape(-1, 3)
        keys = merges[:, 0] * self._size + merges[:, 1]
        order = np.argsort(keys)
        by_rank = np.arange(len(merges)) if ranks is None else ranks
        self._keys, self._ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(by_rank[order], NO_MERGE)
        self._merged = np.zeros(by_rank.max(initial=0) + 1, np.int64)
        self._merged[by_rank] = merges[:, 2]
        self._bytes = np.array([bpe.ids[bytes([b])] for b in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self._size + right
        place = np.searchsorted(self._keys, wanted)
        return np.where(self._keys[place] == wanted, self._ranks[place], NO_MERGE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Surviving symbols per word; words must not be empty."""
        result = np.zeros(len(words), np.int64)
        for done, sizes, _ in self.merge(words):
            result[done] = sizes
        return result

    def merge(self, words: list[bytes]):
        """Yield finished words as their indexes, numbers of tokens, and tokens in one array."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        left = np.arange(len(words))
        symbols = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(sizes) - 1] = True
        ranks = np.full(len(symbols), NO_MERGE, np.int64)
        inner = np.flatnonzero(~last)
        ranks[inner] = self._rank(symbols[inner], symbols[inner + 1])
        while len(left):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            going = lowest < NO_MERGE
            if not going.all():
                stay = np.repeat(going, sizes)
                yield left[~going], sizes[~going], symbols[~stay]
                symbols, last, ranks = symbols[stay], last[stay], ranks[stay]
                left, sizes, lowest = left[going], sizes[going], lowest[going]
                if not len(left):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            run_start = np.append(True, np.diff(at) != 1)  # in a run of one symbol, every other pair merges
            index = np.arange(len(at))
            at = at[(index - np.maximum.accumulate(np.where(run_start, index, 0))) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            last[at] = last[at + 1]
            gone = np.zeros(len(symbols), bool)
            gone[at + 1] = True
            sizes = sizes - np.add.reduceat(gone, np.cumsum(sizes) - sizes, dtype=np.int64)
            symbols, last, ranks = symbols[~gone], last[~gone], ranks[~gone]
            at -= np.arange(len(at))
            before = at[at > 0] - 1
            changed = np.concatenate([at, before])
            ranks[changed[last[changed]]] = NO_MERGE
            changed = changed[~last[changed]]
            ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])


def count_texts(texts: list[str], counter: MergeCounter, special: regex.Pattern | None, known: dict[str, int]) -> list[int]:
    """Tokens per text; ``special`` matches strings that are one token each; ``known`` is filled on the way."""
    split, extra = [], []
    for text in texts:
        if special and special.search(text):
            parts = special.split(text)
            split.append([word for part in parts for word in pre_tokens(part)])
            extra.append(len(parts) - 1)
        else:
            split.append(pre_tokens(text))
            extra.append(0)
    if len(known) > WORDS_REMEMBERED:
        known.clear()
    new = list(set().union(*split) - known.keys())
    known.update(zip(new, counter.count([word.encode() for word in new]).tolist()))
    return [sum(map(known.__getitem__, words)) + more for words, more in zip(split, extra)]


def chunks(texts: list[str | None]):
    """Slices of ``texts`` of about ``CHARACTERS_AT_ONCE`` characters; a longer text has its own."""
    start = total = 0
    for n, text in enumerate(texts):
        total += len(text or "")
        if total >= CHARACTERS_AT_ONCE:
            yield texts[start:n + 1]
            start, total = n + 1, 0
    yield texts[start:]


def count_tokens(docs: DataFrame, vocabulary: str | os.PathLike, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens``, the tokens of each whole text.

    ``vocabulary`` is the path of a byte-level BPE file of the ``tokenizers`` library that every executor can
    read. The strings of its special tokens count as one token. Null texts count as empty. Every row and
    every other column stays; columns already so named are replaced.
    """
    path = os.fspath(vocabulary)

    def run(batches):
        bpe = read_json(path)
        counter, known = MergeCounter(bpe), {}
        special = regex.compile("|".join(map(regex.escape, bpe.special))) if bpe.special else None
        for batch in batches:
            at = batch.schema.get_field_index("__text")
            counts = [n for part in chunks(batch.column(at).to_pylist())
                      for n in count_texts([text or "" for text in part], counter, special, known)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(counts, pa.int64())],
                                             [*batch.schema.names[:at], "n_tokens"])

    kept = docs.drop("n_bytes", "n_tokens").withColumn(
        "n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"))
    schema = kept.withColumn("n_tokens", F.lit(0).cast("long")).schema
    return kept.withColumn("__text", F.col(text_col)).mapInArrow(run, schema)
