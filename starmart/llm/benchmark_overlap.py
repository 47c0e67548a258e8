"""Passages of benchmark items in documents, found by winnowing.

Of the hashes of all 5-word runs inside a window of words, the smallest is the window's fingerprint. Equal windows
have equal fingerprints, so every passage as long as a window is found through one of them, and neighbouring
windows mostly share theirs. Documents look their fingerprints up in a small filter of the items' fingerprints
while they are read; only windows that pass are joined with the items, by fingerprint and by their very words, so
a hit is never a mere hash collision. Overlapping hits then extend to the whole shared passage.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.token_counts import chunks
from starmart.llm.word_hashes import LOWER, WordHashes, collect_filter, passes, sequence_hashes
from starmart.session import stored
from starmart.udf import ship_by_value

ship_by_value(__name__)

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
RUN = 5     # words of the runs that fingerprints are taken from


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """The smallest run hash inside each window of ``size`` neighbours in an array of word hashes."""
    runs = sequence_hashes(words, min(size, RUN))
    windows = max(0, len(words) - size + 1)
    return np.minimum.reduce([runs[n:n + windows] for n in range(size - min(size, RUN) + 1)])


def _item_windows(window: int):
    def run(batches):
        known = WordHashes()
        for batch in batches:
            rows, prints, sizes, texts = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                words = WORD.findall((text or b"").translate(LOWER))
                if not words:
                    continue
                size = min(window, len(words))
                found = fingerprints(known.of(words), size)
                rows += [row] * len(found)
                sizes += [size] * len(found)
                prints.append(found.view(np.int64))
                texts += [b" ".join(words[n:n + size]) for n in range(len(found))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(np.concatenate([np.array([], np.int64), *prints])),
                 pa.array(sizes, pa.int32()), pa.array(texts, pa.binary())], ["item", "print", "size", "words"])
    return run


def _document_windows(sizes: list[int], bits: np.ndarray):
    kind = pa.list_(pa.struct([("print", pa.int64()), ("size", pa.int32()), ("words", pa.binary()), ("starts", pa.list_(pa.int32()))]))

    def run(batches):
        known = WordHashes()
        for batch in batches:
            counts, windows = [], []
            for part in chunks(batch.column(1).to_pylist()):
                split = [WORD.findall((text or b"").translate(LOWER)) for text in part]
                lengths = np.array([len(words) for words in split], np.int64)
                flat, first = list(chain.from_iterable(split)), np.cumsum(lengths) - lengths
                hashes, text_of = known.of(flat), np.repeat(np.arange(len(split)), lengths)
                found = [defaultdict(list) for _ in split]
                for size in sizes:
                    prints = fingerprints(hashes, size)
                    inside = text_of[:len(prints)] == text_of[len(text_of) - len(prints):]
                    for at in np.flatnonzero(inside & passes(bits, prints)).tolist():
                        text = int(text_of[at])
                        found[text][int(prints[at].view(np.int64)), size, b" ".join(flat[at:at + size])].append(at - int(first[text]))
                counts += lengths.tolist()
                windows += [[{"print": p, "size": size, "words": words, "starts": starts}
                             for (p, size, words), starts in of_text.items()] for of_text in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(windows, kind)],
                                             ["id", "n_words", "windows"])
    return run


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, hits, items`` per row of ``docs``.

    Words are runs of ASCII letters, digits and all other characters beyond ASCII; A to Z count as lower case.
    ``hits`` lists the places, from 0, of words inside a run of ``window`` words that an item holds too; an item with
    fewer words counts whole. ``items`` lists the ids of those items, each once. Null and empty texts have no words
    and no hits, and items without words are never found. A repeated document row gives a repeated result; items that share
    an id count as one, and an item without an id marks words but is not listed. Other columns are ignored.
    """
    kind = items.schema[item_col].dataType.simpleString()
    known = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").cast("binary").alias("text"))
                   .mapInArrow(_item_windows(window), f"item {kind}, print long, size int, words binary"), "item_windows")
    sizes = sorted(row["size"] for row in known.select("size").distinct().collect())  # at most `window` numbers
    bits = collect_filter(known, "print")

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    scanned = stored(rows.mapInArrow(
        _document_windows(sizes, bits), f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
        "windows array<struct<print:long,size:int,words:binary,starts:array<int>>>")
        .withColumn("row", F.monotonically_increasing_id()), "document_windows")
    holders = known.groupBy("print", "words").agg(F.collect_set("item").alias("items"))
    found = (scanned.select("row", F.explode("windows").alias("w")).select("row", "w.*").join(holders, ["print", "words"])
             .withColumn("places", F.flatten(F.transform("starts", lambda s: F.sequence(s, s + F.col("size") - 1))))
             .groupBy("row").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("hits"),
                                 F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
    none = [F.coalesce(F.col(name), F.array().cast(found.schema[name].dataType)).alias(name) for name in ("hits", "items")]
    return scanned.select("row", "id", "n_words").join(found, "row", "left").select(F.col("id").alias(id_col), "n_words", *none)
