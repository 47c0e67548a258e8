"""Packing tokenised documents into training sequences of fixed capacity by the sum-of-squares rule.

A sequence that still has room is an open bin. Each piece goes where the sum over all gap sizes of the
squared number of open bins with that gap becomes smallest. This keeps the gaps varied, so that later
pieces find one that fits them exactly.

Pieces are dealt into groups that are packed independently, one task each, longest first. A task keeps the
open bins only. Spark sizes the groups by data volume, so a corpus has as many as it needs.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.token_counts import MergeCounter, chunks
from starmart.llm.vocabulary import SPLIT_PATTERN, ByteLevelBpe, pre_tokens, read_json
from starmart.udf import ship_by_value

ship_by_value(__name__)

NEVER = np.iinfo(np.int64).max


class SumOfSquares:
    """Open bins by how full they are, and the rule that places a piece."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open = np.zeros(capacity + 1, np.int64)  # the last place, for full bins, stays zero
        self._bins: list[list[int]] = [[] for _ in range(capacity)]
        self._made = 0

    def place(self, size: int) -> tuple[int, int]:
        """The bin that takes a piece of ``size`` and the piece's offset in it."""
        level = self._best_level(size)
        if level:
            chosen = self._bins[level].pop()
            self._open[level] -= 1
        else:
            chosen, self._made = self._made, self._made + 1
        if level + size < self._capacity:
            self._bins[level + size].append(chosen)
            self._open[level + size] += 1
        return chosen, level

    def _best_level(self, size: int) -> int:
        """Level of the open bin to use, or 0 for a new one; fuller bins win ties."""
        if size >= self._capacity:
            return 0
        here, there = self._open[1:self._capacity - size + 1], self._open[1 + size:]
        growth = np.where(here > 0, 1 - 2 * here + np.where(np.arange(len(here)) < len(here) - 1, 2 * there + 1, 0), NEVER)
        last_best = len(growth) - 1 - int(growth[::-1].argmin())
        return last_best + 1 if growth[last_best] <= 2 * self._open[size] + 1 else 0


def merged_ids(text: str, bpe: ByteLevelBpe, counter: MergeCounter) -> np.ndarray:
    """Token ids of a text of any kind; slower than the tokenizer library, which gives up on a million blanks in a row."""
    ids = [np.array([], np.int64)]
    for part in re.split("(" + "|".join(map(re.escape, bpe.special)) + ")", text) if bpe.special else [text]:
        if part in bpe.special:
            ids.append(np.array([bpe.special[part]]))
            continue
        words = pre_tokens(part)
        distinct, tokens = list(dict.fromkeys(words)), {}
        if distinct:
            for done, sizes, flat in counter.merge([word.encode() for word in distinct]):
                tokens.update(zip([distinct[n] for n in done.tolist()], np.split(flat, np.cumsum(sizes)[:-1])))
        ids += map(tokens.__getitem__, words)
    return np.concatenate(ids)


def token_pieces(docs: DataFrame, vocabulary: str | os.PathLike, end_id: int, capacity: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids`` for the tokens of each whole text and ``end_id`` after them.

    ``vocabulary`` is a byte-level BPE file of the ``tokenizers`` library that every executor can read; ids are
    little-endian unsigned 32-bit numbers. A document over ``capacity`` is cut so that every piece but the first
    is full. A null text counts as empty and gives the end id alone. Repeated rows are packed each.
    """
    path = os.fspath(vocabulary)

    def run(batches):
        bpe = read_json(path)
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ids, special_tokens=bpe.special)
        end, counter = np.array([end_id], "<u4"), None
        for batch in batches:
            row = 0
            for part in chunks(batch.column(1).to_pylist()):
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for text in part:
                    try:
                        tokens = encoding.encode_to_numpy(text or "", allowed_special="all")
                    except ValueError:  # more white space in a row than its split pattern can take
                        counter = counter or MergeCounter(bpe)
                        tokens = merged_ids(text, bpe, counter)
                    tokens = np.append(tokens, end).astype("<u4")
                    first = (len(tokens) - 1) % capacity + 1
                    cuts = [0, *range(first, len(tokens) + 1, capacity)]
                    flat = tokens.tobytes()
                    rows += [row] * (len(cuts) - 1)
                    pieces += range(len(cuts) - 1)
                    starts += cuts[:-1]
                    lengths += [b - a for a, b in zip(cuts, cuts[1:])]
                    ids += [flat[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]
                    row += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    pieces = rows.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids binary")
    return pieces.withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, capacity: int = 1024, length_col: str = "length",
         keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that takes each and its ``offset`` there.

    Lengths run from 1 to ``capacity``; the pieces of a sequence follow each other without a gap. ``keys``
    name a piece: they deal pieces into groups and order those of one length, so that a repeated task packs
    alike.
    """
    def run(batches):
        bins, group = SumOfSquares(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(batch.schema.get_field_index(length_col)).to_pylist()
            if any(not 1 <= length <= capacity for length in lengths):
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            placed = [bins.place(length) for length in lengths]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([group + n for n, _ in placed], pa.int64()), pa.array([at for _, at in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    kept = pieces.drop("sequence_id", "offset")
    schema = kept.withColumns({name: F.lit(0).cast("long") for name in ("sequence_id", "offset")}).schema
    return kept.repartition(*keys).sortWithinPartitions(F.desc(length_col), *keys).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary: str | os.PathLike, end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Training sequences: each piece of each document with its ids and its place."""
    pieces = token_pieces(docs, vocabulary, end_id, capacity, id_col, text_col)
    return pack(pieces, capacity, keys=(id_col, "piece"))
