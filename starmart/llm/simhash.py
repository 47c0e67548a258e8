"""Near-duplicate documents by SimHash, found through a segment-popcount embedding.

Each document gets a 64-bit fingerprint: the bitwise majority over the hashes of its word shingles. Two
documents are linked when their fingerprints differ in at most ``max_bits`` bits.

Comparing all fingerprints is out of the question, so each one is embedded as 32 coordinates, the number
of ones (0 to 2) in each two-bit segment. Changing one bit moves one coordinate by one, so the Manhattan
distance of two embeddings never exceeds the bit distance of the fingerprints. The coordinates are dealt
into ``groups`` groups. A distance of ``max_bits`` touches at most that many groups, so the embeddings of
linked fingerprints agree on all the others: joining on the grid cells of every choice of
``groups - max_bits`` groups loses no link. Pairs in a cell are first held against the Manhattan distance,
then against the exact bit distance.

The embedding is kept as one 64-bit number with the ones of each segment moved to its low bit first (00, 01
or 11): the Manhattan distance is then the number of bits in which two such numbers differ.

Equal fingerprints meet once, as one class, so copies never form pairs.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.operators.graph import connected_components
from starmart.udf import ship_by_value

ship_by_value(__name__)

SEED = 42
BYTE_LANES = np.uint64(0x0101010101010101)
LOW_BITS = 0x5555555555555555
SHINGLES_AT_ONCE = 255 * 256


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``.

    Eight bit positions are counted per addition, one in each byte of a 64-bit lane; a byte holds 255.
    """
    ones = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & BYTE_LANES, np.arange(0, len(hashes), 255))
        ones[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the ``shingle``-word shingles of UTF-8 text, A-Z lower-cased; zero without any word."""
    words = text.lower().split()
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[start:end - 1], SEED)
                          for start, end in zip([0, *ends], ends[shingle - 1:])), np.uint64)
    return majority_bits(hashes)


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a long) per row of ``docs``; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            prints = [fingerprint(text or b"", shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint").select(F.col("id").alias(id_col), "fingerprint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _embedding(print_: Column) -> Column:
    """The count of ones of each two-bit segment, written as 00, 01 or 11."""
    low, high = print_.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(print_, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cell_masks(max_bits: int, groups: int) -> list[int]:
    """For each choice of ``groups - max_bits`` groups of coordinates, the bits that hold them."""
    edges = [round(32 * g / groups) for g in range(groups + 1)]
    parts = [sum(3 << (2 * s) for s in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [_signed(sum(choice)) for choice in combinations(parts, groups - max_bits)]


def linked_fingerprints(prints: DataFrame, max_bits: int = 4, groups: int = 6) -> DataFrame:
    """Pairs ``src < dst`` of the distinct fingerprints that differ in at most ``max_bits`` bits, each once.

    More ``groups`` make finer cells and more copies of each fingerprint: 6 groups give 15 copies and cells
    of about 15 bits, 8 groups give 70 copies and 22 bits, for tables of billions of documents.
    """
    masks = _cell_masks(max_bits, groups)
    classes = prints.select("fingerprint").distinct()
    cells = F.array(*[F.struct(F.lit(n).alias("grid"), _embedding(F.col("fingerprint")).bitwiseAND(F.lit(mask))
                               .alias("cell")) for n, mask in enumerate(masks)])
    placed = classes.select("fingerprint", F.inline(cells))
    left = placed.withColumnRenamed("fingerprint", "src")
    right = placed.withColumnRenamed("fingerprint", "dst")
    apart = _embedding(F.col("src")).bitwiseXOR(_embedding(F.col("dst")))
    first_grid = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(mask)) == 0, F.lit(n)) for n, mask in enumerate(masks)])
    close = ((F.col("src") < F.col("dst"))
             & (F.bit_count(apart) <= max_bits)
             & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
             & (first_grid == left["grid"]))
    return (left.join(right, (left["grid"] == right["grid"]) & (left["cell"] == right["cell"]) & close)
            .select("src", "dst"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, groups: int = 6,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row of ``docs``.

    ``component_id`` is the least id reachable over links, the row's own included. Null and empty texts have
    fingerprint zero and are linked like any other; repeated rows each get a row; rows without an id take
    part, but never name a component; other columns are ignored; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    joined = connected_components(linked_fingerprints(prints, max_bits, groups))
    classes = (prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"))
               .join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4, groups: int = 6,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the document with the least id stays.

    Rows that repeat both id and text count as one document. Rows without an id can't be named as the
    one that stays or goes, so each of their texts stays once.
    """
    # An id may repeat with other texts, so a row goes by its id and text.
    key = F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")))
    groups_ = near_duplicates(docs.select(key.alias("__key"), text_col), shingle, max_bits, groups, "__key", text_col)
    gone = (groups_.filter(F.col("__key") != F.col("component_id"))
            .select(F.col("__key.id").alias("__gone"), F.col("__key.text").alias("__gone_text")).distinct())
    digest = F.sha2(F.col(text_col), 256)
    return (docs.join(gone, (docs[id_col] == F.col("__gone")) & (F.xxhash64(docs[text_col]) == F.col("__gone_text")), "left_anti")
            .withColumn("__text", digest).dropDuplicates([id_col, "__text"]).drop("__text"))


def hex_fingerprint(print_: Column) -> Column:
    """The fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(print_), 16, "0"))
