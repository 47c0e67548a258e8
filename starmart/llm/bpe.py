"""Byte-level BPE encoding and decoding by recursive DuckDB queries inside Spark tasks.

Each task splits its texts into pre-tokens and hands the distinct ones to an in-memory DuckDB as rows of
(word, position, token). A recursive query joins neighbouring tokens with the merge table and contracts the
leftmost pair of lowest rank of every word, until no word has a pair left. Decoding joins tokens with the
vocabulary and aggregates their bytes in order.

A recursive query keeps the rows of every round, so a pre-token of n bytes may cost n * n rows. Pre-tokens
over ``LONG_WORD`` bytes, such as text without spaces, are therefore merged in numpy, by the same ranks.
"""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.token_counts import MergeCounter, chunks
from starmart.llm.vocabulary import ByteLevelBpe, pre_tokens, read_ranks
from starmart.udf import ship_by_value

ship_by_value(__name__)

LONG_WORD = 128
WORDS_REMEMBERED = 600_000

# A row is a token with its right neighbour (-1 after the last one). A pair's choice value orders pairs by rank,
# then position. Contracting a pair removes its left row; its right row takes over the place and the merged
# token. The tokens of a word are the rows of its last round.
ENCODE = """
WITH RECURSIVE rounds AS (
    SELECT s.word, s.position, s.position + 1 AS next_position, s.token, s.following,
           m.rank * 65536 + s.position AS choice, 0 AS round
    FROM symbols s LEFT JOIN merges m ON m.pair = s.token * 4294967296 + s.following
  UNION ALL (
    WITH chosen AS (
        SELECT word, min(choice) AS choice, min(choice) % 65536 AS position, min(choice) // 65536 AS token,
               arg_min(next_position, choice) AS next_position
        FROM rounds GROUP BY word HAVING min(choice) IS NOT NULL
    ), contracted AS (
        SELECT r.word, r.next_position, r.round + 1 AS round,
               CASE WHEN r.position = c.next_position THEN c.position::INT ELSE r.position END AS position,
               CASE WHEN r.position = c.next_position THEN c.token::INT ELSE r.token END AS token,
               CASE WHEN r.next_position = c.position THEN c.token::INT ELSE r.following END AS following
        FROM rounds r JOIN chosen c ON r.word = c.word
        WHERE r.choice IS DISTINCT FROM c.choice
    )
    SELECT r.word, r.position, r.next_position, r.token, r.following, m.rank * 65536 + r.position, r.round
    FROM contracted r LEFT JOIN merges m ON m.pair = r.token * 4294967296 + r.following
  )
)
SELECT r.word, r.token
FROM rounds r JOIN (SELECT word, max(round) AS round FROM rounds GROUP BY word) f
  ON r.word = f.word AND r.round = f.round
ORDER BY r.word, r.position
"""

DECODE = """
SELECT s.sequence, array_to_string(list(v.bytes ORDER BY s.position), '') AS bytes
FROM symbols s JOIN vocabulary v ON v.token = s.token
GROUP BY s.sequence ORDER BY s.sequence
"""


def _numbered(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes: each member's group and its place inside."""
    group = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return group, (np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)


class Codec:
    """Encodes and decodes batches of texts; remembers the words it has met."""

    def __init__(self, ids: dict[bytes, int]):
        self._ids = ids
        splits = np.array([(ids[token[:i]], ids[token[i:]], n) for token, n in ids.items()
                           for i in range(1, len(token)) if token[:i] in ids and token[i:] in ids], np.int64).reshape(-1, 3)
        self._long_words = MergeCounter(ByteLevelBpe(ids, splits, {}), ranks=splits[:, 2])
        self._bytes = np.array([ids[bytes([b])] for b in range(256)], np.int32)
        self._encoded: dict[str, bytes] = {}
        self._decoded: dict[str, bytes] = {}
        self._db = duckdb.connect(config={"threads": 1})
        self._load("merges", {"pair": splits[:, 0] * 2**32 + splits[:, 1], "rank": splits[:, 2]})
        self._load("vocabulary", {"token": pa.array(ids.values(), pa.int32()), "bytes": [t.hex() for t in ids]})

    def _load(self, name: str, columns: dict) -> None:
        self._db.register("incoming", pa.table(columns))
        self._db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self._db.unregister("incoming")

    def _query(self, sql: str, columns: dict) -> dict[str, np.ndarray]:
        self._db.register("symbols", pa.table(columns))
        rows = self._db.execute(sql).fetchnumpy()
        self._db.unregister("symbols")
        return rows

    def _encode_words(self, words: list[str]) -> None:
        raw = [word.encode() for word in words]
        whole, short, long = [], [], []
        for n, word in enumerate(raw):
            (whole if word in self._ids else short if len(word) <= LONG_WORD else long).append(n)
        for n in whole:
            self._encoded[words[n]] = self._ids[raw[n]].to_bytes(4, "little")
        if short:
            word, position = _numbered(np.array([len(raw[n]) for n in short]))
            token = self._bytes[np.frombuffer(b"".join(raw[n] for n in short), np.uint8)]
            following = np.append(token[1:], -1).astype(np.int32)
            following[np.append(np.diff(word) != 0, True)] = -1
            rows = self._query(ENCODE, {"word": word, "position": position, "token": token, "following": following})
            self._remember([words[n] for n in short], np.bincount(rows["word"]), rows["token"])
        for done, sizes, tokens in self._long_words.merge([raw[n] for n in long]) if long else ():
            self._remember([words[long[n]] for n in done], sizes, tokens)

    def _remember(self, words: list[str], sizes: np.ndarray, tokens: np.ndarray) -> None:
        flat, ends = tokens.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        self._encoded.update(zip(words, (flat[a:b] for a, b in zip([0, *ends], ends))))

    def _learn(self, texts: list[str]) -> list[list[str]]:
        """The pre-tokens of each text, all of them known from now on."""
        if len(self._encoded) > WORDS_REMEMBERED:
            self._encoded.clear()
            self._decoded.clear()
        split = [pre_tokens(text) for text in texts]
        new = list(set().union(*split) - self._encoded.keys())
        if new:
            self._encode_words(new)
        return split

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        return [b"".join(map(self._encoded.__getitem__, words)) for words in self._learn(texts)]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        sequence, position = _numbered(np.array([len(ids) // 4 for ids in encoded], np.int64))
        token = np.frombuffer(b"".join(encoded), "<i4")
        rows = self._query(DECODE, {"sequence": sequence, "position": position, "token": token})
        decoded = [b""] * len(encoded)
        for n, text in zip(rows["sequence"].tolist(), rows["bytes"]):
            decoded[n] = bytes.fromhex(text)
        return decoded

    def round_trip(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of each text and the bytes that these ids stand for; the ids of a word are decoded once."""
        split = self._learn(texts)
        new = list(self._encoded.keys() - self._decoded.keys())
        self._decoded.update(zip(new, self.decode([self._encoded[word] for word in new])))
        return [(b"".join(map(self._encoded.__getitem__, words)), b"".join(map(self._decoded.__getitem__, words)))
                for words in split]


def _map_column(docs: DataFrame, column: str, outputs: list[str], ranks: str | os.PathLike, work) -> DataFrame:
    """``docs`` with binary columns ``outputs`` that ``work(codec, values)`` makes of ``column`` in each task."""
    path = os.fspath(ranks)

    def run(batches):
        codec = Codec(read_ranks(path))
        for batch in batches:
            at = batch.schema.get_field_index("__in")
            found = [row for part in chunks(batch.column(at).to_pylist()) if part for row in work(codec, part)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], *(pa.array([row[n] for row in found], pa.binary()) for n in range(len(outputs)))],
                [*batch.schema.names[:at], *outputs])

    kept = docs.drop(*outputs)
    schema = kept.withColumns({name: F.lit(b"") for name in outputs}).schema
    return kept.withColumn("__in", F.col(column)).mapInArrow(run, schema)


def encode(docs: DataFrame, ranks: str | os.PathLike, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the tokens of each whole text as little-endian unsigned 32-bit numbers.

    ``ranks`` is the path of a rank file that every executor can read. There are no special tokens. A null
    text counts as empty and has no ids. Every row and every other column stays.
    """
    return _map_column(docs, text_col, ["ids"], ranks,
                       lambda codec, texts: [(ids,) for ids in codec.encode([text or "" for text in texts])])


def decode(tokens: DataFrame, ranks: str | os.PathLike, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that ``ids_col`` stands for; null ids count as none."""
    return _map_column(tokens, ids_col, ["decoded"], ranks,
                       lambda codec, rows: [(text,) for text in codec.decode([ids or b"" for ids in rows])])


def round_trip(docs: DataFrame, ranks: str | os.PathLike, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and with ``decoded``, the bytes made of these ids again, in one pass."""
    return _map_column(docs, text_col, ["ids", "decoded"], ranks,
                       lambda codec, texts: codec.round_trip([text or "" for text in texts]))
