"""Toxic documents by compression distance.

Two zstandard dictionaries are built from labelled text: one from the toxic phrases, one from ordinary text.
A window of a document that the toxic dictionary compresses to fewer bytes than the ordinary one resembles
toxic text. Documents are mostly ordinary even when toxic, so windows are as small as a word with its
spaces, and a document's distance is the sum over its most suspicious windows.

Toxic documents are only labelled as a whole. The phrases for the toxic dictionary are the words whose
beginnings turn up in far more toxic than ordinary training documents.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.udf import ship_by_value

ship_by_value(__name__)

LEVEL = 9
TOXIC_BYTES, ORDINARY_BYTES = 8_000, 100_000
HEADS = range(5, 12)     # bytes of a word's beginning that are counted, the space before it included
WINDOW = 64             # longer words are cut into overlapping windows of so many bytes
TOP = 2                 # suspicious windows that make up a document's distance
WORDS_REMEMBERED = 400_000
SCRAMBLES = [np.uint64(0x9E3779B97F4A7C15 * n % 2 ** 64) for n in range(1, 17, 2)]    # odd factors that reorder hashes
# The compressor starts no match in the last eight bytes of its input. Every window ends with this text, which
# both dictionaries hold, so that the end of the window itself can still match.
TAIL = b"0123456789 abcdefgh"


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the distance at which a document's score reaches 0.7."""

    toxic: bytes
    ordinary: bytes
    threshold: float = 0.0

    def score(self, distance: float) -> float:
        """Distance as a value from 0 to 1 that is 0.7 at the threshold."""
        return 1 / (1 + math.exp(-(distance - self.threshold)) * 3 / 7)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def windows(word: bytes) -> list[bytes]:
    """The word without punctuation around it, between spaces; a long one as overlapping pieces."""
    bare = b" " + word.strip(b".,;:!?\"'()") + b" "
    return [bare[i:i + WINDOW] for i in range(0, max(1, len(bare) - WINDOW // 2), WINDOW // 2)]


class DistanceMeter:
    """Distances of texts under a model; remembers the words it has measured."""

    def __init__(self, model: ToxicityModel):
        self._toxic, self._ordinary = (
            zstandard.ZstdCompressor(
                level=LEVEL, write_checksum=False, write_content_size=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(content + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for content in (model.toxic, model.ordinary))
        self._seen: set[bytes] = set()
        self._suspicious: dict[bytes, int] = {}

    def _gain(self, word: bytes) -> int:
        return max(len(self._ordinary.compress(w + TAIL)) - len(self._toxic.compress(w + TAIL)) for w in windows(word))

    def distance(self, text: str | None) -> int:
        words = words_of(text)
        if len(self._seen) > WORDS_REMEMBERED:
            self._seen.clear()
            self._suspicious.clear()
        for word in set(words) - self._seen:
            gain = self._gain(word)
            if gain > 0:
                self._suspicious[word] = gain
            self._seen.add(word)
        return sum(sorted((self._suspicious[w] for w in words if w in self._suspicious), reverse=True)[:TOP])


def _content(counts: Counter, size: int) -> bytes:
    """The most frequent words, each with the space before it, up to ``size`` bytes."""
    out, left = [], size
    for word, _ in sorted(counts.items(), key=lambda item: (-item[1], item[0])):
        if len(word) + 1 > left:
            break
        out.append(b" " + word)
        left -= len(word) + 1
    return b"".join(out)


def _without_near_copies(texts: list[str]) -> list[str]:
    """Texts in order, without those that share most of their 5-word runs with earlier ones.

    The smallest run hash under each of eight scramblings stands for the whole text.
    """
    kept, seen = [], set()
    for text in sorted(texts):
        words = text.split()
        runs = np.array([xxhash.xxh64_intdigest(" ".join(words[n:n + 5])) for n in range(max(1, len(words) - 4))], np.uint64)
        least = {(n, int((runs * scramble).min())) for n, scramble in enumerate(SCRAMBLES)}
        if len(least & seen) <= 4:
            kept.append(text)
        seen |= least
    return kept


def _dictionaries(sample: list[tuple[str, int]]) -> ToxicityModel:
    # Near copies would make any of their words look common.
    texts = {label: _without_near_copies([text for text, y in sample if y == label]) for label in (0, 1)}
    documents_with, words = {0: Counter(), 1: Counter()}, {0: Counter(), 1: Counter()}
    for label, group in texts.items():
        for text in group:
            bare = [w.strip(b".,;:!?\"'()") for w in words_of(text)]
            words[label].update(bare)
            documents_with[label].update({(b" " + w)[:size] for w in bare for size in HEADS})
    toxic, ordinary = max(1, len(texts[1])), max(1, len(texts[0]))
    typical = {head for head, n in documents_with[1].items()
               if n / toxic > 20 * (documents_with[0][head] + 0.5) / ordinary}
    common = {head for head in typical if documents_with[1][head] >= max(3, 0.02 * toxic)}

    def telling(word: bytes) -> bool:
        """Whether a beginning is common in toxic text and every longer one is typical of it as well."""
        heads = [(b" " + word)[:size] for size in HEADS if size <= len(word) + 1]
        typical_from = next((n for n in range(len(heads), 0, -1) if heads[n - 1] not in typical), 0)
        return any(head in common for head in heads[typical_from:])

    phrases = Counter({w: n for w, n in words[1].items() if telling(w)})
    return ToxicityModel(_content(phrases, TOXIC_BYTES), _content(words[0], ORDINARY_BYTES))


def fit(sample: list[tuple[str, int]]) -> ToxicityModel:
    """A model from (text, 1 if toxic else 0) pairs.

    The threshold is calibrated on a third of the sample, with dictionaries built from the rest, among the
    distances that separate the two classes best; the final dictionaries use all of it. Without
    both classes every document scores as ordinary.
    """
    apart = [zlib.crc32(text.encode()) % 3 == 0 for text, _ in sample]
    trial = DistanceMeter(_dictionaries([row for row, out in zip(sample, apart) if not out]))
    measured = [(trial.distance(text), label) for (text, label), out in zip(sample, apart) if out]
    sizes = Counter(label for _, label in measured)
    if not sizes[0] or not sizes[1]:
        return ToxicityModel(b"", b"", 6.0) if len({y for _, y in sample}) < 2 else _with_threshold(sample, 5.0)

    def quality(cut: int) -> float:
        return (sum(d >= cut for d, y in measured if y) / sizes[1] + sum(d < cut for d, y in measured if not y) / sizes[0])

    cuts = range(1, max(d for d, _ in measured) + 2)
    best = max(map(quality, cuts))
    good = [cut for cut in cuts if quality(cut) == best]
    return _with_threshold(sample, good[0] - 1 + 0.4 * len(good))


def _with_threshold(sample: list[tuple[str, int]], threshold: float) -> ToxicityModel:
    model = _dictionaries(sample)
    return ToxicityModel(model.toxic, model.ordinary, threshold)


def score_documents(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                    score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a ``score_col`` from 0 to 1; null and empty texts score as having no toxic window.

    Every column and row stays as it is; a column already named ``score_col`` is replaced.
    """
    def run(batches):
        meter = DistanceMeter(model)
        for batch in batches:
            at = batch.schema.get_field_index("__text")
            scores = [model.score(meter.distance(text)) for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], pa.array(scores, pa.float64())],
                                             [*batch.schema.names[:at], score_col])

    kept = docs.drop(score_col)
    rows = kept.withColumn("__text", F.col(text_col))
    return rows.mapInArrow(run, kept.withColumn(score_col, F.lit(0.0)).schema)
