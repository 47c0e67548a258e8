"""Language of documents by a convolutional network over bytes.

Text is cut into windows of fixed length. Filters of several widths slide over each window, the strongest
response of each filter is kept, and a softmax layer turns these into a probability per language. A document
takes the average over all its windows, weighted by their letters.

A byte is folded into one of 64 symbols first: letters without case, white space, digits, punctuation, and
the bytes of accented letters. A filter over two symbols is then one look-up in a table of 4,096 rows, so
wide filters are sums of few look-ups. Training works on the same tables in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import rank_by
from starmart.session import stored
from starmart.udf import ship_by_value

ship_by_value(__name__)

WINDOW = 256
WINDOWS_AT_ONCE = 64
WIDTHS = (3, 4, 5)
FILTERS = 8
UNKNOWN = "und"


def _symbols() -> np.ndarray:
    table = np.full(256, 28, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[ord("0"):ord("9") + 1] = 27
    for first in (ord("a"), ord("A")):
        table[first:first + 26] = np.arange(1, 27)
    table[0x80:0xC0] = 29 + (np.arange(0x80, 0xC0) & 31)
    table[0xC0:0xE0], table[0xE0:0xF0], table[0xF0:] = 61, 62, 63
    return table


SYMBOLS = _symbols()


@dataclass(frozen=True)
class LanguageModel:
    """Filter tables by width (width x 64 x filters), their biases, and the softmax layer."""

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @cached_property
    def pair_tables(self) -> list[list[np.ndarray]]:
        """For each filter, the summed response to every pair of symbols at places 0-1, 2-3 and so on."""
        return [[(table[j][:, None] + table[j + 1][None]).reshape(4096, -1) for j in range(0, len(table) - 1, 2)]
                for table in self.filters]


def text_windows(text: bytes) -> np.ndarray:
    """All windows of a text as rows of symbols, the last one filled up with spaces."""
    rows = np.zeros((max(1, -(-len(text) // WINDOW)), WINDOW), np.uint8)
    rows.ravel()[:len(text)] = SYMBOLS[np.frombuffer(text, np.uint8)]
    return rows


def _responses(model: LanguageModel, rows: np.ndarray, positions: bool = False):
    """Strongest response of each filter per window, and where it was if ``positions``."""
    across = np.ascontiguousarray(rows.T)  # positions first: the maximum then runs over whole planes
    pairs = across[:-1].astype(np.intp) * 64 + across[1:]
    best, where = [], []
    for table, lookups in zip(model.filters, model.pair_tables):
        width = len(table)
        last = WINDOW - width + 1
        total = lookups[0].take(pairs[:last], axis=0, mode="clip")
        for j, both in enumerate(lookups[1:], 1):
            total += both.take(pairs[2 * j:2 * j + last], axis=0, mode="clip")
        if width % 2:
            total += table[-1].take(across[width - 1:], axis=0, mode="clip")
        best.append(total.max(axis=0))
        if positions:
            where.append(total.argmax(axis=0))
    pooled = np.concatenate(best, axis=1) + model.bias
    return (np.maximum(pooled, 0), where) if positions else np.maximum(pooled, 0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def window_probabilities(model: LanguageModel, rows: np.ndarray) -> np.ndarray:
    return np.concatenate([_softmax(_responses(model, rows[i:i + WINDOWS_AT_ONCE]) @ model.weights + model.offset)
                           for i in range(0, len(rows), WINDOWS_AT_ONCE)])


def fit(sample: list[tuple[str, str]], epochs: int = 8, windows_per_language: int = 3000, seed: int = 1) -> LanguageModel:
    """A network from (text, language) pairs, trained by stochastic gradient steps with Adam.

    Each language gives the same number of windows, drawn at random places; half of them are cut short, so
    that short documents are known too. Without any text the model knows no language.
    """
    rng = np.random.default_rng(seed)
    languages = tuple(sorted({language for _, language in sample}))
    if not languages:
        nothing = np.zeros(0, np.float32)
        return LanguageModel((), (), nothing, nothing, nothing)
    rows, truth = [], []
    for n, language in enumerate(languages):
        texts = [text.encode() for text, known in sample if known == language]
        for k in rng.integers(len(texts), size=windows_per_language):
            start = int(rng.integers(max(1, len(texts[k]) - WINDOW + 1)))
            length = WINDOW if rng.random() < 0.5 else int(rng.integers(8, WINDOW))
            rows.append(text_windows(texts[k][start:start + length])[0])
            truth.append(n)
    rows, truth = np.array(rows), np.array(truth)
    outputs = FILTERS * len(WIDTHS)
    values = [*(rng.normal(0, 0.3, (w, 64, FILTERS)).astype(np.float32) for w in WIDTHS), np.zeros(outputs, np.float32),
              rng.normal(0, 0.2, (outputs, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), 64):
            batch, step = order[i:i + 64], step + 1
            model = LanguageModel(languages, tuple(values[:-3]), *values[-3:])
            pooled, where = _responses(model, rows[batch], positions=True)
            error = _softmax(pooled @ model.weights + model.offset)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = (error @ model.weights.T) * (pooled > 0)
            slopes = [np.zeros_like(v) for v in values[:-3]]
            for f, (slope, places) in enumerate(zip(slopes, where)):
                part = back[:, f * FILTERS:(f + 1) * FILTERS]
                for j in range(len(slope)):  # only the place of the strongest response passes its error on
                    symbol = np.take_along_axis(rows[batch], places + j, axis=1)
                    np.add.at(slope[j], (symbol, np.arange(FILTERS)[None]), part)
            slopes += [back.sum(axis=0), pooled.T @ error, error.sum(axis=0)]
            rate = 0.01 * (1 - epoch / epochs)
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return LanguageModel(languages, tuple(values[:-3]), *values[-3:])


def predict(model: LanguageModel, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and probability of each text; ``und`` and 0 for a null text, one without a letter, or a model without languages."""
    out = []
    for text in texts:
        if not text or not model.languages or not any(map(str.isalpha, text)):
            out.append((UNKNOWN, 0.0))
            continue
        rows = text_windows(text.encode())
        letters = ((rows > 0) & (rows != 27) & (rows != 28)).sum(axis=1) + 1e-3
        mean = letters @ window_probabilities(model, rows) / letters.sum()
        out.append((model.languages[int(mean.argmax())], float(min(1.0, mean.max()))))
    return out


def lowest_usual_score(model: LanguageModel, texts: list[str], lost: float = 0.005) -> float:
    """The score that all but a share of ``lost`` of ``texts`` reach; 0 without any.

    Taken from texts in known languages that the model has not learned from, it sets them apart from encoded data and
    random letters, whose windows resemble no language or a different one each. A language that resembles a known one
    can still score as high.
    """
    scores = sorted(score for _, score in predict(model, texts))
    return scores[int(lost * len(scores))] if scores else 0.0


def least_usual_score(scored: DataFrame, lost: float = 0.005) -> float:
    """``lowest_usual_score`` of any number of documents, from the ``lang_score`` that ``identify`` gave them."""
    scores = stored(scored.select("lang_score"), "language_scores")
    last = int(lost * scores.count()) + 1
    found = rank_by(scores, "lang_score").filter(F.col("rank") <= last).agg(F.max("lang_score")).first()[0]
    return found or 0.0


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``; columns already so named are replaced.

    Null and empty texts and those without a letter give ``und`` and 0, as does a model that knows no language. Every row and every other column stays as it is.
    """
    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("__text")
            found = predict(model, batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names[:at], "lang_pred", "lang_score"])

    kept = docs.drop("lang_pred", "lang_score")
    schema = kept.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return kept.withColumn("__text", F.col(text_col)).mapInArrow(run, schema)
