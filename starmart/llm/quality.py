"""Quality rules whose thresholds follow each language and source.

What is normal differs between sources, so no cutoff is fixed. Measures of all documents go into mergeable
quantile sketches per language and source; a document passes when its measures stay within a distance of
the middle half of its own group. The quantiles of a group are blended with those of its language, which count as
much as a few documents of the group: the more documents it has, the less its language matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import stored
from starmart.llm.words import NOT_BLANK, runs, words

WINDOW_WORDS = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LANGUAGE_WEIGHT = 10        # documents of a group that weigh as much as its whole language
SPREADS = 6.0               # distance from the middle half, in widths of it
# Each measure with the least distance that counts as unusual, for groups whose documents are all alike.
MEASURES = {
    "word_length": 2.0,
    "symbol_share": 0.05,
    "repeated_lines": 0.5,
    "repeated_words": 0.3,
}


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with counts of words, their characters, symbols, and repeated lines and words.

    A null text has no word. ``n_repeat_words`` counts the words that lie in a three-word window found at
    least twice in the text. Windows are compared by 64-bit hash.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK)), lambda line: F.xxhash64(line))
    counted = (docs.withColumn("__words", words(F.col(text_col)))
               .withColumn("__lines", lines)
               .withColumn("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
               .drop(text_col)
               .withColumn("n_words", F.size("__words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
               .withColumn("n_lines", F.size("__lines").cast("long"))
               .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
               .withColumn("__windows", runs(F.col("__words"), WINDOW_WORDS, lambda i: F.xxhash64(
                   *[F.get(F.col("__words"), i + k) for k in range(WINDOW_WORDS)])))
               .drop("__words", "__lines"))
    # Sorted by hash, a repeated window stands next to its like.
    ordered = F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.sort_array(
        F.transform("__windows", lambda value, at: F.struct(value.alias("hash"), at.alias("at")))))
    counted = counted.withColumn("__ordered", ordered).drop("__windows")
    repeated = F.filter("__ordered", lambda window, k: (
        F.get(F.col("__ordered"), k + 1)["hash"].eqNullSafe(window["hash"])
        | F.get(F.col("__ordered"), k - 1)["hash"].eqNullSafe(window["hash"])))
    counted = counted.withColumn("__starts", F.sort_array(F.transform(repeated, lambda window: window["at"])))
    covered = F.aggregate(
        F.transform("__starts", lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(
            F.get(F.col("__starts"), k + 1) - at, F.lit(WINDOW_WORDS)))),
        F.lit(0), lambda total, new: total + new)
    return (counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("__ordered", "__starts"))


def _ratios() -> dict[str, Column]:
    words_ = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "word_length": F.col("word_chars") / words_,
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words_,
    }


def thresholds(measured: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Least and greatest usual value of each measure per group, from merged quantile sketches."""
    language, source = groups
    ratios = _ratios()
    by_group = measured.groupBy(language, source).agg(
        F.count(F.lit(1)).alias("__n"), *[F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in ratios.items()])
    by_language = by_group.groupBy(F.col(language).alias("__language")).agg(
        *[F.kll_merge_agg_double(name).alias(f"{name}_all") for name in ratios])
    both = by_group.join(by_language, F.col(language).eqNullSafe(F.col("__language")))
    own = F.col("__n") / (F.col("__n") + LANGUAGE_WEIGHT)
    bounds = []
    for name, least in MEASURES.items():
        low, high = (own * F.kll_sketch_get_quantile_double(name, F.lit(rank))
                     + (1 - own) * F.kll_sketch_get_quantile_double(f"{name}_all", F.lit(rank)) for rank in (0.25, 0.75))
        reach = F.greatest(SPREADS * (high - low), F.lit(least))
        bounds += [(low - reach).alias(f"{name}_from"), (high + reach).alias(f"{name}_to")]
    return both.select(F.col(language).alias("__language"), F.col(source).alias("__source"), *bounds)


def judge(docs: DataFrame, text_col: str = "text", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """``docs`` without its text, with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks documents under 50 words or with more than half of their words in repeated windows.
    The others are kept when every measure is usual for their language and source; a null language or source
    is a group of its own. Every row stays, repeated ones included.
    """
    language, source = groups
    measured = stored(measure(docs, text_col), "quality")
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    usual = F.lit(True)
    for name, ratio in _ratios().items():
        usual = usual & ratio.between(F.col(f"{name}_from"), F.col(f"{name}_to"))
    bounds = thresholds(measured, groups)
    return (measured.join(bounds, F.col(language).eqNullSafe(F.col("__language")) & F.col(source).eqNullSafe(F.col("__source")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & usual)
            .select(*measured.columns, "base_failed", "kept"))
