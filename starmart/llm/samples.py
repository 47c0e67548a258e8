"""Bounded samples of labelled texts for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARES = 256            # tasks that may share the documents of one label


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "label", max_labels: int = 1000, max_chars: int = 20_000) -> list[tuple[str, object]]:
    """At most ``per_label`` (text, label) pairs of each label, chosen by a hash of the document id.

    ``labels`` holds id and label and is narrowed down first, so only the chosen texts reach the driver, the first
    ``max_chars`` characters of each. Of more than ``max_labels`` labels the first in order are used. Rows with a null id, label or text and
    empty texts are not used.
    """
    ids = (labels.select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label"))
           .dropna().dropDuplicates(["__id"]))
    known = [row[0] for row in ids.select("__label").distinct().orderBy("__label").limit(max_labels).collect()]
    # a label is narrowed down in many tasks before what is left of it meets in one
    chosen = ids.filter(F.col("__label").isin(known)).withColumn("__share", F.pmod(F.xxhash64(F.lit(1), "__id"), F.lit(SHARES)))
    for group in (["__label", "__share"], ["__label"]):
        by_hash = Window.partitionBy(*group).orderBy(F.xxhash64("__id"), "__id")
        chosen = chosen.withColumn("__rank", F.row_number().over(by_hash)).filter(F.col("__rank") <= per_label)
    # The chosen ids number at most per_label for each of max_labels labels, so this side is small by construction.
    found = (docs.select(F.col(id_col).alias("__id"), F.substring(text_col, 1, max_chars).alias("__text")).filter(F.length("__text") > 0)
             .join(F.broadcast(chosen), "__id").select("__id", "__text", "__label").collect())
    return [(r["__text"], r["__label"]) for r in sorted(found, key=lambda r: (r["__id"], r["__text"]))]
