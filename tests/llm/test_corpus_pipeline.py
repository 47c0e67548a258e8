"""Stages of the corpus pipeline."""

import base64
import os
import random
import tempfile

import corpus_pipeline
from pyspark.sql import functions as F


def test_texts_in_no_known_language_are_dropped(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clean = spark.read.parquet(f"{folder}/documents.parquet").select(*corpus_pipeline.COLUMNS).filter(F.length("text") > 0)
    rng = random.Random(1)
    # Encoded random bytes, made up for the test.
    strange = [base64.b64encode(rng.randbytes(1500)).decode() for _ in range(10)] + ["12 !"]
    rows = spark.createDataFrame([(-1 - n, text, None, None, None) for n, text in enumerate(strange)], clean.schema)
    kept = [r.doc_id for r in corpus_pipeline.drop_without_language(spark, clean.unionByName(rows), folder).select("doc_id").collect()]
    assert not [n for n in kept if n < 0]
    assert len(kept) >= 0.98 * clean.count()


def test_all_stages_from_documents_to_sequences(spark, data_dir):
    from tokenizers import Tokenizer
    source, folder = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    docs, labels = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels"))
    clean = [r.doc_id for r in labels.filter("toxic = 0 AND quality = 1").select("doc_id").collect()]
    model = docs.filter(F.col("doc_id").isin(clean) & F.col("text").isNotNull() & (F.length("text") > 500)).orderBy("doc_id").first()
    # Copies, and a password made up for the test.
    planted = [(-1, model.text), (-2, model.text + " more"), (-3, " ".join(reversed(model.text.split())) + " password = Made-up-Pass1"), (-4, None), (-5, "12 !")]
    rows = spark.createDataFrame([(n, text, None, None, len(text or "")) for n, text in planted], docs.select(*corpus_pipeline.COLUMNS).schema)
    docs.select(*corpus_pipeline.COLUMNS).unionByName(rows).write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    ids, filled = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        ids.setdefault(r.doc_id, []).extend(memoryview(bytes(r.ids)).cast("I").tolist())
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 1024
    assert -3 in ids and not {-4, -5} & ids.keys()                      # no text, and no letter
    assert len({-1, -2, model.doc_id} & ids.keys()) == 1                 # one of each group of copies
    text = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode(ids[-3])
    assert "Made-up-Pass1" not in text and text.startswith(" ".join(reversed(model.text.split()))[:200])
    toxic = {r.doc_id for r in labels.filter("toxic = 1").collect()}
    assert len(toxic & ids.keys()) <= 0.3 * len(toxic) and len(set(clean) & ids.keys()) >= 0.8 * len(clean)
