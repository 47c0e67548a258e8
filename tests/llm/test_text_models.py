"""Tokens against the public libraries, packing invariants, and held-out accuracy of the fitted models."""

import os
import random
import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from starmart.llm import bpe, language, packing, queries, samples, token_counts, toxicity
from starmart.llm.vocabulary import read_json, read_ranks

SCHEMA = "doc_id int, text string, ids string, n_tokens string"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_texts():
    rng = random.Random(6)
    texts = [None, "", "a", "aaaa aaaaa", "!" * 700, " " * 900, " \n\n\t x  y", "<|endoftext|>", "a<|endoftext|> b", "it's we'LL don't",
             "日本語 ٣٤ ²³ ½ é", "\x1c a\x85b c d​e", "x" * 3000, "Two words"]
    return texts + ["".join(rng.choices("ab cé\n日0!'s \x1f", k=60)) for _ in range(60)]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = [(n, text, "clash", "clash") for n, text in enumerate(odd_texts())]
    found = token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), tokenizer_file("byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == {
        n: (len((text or "").encode()), len(plain.encode(text or "", add_special_tokens=False).ids)) for n, text, *_ in rows}


def test_bpe_ids_equal_the_library_and_decode_again(spark):
    import tiktoken
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=read_ranks(ranks), special_tokens={})
    rows = [(n, text, "clash", "clash") for n, text in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, SCHEMA)
    both = {r.doc_id: (bytes(r.ids), bytes(r.decoded)) for r in bpe.round_trip(docs, ranks).collect()}
    apart = {r.doc_id: (bytes(r.ids), bytes(r.decoded)) for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    expected = {n: (b"".join(i.to_bytes(4, "little") for i in plain.encode_ordinary(text or "")), (text or "").encode())
                for n, text, *_ in rows}
    assert both == expected and apart == expected


def test_packed_pieces_cover_documents_and_sequences_have_no_gap(spark):
    from tokenizers import Tokenizer
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(vocabulary)
    rows = [(n, text, "clash", "clash") for n, text in enumerate(odd_texts())]
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), vocabulary, end_id=2, capacity=64).collect()
    ids, sequences = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.get(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length
        assert r.piece == 0 or r.length == 64
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {n: b"".join(i.to_bytes(4, "little") for i in [*plain.encode(text or "", add_special_tokens=False).ids, 2])
                   for n, text, *_ in rows}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_a_million_blanks(spark):
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    texts = {1: "a" + " " * 1_000_000 + "b<|endoftext|>c", 2: "\n" * 1_000_000, 3: "a" + " " * 5000 + "b<|endoftext|>c"}
    packed = packing.pack_documents(spark.createDataFrame([*texts.items()], "doc_id int, text string"), vocabulary, end_id=2).collect()
    n_tokens = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(
        spark.createDataFrame([*texts.items()], "doc_id int, text string"), vocabulary).collect()}
    assert {n: sum(r.length for r in packed if r.doc_id == n) - 1 for n in texts} == n_tokens
    bpe_file = read_json(vocabulary)
    ids = packing.merged_ids(texts[3], bpe_file, token_counts.MergeCounter(bpe_file)).astype("<u4").tobytes()
    assert b"".join(bytes(r.ids) for r in sorted(packed, key=lambda r: r.piece) if r.doc_id == 3) == ids + b"\2\0\0\0"


def test_sum_of_squares_fills_sequences():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 100) for _ in range(5000)), reverse=True)
    bins = packing.SumOfSquares(100)
    used = {bins.place(size)[0] for size in sizes}
    assert len(used) <= 1.05 * sum(sizes) / 100


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    return docs, toxic


def test_held_out_toxicity(corpus):
    docs, toxic = corpus
    known = [(r.text, toxic[r.doc_id], zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in docs if toxic.get(r.doc_id) is not None and r.text]
    model = toxicity.fit([(text, label) for text, label, out in known if not out])
    meter = toxicity.DistanceMeter(model)
    verdicts = [(label, model.score(meter.distance(text)) >= 0.7) for text, label, out in known if out]
    assert sum(label == found for label, found in verdicts) / len(verdicts) >= 0.97
    assert not model.score(meter.distance(None)) >= 0.7


def test_near_copies_are_told_by_whole_texts():
    rng = random.Random(2)
    header = "all of these texts begin with the same line of words and go on"
    texts = [header + " " + " ".join(f"w{rng.randrange(500)}" for _ in range(80)) for _ in range(30)]
    copies = [text + " more" for text in texts[:10]]
    assert len(toxicity._without_near_copies(texts + copies)) == 30


def test_samples_are_bounded_and_take_long_texts(spark):
    docs = spark.createDataFrame([(n, "x" * (n * 10), "ab"[n % 2]) for n in range(1, 41)] + [(99, None, "a")], "doc_id int, text string, label string")
    found = samples.labelled_sample(docs.dropna(), docs.dropna(), 5, max_chars=200)
    assert [label for _, label in found].count("a") == [label for _, label in found].count("b") == 5
    assert max(len(text) for text, _ in samples.labelled_sample(docs, docs, 100, max_chars=200)) == 200
    assert {label for _, label in samples.labelled_sample(docs, docs, 100, max_labels=1)} == {"a"}
    assert samples.labelled_sample(docs.limit(0), docs.limit(0), 5) == []


def test_held_out_language(corpus):
    docs, _ = corpus
    known = [(r.text, r.lang, zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in docs if r.text and r.lang]
    model = language.fit([(text, lang) for text, lang, out in known if not out][:1500])
    tested = [(text, lang) for text, lang, out in known if out][:500]
    found = language.predict(model, [text for text, _ in tested])
    assert sum(lang == guess for (_, lang), (guess, _) in zip(tested, found)) / len(tested) >= 0.95
    assert [guess for guess, _ in language.predict(model, [None, "", "12 !"])] == ["und"] * 3


def test_no_language_is_learned_from_nothing(spark):
    docs = spark.createDataFrame([(1, None, "x", "y"), (2, "text", "x", "y")], SCHEMA)
    model = language.fit([])
    assert [(r.lang_pred, r.lang_score) for r in language.identify(docs, model).collect()] == [("und", 0.0)] * 2
    assert language.identify(docs.limit(0), model).count() == 0 and language.lowest_usual_score(model, ["text"]) == 0


def test_models_from_nothing_score_nothing(spark):
    docs = spark.createDataFrame([(1, None, "x", "y"), (2, "text", "x", "y")], SCHEMA)
    rows = toxicity.score_documents(docs, toxicity.fit([])).collect()
    assert len(rows) == 2 and all(r.toxicity < 0.7 for r in rows)
    assert read_json(tokenizer_file("byte_bpe_50k.json")).special


def test_language_threshold_follows_all_held_out_documents(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="floor-", dir="/tmp")
    # Texts made up for the test: each is the score that it gets.
    spark.range(6000).selectExpr("id AS doc_id", "cast((id * 7919) % 6000 / 6000 AS string) AS text", "'en' AS lang").write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(language, "identify", lambda docs, model: docs.withColumn("lang_score", F.col("text").cast("double")))
    scores = sorted(n * 7919 % 6000 / 6000 for n in range(6000) if zlib.crc32(str(n).encode()) % 5 == 0)
    assert queries.language_floor(spark, folder, None) == scores[int(0.005 * len(scores))]
