"""Secrets in texts, with weak candidates confirmed by linking the parts of a credential.

Some patterns are telling by themselves: assigned passwords and tokens, access key identifiers, long hex
strings. Others are too common to report alone: a bare 40-character key, a user name, a service address.
Those count only when a complementary part lies in the same scope, so many characters around it. All parts
of all texts form one table of intervals; scopes are found by a join on the text and a grid of positions,
which bounds the parts that meet.

Positions are code points from 0, ends exclusive. Each kind is matched from the left without overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import stored


@dataclass(frozen=True)
class Kind:
    """A pattern, the part of a credential it gives, and which group must have how many characters."""

    name: str
    pattern: str
    role: str
    group: int = 0
    least: int = 1
    weak: bool = False


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret", 2, 6),
    Kind("access", r"AKIA[A-Z0-9]+", "identifier", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", "secret", 0, 24),
    Kind("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret", weak=True),
    Kind("user", r"""(?i:user(?:name)?|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]+""", "identifier", weak=True),
    Kind("endpoint", r"""(?i:https?|jdbc|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|ssh):[a-z:]*//[^\s"'<>]+""", "endpoint", weak=True),
)
SCOPE = 200
PART = "array<struct<kind:int,at:int,skip:int,length:int,valid:boolean>>"


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """Each match with the length of the text skipped before it."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    decisive = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else None
    between = F.split(text, kind.pattern, -1)
    parts = F.transform(F.arrays_zip(found.alias("match"), between.alias("skipped"),
                                     (decisive if kind.group else found).alias("decisive")),
                        lambda part, at: F.struct(
                            F.lit(number).alias("kind"), at.alias("at"), F.length(part["skipped"]).alias("skip"),
                            F.length(part["match"]).alias("length"), (F.length(part["decisive"]) >= kind.least).alias("valid")))
    inside = F.filter(parts, lambda part: part["length"].isNotNull())  # what follows the last match is no match
    return F.when(text.rlike(kind.pattern), inside).otherwise(F.array().cast(PART))


def find_parts(docs: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys``, ``kind`` (its place in ``KINDS``), ``start`` and ``end`` of every valid match, weak ones included."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = (docs.select(*keys, F.concat(*[_matches(text, n, kind) for n, kind in enumerate(KINDS)]).alias("__parts"))
             .filter(F.size("__parts") > 0).dropDuplicates(keys).select(*keys, F.inline("__parts")))
    so_far = Window.partitionBy(*keys, "kind").orderBy("at")
    ends = found.withColumn("end", F.sum(F.col("skip") + F.col("length")).over(so_far))
    return ends.filter("valid").select(*keys, "kind", (F.col("end") - F.col("length")).alias("start"), "end")


def confirm(parts: DataFrame, keys: list[str], scope: int = SCOPE) -> DataFrame:
    """``parts`` without the weak ones that have no complementary part within ``scope`` characters.

    A secret and an identifier or endpoint complement each other, weak or not. The distance is that between the
    nearest ends of both parts.
    """
    def of(test) -> Column:
        return F.col("kind").isin([n for n, kind in enumerate(KINDS) if test(kind)])

    weak, secret = of(lambda kind: kind.weak), of(lambda kind: kind.role == "secret")
    # A part reaches over the grid cells of its scope; non-overlapping matches keep the parts of a cell few.
    reach = F.sequence(F.floor(F.greatest(F.col("start") - scope, F.lit(0)) / scope), F.floor((F.col("end") + scope) / scope))
    near = parts.select(*[F.col(key).alias(f"__{key}") for key in keys], F.col("start").alias("__start"), F.col("end").alias("__end"),
                        secret.alias("__secret"), F.explode(reach).alias("__cell"))
    own = F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))
    candidates = parts.filter(weak).select("*", F.explode(own).alias("__own"))
    same = F.col("__own") == F.col("__cell")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"__{key}"))
    close = (F.col("start") <= F.col("__end") + scope) & (F.col("end") >= F.col("__start") - scope)
    linked = candidates.join(near, same & close & (secret != F.col("__secret")), "left_semi").drop("__own").distinct()
    return parts.filter(~weak).unionByName(linked)


def _digest(spans: Column) -> Column:
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """``doc_id, text_hash, found``: the spans of each row of ``docs``, ordered by start, then kind.

    ``found`` is an array of (start, kind, end), empty for a text without a secret and for a null text. Every
    row gives a row, repeated ones included; other columns are ignored.
    """
    rows = docs.select(id_col, text_col).withColumn("text_hash", F.xxhash64(text_col))
    keys = [id_col, "text_hash"]
    parts = stored(find_parts(rows, keys, text_col), "credential_parts")
    spans = (confirm(parts, keys, scope).groupBy(*keys)
             .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("found"))
             .select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash"), "found"))
    return (rows.select(*keys).join(spans, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash")), "left")
            .select(*keys, F.coalesce("found", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")).alias("found")))


def summarise(found: DataFrame) -> DataFrame:
    """``found`` with counts of the three strong kinds, a digest of their spans, and all spans as text."""
    strong = F.filter("found", lambda span: span["kind"] < 3)

    def count(number: int) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == number)).cast("long")

    counts = {f"n_{KINDS[number].name}": count(number) for number in range(3)}
    return found.withColumns(counts | {"base_sha256": F.sha2(_digest(strong), 256), "spans": _digest(F.col("found"))})


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]",
           scope: int = SCOPE) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; overlapping spans give one mark."""
    spans = (scan(docs, id_col, text_col, scope).filter(F.size("found") > 0).dropDuplicates([id_col, "text_hash"])
             .select(F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash"), F.col("found").alias("__found")))
    text = F.col(text_col)
    nothing = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit(mark))
        return F.struct(F.when(span["start"] >= done["at"], gap).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    clean = F.aggregate("__found", nothing, step, lambda done: F.concat(
        done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return (docs.join(spans, F.col(id_col).eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash")), "left")
            .withColumn(text_col, F.when(F.col("__found").isNotNull(), clean).otherwise(text)).select(*docs.columns))
