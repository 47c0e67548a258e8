"""Keyed history operators: type 1 (latest row per key), type 2 (versions), validity windows.

Design notes for large inputs:

* Type 1 is a hash aggregation of ``max(struct(order..., values...))`` per key, so partial
  aggregation combines rows map-side before the shuffle; a hot key costs one row per partition.
* Type 2 first reduces to one row per key and sequence (also a partial aggregation), then runs one
  window chain over data hash-partitioned by key: the change flag (``lag``), the version number
  (running ``sum``), the version's first and last row (aggregation by key and version, which reuses
  the key partitioning) and the end stamp (``lead``). The whole chain costs a single shuffle.
* Ties and NULLs follow Spark's struct ordering: fields compared left to right, NULL lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import cut_lineage

START = "__START_AT"
END = "__END_AT"


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column | str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Type 1 history: the row with the greatest ``order`` per key, columns in ``columns`` order.

    ``order`` lists the comparison in priority order; every column of the output is appended after it
    so that full ties resolve to the greatest values, column by column, NULL lowest.
    """
    keys = _names(keys)
    columns = list(columns or df.columns)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(f"__v{i}") for i, c in enumerate(columns)])
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(*[F.col(f"__best.__v{i}").alias(c) for i, c in enumerate(columns)])


def reject_nulls(df: DataFrame, keys: Sequence[str] | str, sequence: str) -> DataFrame:
    """Rows usable by a keyed merge: every key column and the sequence present."""
    cond = F.col(sequence).isNotNull()
    for k in _names(keys):
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def rejection_counts(df: DataFrame, keys: Sequence[str] | str, sequence: str) -> DataFrame:
    """``null_key`` and ``null_sequence`` counts for a keyed merge, in one pass (zeros included)."""
    key_missing = None
    for k in _names(keys):
        key_missing = F.col(k).isNull() if key_missing is None else (key_missing | F.col(k).isNull())
    counts = df.agg(F.count_if(key_missing).alias("null_key"),
                    F.count_if(~key_missing & F.col(sequence).isNull()).alias("null_sequence"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("null_key").alias("reason"), F.col("null_key").cast("bigint").alias("rows")),
        F.struct(F.lit("null_sequence").alias("reason"), F.col("null_sequence").cast("bigint").alias("rows")),
    )).alias("r")).select("r.reason", "r.rows")


def scd2(changes: DataFrame, keys: Sequence[str] | str, sequence: str, track: Sequence[str] | None = None,
         columns: Sequence[str] | None = None, prefer: Sequence[Column | str] = (),
         unique: bool = False, split_hot_keys: bool = True) -> DataFrame:
    """Type 2 history from a change feed.

    Per key and sequence value one row is kept: the greatest by ``prefer`` (for example the load that
    delivered it), then by the values column by column, NULL lowest. Rows are then ordered by
    ``sequence``; a row opens a new version when a tracked column differs (NULL equals NULL) from the
    previous row, otherwise it updates the open version in place. A version shows its last row's
    values, starts at its first row's sequence and ends where the next version starts (NULL for the
    last). With ``track=None`` every value column is tracked. ``unique=True`` states that the feed
    already holds one row per key and sequence value, which saves the reduction and its shuffle.

    With ``split_hot_keys`` (the default) a key's rows may spread over several tasks
    (``_versions_split``), so one key holding a large share of the feed does not land in one task.
    Callers whose keys are known to stay small (for example one row per key and load day) can turn
    it off and save the extra shuffles.
    """
    keys = _names(keys)
    columns = list(columns or changes.columns)
    values = [c for c in columns if c not in keys]
    track = list(track) if track is not None else [c for c in values if c != sequence]
    prefer_cols = [F.col(p) if isinstance(p, str) else p for p in prefer]

    usable = reject_nulls(changes, keys, sequence)
    if unique:
        one_per_seq = usable.select(*keys, F.col(sequence).alias("__seq"),
                                    *[F.col(c).alias(f"__c_{c}") for c in values])
    else:
        pick = F.struct(*[p.alias(f"__p{i}") for i, p in enumerate(prefer_cols)],
                        *[F.col(c).alias(c) for c in columns])
        one_per_seq = (usable.groupBy(*keys, F.col(sequence).alias("__seq"))
                       .agg(F.max(pick).alias("__row"))
                       .select(*keys, "__seq", *[F.col(f"__row.{c}").alias(f"__c_{c}") for c in values]))

    if split_hot_keys:
        return _versions_split(one_per_seq, keys, values, track, columns)

    by_key = Window.partitionBy(*keys).orderBy("__seq")
    changed = None
    for t in track:
        diff = ~F.col(f"__c_{t}").eqNullSafe(F.lag(f"__c_{t}").over(by_key))
        changed = diff if changed is None else (changed | diff)
    first = F.lag("__seq").over(by_key).isNull()
    flagged = (one_per_seq.repartition(*keys)
               .withColumn("__new", F.when(first | changed, 1).otherwise(0))
               .withColumn("__ver", F.sum("__new").over(by_key.rowsBetween(Window.unboundedPreceding, 0))))

    last_row = F.struct(F.col("__seq"), *[F.col(f"__c_{c}").alias(c) for c in values])
    versions = (flagged.groupBy(*keys, "__ver")
                .agg(F.min("__seq").alias(START), F.max(last_row).alias("__last")))
    out = versions.withColumn(END, F.lead(START).over(Window.partitionBy(*keys).orderBy(START)))
    return out.select(*[F.col(k) if k in keys else F.col(f"__last.{k}").alias(k) for k in columns],
                      F.col(START), F.col(END))


def _versions_split(rows: DataFrame, keys: list, values: list, track: list, columns: list,
                    partitions: int | None = None) -> DataFrame:
    """Type 2 versions from one row per key and ``__seq``, with no per-key window.

    1. Rows are range-partitioned on (key, sequence); a hot key covers several contiguous ranges.
    2. Inside a range, ``lag`` gives each row its predecessor; the first row of a key in a range takes
       the last row of the previous range when that row has the same key (one row per range).
    3. A changed row opens a version. Version numbers are running sums of those flags inside the
       range plus, for keys that started in an earlier range, the flags of those earlier ranges
       (a table with at most two rows per range).
    4. Versions are aggregated by (key, version number), and each version ends where version + 1
       starts, found by an equi-join instead of a window over the key.
    """
    spark = rows.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tcols = [f"__c_{t}" for t in track]
    ranged = (rows.repartitionByRange(partitions, *[F.col(k) for k in keys], F.col("__seq"))
              .withColumn("__pid", F.spark_partition_id()))
    ranged = cut_lineage(ranged)  # the range boundaries and partition ids are read several times below

    # last row of every range: the predecessor of the next range's first row
    last = (ranged.groupBy("__pid")
            .agg(F.max(F.struct(*[F.col(k) for k in keys], F.col("__seq"), *[F.col(c) for c in tcols])).alias("__l"))
            .select((F.col("__pid") + 1).alias("__pid"),
                    *[F.col(f"__l.{k}").alias(f"__bk_{k}") for k in keys],
                    *[F.col(f"__l.{c}").alias(f"__b{c}") for c in tcols]))
    in_range = Window.partitionBy("__pid", *keys).orderBy("__seq")
    with_prev = ranged.select(
        "*", F.row_number().over(in_range).alias("__rn"),
        *[F.lag(c).over(in_range).alias(f"__prev{c}") for c in tcols])
    joined = with_prev.join(F.broadcast(last), "__pid", "left")
    same_key = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"__bk_{k}"))
        same_key = eq if same_key is None else (same_key & eq)
    has_prev = (F.col("__rn") > 1) | F.coalesce(same_key, F.lit(False))
    changed = None
    for c in tcols:
        prev = F.when(F.col("__rn") > 1, F.col(f"__prev{c}")).otherwise(F.col(f"__b{c}"))
        diff = ~F.col(c).eqNullSafe(prev)
        changed = diff if changed is None else (changed | diff)
    flagged = joined.withColumn("__new", F.when(~has_prev | changed, 1).otherwise(0)).select(
        *keys, "__seq", "__pid", "__new", *[F.col(f"__c_{v}") for v in values])
    local = flagged.withColumn("__local", F.sum("__new").over(in_range.rowsBetween(Window.unboundedPreceding, 0)))

    # keys that can span ranges are the first and last key of each range
    ends = (ranged.groupBy("__pid")
            .agg(F.min(F.struct(*keys)).alias("__first"), F.max(F.struct(*keys)).alias("__lastk")))
    edge_keys = (ends.select("__pid", F.explode(F.array("__first", "__lastk")).alias("__k"))
                 .select("__pid", *[F.col(f"__k.{k}").alias(k) for k in keys]).distinct())
    edge_flags = (flagged.join(F.broadcast(edge_keys), ["__pid", *keys], "left_semi")
                  .groupBy("__pid", *keys).agg(F.sum("__new").alias("__flags")))
    offsets = edge_flags.select(
        "__pid", *keys,
        F.coalesce(F.sum("__flags").over(Window.partitionBy(*keys).orderBy("__pid")
                                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    numbered = (local.join(F.broadcast(offsets), ["__pid", *keys], "left")
                .withColumn("__ver", F.col("__local") + F.coalesce(F.col("__off"), F.lit(0))))

    last_row = F.struct(F.col("__seq"), *[F.col(f"__c_{c}").alias(c) for c in values])
    versions = (numbered.groupBy(*keys, "__ver")
                .agg(F.min("__seq").alias(START), F.max(last_row).alias("__last")))
    following = versions.select(*[F.col(k).alias(f"__n_{k}") for k in keys],
                                (F.col("__ver") - 1).alias("__n_ver"), F.col(START).alias(END))
    cond = F.col("__ver") == F.col("__n_ver")
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"__n_{k}"))
    out = versions.join(following, cond, "left")
    return out.select(*[F.col(k) if k in keys else F.col(f"__last.{k}").alias(k) for k in columns],
                      F.col(START), F.col(END))


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions only."""
    return history.filter(F.col(END).isNull())


def as_of(history: DataFrame, at) -> DataFrame:
    """The versions valid at moment ``at``: started at or before it and not yet ended."""
    at = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    return history.filter((F.col(START) <= at) & (F.col(END).isNull() | (at < F.col(END))))


def effective_end_dates(df: DataFrame, partition: Sequence[str] | str, start: str,
                        tiebreak: Sequence[Column | str] = (), out: str = "end_date") -> DataFrame:
    """End each row the day before the next row of its partition starts; the last row stays open.

    Rows are ordered by ``start`` (NULL first) and then by ``tiebreak`` (NULL first).
    """
    order = [F.col(start).asc_nulls_first()]
    order += [(F.col(t) if isinstance(t, str) else t).asc_nulls_first() for t in tiebreak]
    w = Window.partitionBy(*_names(partition)).orderBy(*order)
    return df.withColumn(out, F.date_sub(F.lead(start).over(w), 1))


def running_winners(df: DataFrame, keys: Sequence[str] | str, period: str, order: Sequence[Column | str],
                    columns: Sequence[str]) -> DataFrame:
    """The succession of type 1 winners per key when the table is refreshed once per ``period``.

    At each period the type 1 row of a key is the greatest (by ``order``, then ``columns``) among the
    rows delivered in that period or before. The result has one row per key and distinct winner with
    ``__from`` (first period it wins) and ``__until`` (first period it no longer wins, NULL if it still
    does). Rows are first reduced to the best per key and period, so a key's window holds at most one
    row per period however many rows the key has.
    """
    keys = _names(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = F.struct(*[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in columns])
    per_period = df.groupBy(*keys, F.col(period).alias("__period")).agg(F.max(ranked).alias("__best"))
    w = Window.partitionBy(*keys).orderBy("__period")
    running = per_period.withColumn(
        "__win", F.max("__best").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    changes = (running.withColumn("__prev", F.lag("__win").over(w))
               .filter(~F.col("__prev").eqNullSafe(F.col("__win"))))
    winners = changes.withColumn("__until", F.lead("__period").over(w))
    return winners.select(*keys, *[F.col(f"__win.{c}").alias(c) for c in columns if c not in keys],
                          F.col("__period").alias("__from"), "__until")


def cumulative_before(probes: DataFrame, probe_key: str, probe_time: str, facts: list) -> DataFrame:
    """As-of aggregation: for each probe, running maxima over the facts of its key strictly before it.

    ``facts`` is a list of ``(frame, key, time, {output name: column})``; each output is the running
    ``max`` (NULL lowest) of that column over its own frame. Probes and every fact frame are unioned
    and walked once per key in time order, so nothing is paired and several lookups on the same key
    share one shuffle. A probe time of NULL means "after all facts". Facts should already be reduced
    (for example to one row per key and day).
    """
    probe_cols = probes.columns
    time_type = facts[0][0].schema[facts[0][2]].dataType
    outputs = {name: frame.schema[src].dataType for frame, _, _, aggs in facts for name, src in aggs.items()}
    far = F.lit("9999-12-31").cast(time_type)
    # a probe without key matches no fact; keeping it out of the walk keeps NULL keys from
    # piling up in one window partition
    keyless = probes.filter(F.col(probe_key).isNull()).select(
        *probe_cols, *[F.lit(None).cast(t).alias(n) for n, t in outputs.items()])
    probes = probes.filter(F.col(probe_key).isNotNull())
    parts = [probes.select(F.col(probe_key).alias("__k"), F.coalesce(F.col(probe_time), far).alias("__t"),
                           F.lit(0).alias("__is_fact"), F.struct(*[F.col(c) for c in probe_cols]).alias("__probe"),
                           *[F.lit(None).cast(t).alias(n) for n, t in outputs.items()])]
    probe_type = parts[0].schema["__probe"].dataType
    for frame, key, time_col, aggs in facts:
        parts.append(frame.filter(F.col(key).isNotNull()).select(F.col(key).alias("__k"), F.col(time_col).alias("__t"), F.lit(1).alias("__is_fact"),
                                  F.lit(None).cast(probe_type).alias("__probe"),
                                  *[(F.col(aggs[n]) if n in aggs else F.lit(None).cast(t)).alias(n)
                                    for n, t in outputs.items()]))
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    # At equal times the probe sorts first, so facts of the probe's own time are not "before" it.
    w = (Window.partitionBy("__k").orderBy("__t", "__is_fact")
         .rowsBetween(Window.unboundedPreceding, 0))
    walked = unioned.select("__is_fact", "__probe", *[F.max(n).over(w).alias(n) for n in outputs])
    found = walked.filter(F.col("__is_fact") == 0).select(
        *[F.col(f"__probe.{c}").alias(c) for c in probe_cols], *outputs.keys())
    return found.unionByName(keyless)


def states_over_time(winners: DataFrame, key: str, match: str, facts: list) -> DataFrame:
    """Each winner with the running maxima of its facts, once per period in which either changed.

    ``winners`` comes from ``running_winners`` with the single ``key``. ``facts`` is a list of ``(frame, key, period, {output
    name: column})`` with one row per key and period, found by the winner's ``match`` column; an output is the ``max``
    (NULL lowest) of its column over all periods up to the row's own, ``__period``. Periods before a winner's first count there.
    """
    outputs = {name: frame.schema[source].dataType for frame, _, _, columns in facts for name, source in columns.items()}
    spans = winners.select(key, F.col(match).alias("__match"), "__from", "__until")
    changes = winners.select(key, "__from", F.col("__from").alias("__period"), *[F.lit(None).cast(t).alias(n) for n, t in outputs.items()])
    for frame, fact_key, period, columns in facts:
        known = frame.select(F.col(fact_key).alias("__match"), F.col(period).alias("__fact"), *[F.col(c).alias(n) for n, c in columns.items()])
        met = spans.join(known, "__match").filter(F.col("__until").isNull() | (F.col("__fact") < F.col("__until")))
        changes = changes.unionByName(
            met.groupBy(key, "__from", F.greatest("__fact", "__from").alias("__period")).agg(*[F.max(n).alias(n) for n in columns]),
            allowMissingColumns=True)
    per_period = changes.groupBy(key, "__from", "__period").agg(*[F.max(n).alias(n) for n in outputs])
    so_far = Window.partitionBy(key, "__from").orderBy("__period").rowsBetween(Window.unboundedPreceding, 0)
    return (per_period.select(key, "__from", "__period", *[F.max(n).over(so_far).alias(n) for n in outputs])
            .join(winners, [key, "__from"]))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``row_count`` of ``after``, and the rows ``removed`` and ``added`` since ``before``, in one row.

    Whole rows are compared, repeats counted, NULL equal to NULL. Copies are added up before they are shuffled.
    """
    signed = before.withColumn("__n", F.lit(-1)).unionByName(after.withColumn("__n", F.lit(1)))
    per_row = signed.groupBy(*before.columns).agg(F.sum("__n").alias("__net"), F.count_if(F.col("__n") > 0).alias("__after"))
    return per_row.agg(F.coalesce(F.sum("__after"), F.lit(0)).alias("row_count"),
                       F.coalesce(F.sum(F.greatest(-F.col("__net"), F.lit(0))), F.lit(0)).alias("removed"),
                       F.coalesce(F.sum(F.greatest(F.col("__net"), F.lit(0))), F.lit(0)).alias("added"))
