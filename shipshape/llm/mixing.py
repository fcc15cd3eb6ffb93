"""Mix sources to target weights by entropy balancing.

Every document gets the rate closest to 1, in relative entropy, such that each
source's words meet its target and no rate exceeds a cap. The solution tilts rates
exponentially in a document's words, ``rate = min(cap, exp(tilt * words / mean))``,
with one tilt per source. The tilts minimise a convex dual, which Newton steps solve:
each step is one grouped sum over the corpus' (source, words) counts.

Rates become whole copies by a fixed pseudo-random rounding; the words it misses a
target by are then made up by changing the copies of a few documents by one.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipshape.llm.tables import stored
from shipshape.operators.keys import assign_dense_ids

#: Words are runs of anything but ASCII white space.
WORDS = r"[^\x20\x09-\x0D]+"
#: A tilt that sends every rate to the cap or to zero.
STEEPEST = 1e9

_KEY = "_source_key"


def word_count(text: Column) -> Column:
    """The number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    # A join key that tells a null source from every name.
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("-"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: float = 3) -> DataFrame:
    """Targets of sources (source, source_size) that share all words by weight.

    In code-point order, null last, the sources take ``weights`` in turn. No target
    exceeds ``cap`` times its source's size; what that leaves over is shared among the
    others by weight until none is above its limit. Adds weight and target.
    """
    numbered = assign_dense_ids(sizes, [F.asc_nulls_last("source")], "_rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighted = stored(numbered.withColumn("weight", turn).drop("_rank"), "source-weights")
    limit = F.col("source_size") * F.lit(float(cap))
    level, capped = 0.0, -1
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        total, taken, free, n = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
            F.count(F.when(full, 1))).first()
        if n == capped or not free:
            break
        level, capped = ((total or 0) - (taken or 0.0)) / free, n
    return weighted.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def balance(cells: DataFrame, targets: DataFrame, cap: float = 3, tolerance: float = 1e-4) -> DataFrame:
    """The tilt of every source by Newton's method on the dual.

    ``cells`` counts documents by source key and size (``size`` above 0, ``n``);
    ``targets`` has the source key, mean size and target. A step that would leave the
    interval known to hold the solution is replaced by halving it, so the iteration
    always ends. Returns ``targets`` with ``tilt``.
    """
    top = F.col("target") >= F.col("source_size") * F.lit(cap * (1 - 1e-9))
    none = F.col("target") <= 0
    state = targets.select(
        _KEY, "mean_size", "target",
        F.when(none, -STEEPEST).when(top, STEEPEST).otherwise(0.0).alias("tilt"),
        F.lit(-STEEPEST).alias("low"), F.lit(STEEPEST).alias("high"), (top | none).alias("done"))
    state = stored(state, "tilts")
    x = F.col("size") / F.col("mean_size")
    rate = F.exp(F.col("tilt") * x)
    mass = F.col("n") * F.col("size")
    while state.where(~F.col("done")).limit(1).count():
        sums = cells.join(state, _KEY).groupBy(_KEY).agg(
            F.sum(mass * F.least(rate, F.lit(float(cap)))).alias("words"),
            F.sum(F.when(rate < cap, mass * x * rate).otherwise(0.0)).alias("slope"))
        over = F.col("words") - F.col("target")
        low = F.when(over < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - over / F.when(F.col("slope") > 0, F.col("slope"))
        # Intervals span many magnitudes, so halve them on a root scale.
        root = lambda c: F.signum(c) * F.pow(F.abs(c), F.lit(0.2))
        middle = F.pow(F.abs(root(low) + root(high)) / 2, F.lit(5.0)) * F.signum(root(low) + root(high))
        done = (F.col("done") | (F.abs(over) <= F.col("target") * tolerance)
                | (high - low <= F.abs(F.col("tilt")) * 1e-12))
        state = stored(state.join(sums, _KEY, "left").select(
            _KEY, "mean_size", "target",
            F.when(done, F.col("tilt")).when((newton > low) & (newton < high), newton)
            .otherwise(middle).alias("tilt"),
            low.alias("low"), high.alias("high"), F.coalesce(done, F.lit(True)).alias("done")), "tilts")
    return targets.join(state.select(_KEY, "tilt"), _KEY)


def _copies(cap: int) -> Column:
    # Rounds up with the rate's fraction as probability, always alike for a document.
    u = F.pmod(F.xxhash64(F.lit("copies"), F.col("doc_id")), F.lit(1 << 32)) / float(1 << 32)
    rate = F.least(F.exp(F.col("tilt") * F.col("size") / F.col("mean_size")), F.lit(float(cap)))
    return F.least(F.floor(F.when(F.col("size") > 0, rate).otherwise(1.0) + u), F.lit(cap)).cast("int")


def _repairs(counts: pd.DataFrame) -> pd.DataFrame:
    """Which sizes to change, largest first, so that one source's missing words vanish.

    ``counts`` has a row per document size of the source, however many documents.
    """
    gap = counts["target"].iloc[0] - (counts["size"] * counts["copies"]).sum()
    sign, room = (1, "can_grow") if gap > 0 else (-1, "can_shrink")
    gap, changes = abs(gap), []
    for size, free in counts.sort_values("size", ascending=False)[["size", room]].itertuples(index=False):
        count = min(int(free), int(gap // size))
        gap -= count * size
        if count:
            changes.append((counts[_KEY].iloc[0], size, sign, count, int(free)))
    return pd.DataFrame(changes, columns=[_KEY, "size", "change", "count", "among"])


def _rounded(sized: DataFrame, tilts: DataFrame, cap: int) -> DataFrame:
    # Every document's copies by its source's rate, before the repairs.
    return sized.join(tilts, _KEY).withColumn(
        "copies", F.when(F.col("size") > 0, _copies(cap)).otherwise(1)).drop("mean_size", "tilt")


def _repaired(rounded: DataFrame, changed: DataFrame) -> DataFrame:
    same = ((F.col(_KEY) == F.col("_changed_key")) & (F.col("size") == F.col("_changed_size"))
            & F.col("doc_id").eqNullSafe(F.col("_changed_id")))
    return rounded.join(changed, same, "left").withColumn(
        "copies", (F.col("copies") + F.coalesce("_change", F.lit(0))).cast("int")).drop(*changed.columns)


def _solved(sized: DataFrame, weights: tuple[float, ...], cap: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sources' tilts, all documents with their rounded copies, and the few that repairs change."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.count(F.when(F.col("size") > 0, 1)).alias("_filled"))
    targets = source_targets(sizes, weights, cap).withColumn(_KEY, _source_key(F.col("source"))).withColumn(
        "mean_size", F.coalesce(F.col("source_size") / F.when(F.col("_filled") > 0, F.col("_filled")), F.lit(1.0)))
    cells = stored(sized.where("size > 0").groupBy(_KEY, "size").agg(F.count(F.lit(1)).alias("n")), "cells")
    tilts = stored(balance(cells, targets.drop("source"), cap), "balanced").select(
        _KEY, "source_size", "target", "mean_size", "tilt")

    rounded = stored(_rounded(sized, tilts, cap), "rounded")
    filled = rounded.where("size > 0")
    repairs = filled.groupBy(_KEY, "size").agg(
        F.first("target").alias("target"), F.sum("copies").alias("copies"),
        F.count(F.when(F.col("copies") < cap, 1)).alias("can_grow"),
        F.count(F.when(F.col("copies") > 0, 1)).alias("can_shrink"),
    ).groupBy(_KEY).applyInPandas(
        _repairs, f"{_KEY} string, size long, change int, count long, among long")

    # The documents of a size that change are the first by a hash. Few can be among them,
    # so the others are left out before ranking.
    order = F.xxhash64(F.lit("repair"), F.col("doc_id"))
    share = F.pmod(order, F.lit(1 << 32)) / float(1 << 32)
    near = (F.col("count") + 6 * F.sqrt("count") + 20) / F.col("among")
    free = F.when(F.col("change") > 0, F.col("copies") < cap).otherwise(F.col("copies") > 0)
    ranked = filled.join(repairs, [_KEY, "size"]).where(free & (share <= near)).withColumn(
        "_place", F.row_number().over(Window.partitionBy(_KEY, "size").orderBy(share, "doc_id")))
    changed = ranked.where(F.col("_place") <= F.col("count")).groupBy(
        F.col(_KEY).alias("_changed_key"), F.col("size").alias("_changed_size"), F.col("doc_id").alias("_changed_id")).agg(
        F.first("change").alias("_change"))
    return tilts, rounded, changed


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("source", F.col("source").cast("string")).withColumn(
        "size", word_count(F.col("text"))).withColumn(_KEY, _source_key(F.col("source")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """Choose whole copies, 0 to ``cap``, of ``docs`` (doc_id, source, text) by target.

    Targets are those of ``source_targets``. Returns doc_id, source, size (words),
    source_size, target and copies. A null text has no words; documents without words
    keep one copy, or a second by rounding never matters as they add none. Rows that
    repeat a document get equal copies. An empty table gives no rows. The same
    documents always get the same copies.
    """
    sized = stored(_sized(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    _, rounded, changed = _solved(sized, weights, cap)
    return _repaired(rounded, changed).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), cap: int = 3) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with all their columns.

    A row's copies follow from its source's rate, so texts stay where they are: only the
    sources' rates and the few repaired documents are joined to them.
    """
    own = F.struct(*[F.col(c) for c in docs.columns]).alias("_row")
    rows = docs.select("doc_id", "source", "text", own)
    tilts, _, changed = _solved(stored(_sized(rows).drop("text", "_row"), "sizes"), weights, cap)
    taken = _repaired(_rounded(_sized(rows).drop("text"), tilts, cap), stored(changed, "repaired"))
    return taken.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("_row.*")
