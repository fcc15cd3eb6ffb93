"""Document fingerprints by consistent weighted sampling.

A document is its words, weighted by how often they occur. Each of ``SAMPLES`` samples
draws one (word, level) pair: gamma-distributed values that depend only on the word and
the sample decide at which level of a word's weight it would be drawn and how early, and
the earliest word wins. Two documents draw the same pair with a probability equal to
their generalised Jaccard similarity, the sum of the smaller weights over the sum of the
larger ones, so the share of equal samples estimates it.

Everything is built from DataFrame functions. Words are counted inside their row, and
the samples of a document are minima of a grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
#: Samples that one row of the aggregate computes; more would outgrow compiled code.
TOGETHER = 4
#: The sample of a document without words.
NOTHING = -1


def weighted_words(text: Column) -> Column:
    """The distinct words of a text as structs of a 64-bit code and a count, [] for none.

    Words are runs of anything but ASCII white space. Sorted codes put equal words side
    by side, so a word's count is the distance between the ends of neighbouring runs.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    codes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))
    ends = lambda c: F.filter(F.sequence(F.lit(1), F.size(c)), lambda i: F.coalesce(F.get(c, i) != F.get(c, i - 1), F.lit(True)))
    counted = lambda c, e: F.zip_with(e, F.concat(F.array(F.lit(0)), F.slice(e, 1, F.size(e) - 1)), lambda end, before: F.struct(
        F.get(c, before).alias("word"), (end - before).alias("count")))
    # A one-element transform gives a computed array a name, so that it is computed once.
    once = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))
    return F.when(F.size(words) > 0, once(codes, lambda c: once(ends(c), lambda e: counted(c, e)))).otherwise(F.array())


def _uniform(code: Column, part: int) -> Column:
    # One of two numbers between 0 and 1 from 32 bits of a code each.
    return (F.shiftrightunsigned(code, 32 * part).bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(0.5)) * F.lit(2.0 ** -32)


def _draws(words: DataFrame, keys: list[str]) -> DataFrame:
    """How early every word is drawn in ``TOGETHER`` samples from ``_first`` on, as _t0, _t1 ...

    A sample gives a word gamma-distributed values r and c, both of shape 2, and a shift.
    Levels of its weight are r apart on a logarithmic scale, and the word is drawn at the
    highest level it reaches, at the time c * exp(-r * (level + 1 - shift)). r and c are
    sums of two exponential values. Taking the ratio of c's two parts as the part of r
    above the shift makes the time at level 0 an exponential value itself. As only the
    order counts, 1 - exp(-time) stands for the time, which at level 0 is a plain uniform
    number. A weight of 1 reaches level 0 only, so most words need no logarithm. Equal
    times mean the same word at the same level.
    """
    each = range(TOGETHER)
    col = lambda name, k: F.col(f"_{name}{k}")
    sample = lambda k: F.col("_first") + k
    kept = [*keys, "_first", "_word", "_count"]
    plain = words.select(*kept, *[
        ((F.shiftrightunsigned(F.xxhash64("_word", sample(k)), 11) + F.lit(0.5)) * F.lit(2.0 ** -53)).alias(f"_u{k}")
        for k in each])

    # exp(-r) where the weight reaches level 1 or more, else null.
    def step(k: int) -> Column:
        other = F.xxhash64(sample(k), "_word")
        late = F.lit(1.0) - col("u", k)
        above = F.ln(late) / F.ln(late * _uniform(other, 0))
        return F.when((F.col("_count") > 1) & (F.pow(late, F.col("_count") - 1) <= _uniform(other, 0)),
                      above * _uniform(other, 1))

    steps = plain.select(*kept, *[col("u", k) for k in each], *[step(k).alias(f"_g{k}") for k in each])

    def time(k: int) -> Column:
        below = _uniform(F.xxhash64(sample(k), "_word"), 1)
        level = F.floor(F.ln(below / F.col("_count")) / F.ln(col("g", k)))
        return F.when(col("g", k).isNull(), col("u", k)).otherwise(
            F.lit(1.0) - F.pow(F.lit(1.0) - col("u", k), F.pow(col("g", k), level)))

    return steps.select(*keys, "_first", *[F.when(F.col("_word").isNotNull(), time(k)).alias(f"_t{k}") for k in each])


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint the ``text`` of every row of ``docs``.

    Returns ``keys`` and samples, an array of ``SAMPLES`` numbers. Rows with equal keys
    are fingerprinted together, as one document each word of which weighs as much as in
    the row where it is most frequent. Null and empty texts draw nothing and are equal
    to each other only. When ``docs`` is already partitioned by some of the keys,
    nothing is shuffled.
    """
    words = docs.select(*keys, F.explode_outer(weighted_words(F.col(text))).alias("_w")).select(
        *keys, F.col("_w.word").alias("_word"), F.col("_w.count").alias("_count"),
        F.explode(F.sequence(F.lit(0), F.lit(SAMPLES - TOGETHER), F.lit(TOGETHER))).alias("_first"))
    drawn = _draws(words, keys).groupBy(*keys, "_first").agg(*[F.min(f"_t{k}").alias(f"_s{k}") for k in range(TOGETHER)])
    low = [F.when(F.col(f"_s{k}").isNull(), F.lit(NOTHING)).otherwise(
        F.xxhash64(f"_s{k}").bitwiseAND(F.lit(0xFFFFFFFF))) for k in range(TOGETHER)]
    parts = drawn.select(*keys, F.struct("_first", F.array(*low).alias("samples")).alias("_part"))
    return parts.groupBy(*keys).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list("_part")), lambda p: p["samples"])).alias("samples"))


def likeness(one: Column, other: Column) -> Column:
    """The estimated generalised Jaccard similarity of two fingerprints, 0 to 1."""
    same = F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda x: x)
    return F.size(same) / F.lit(float(SAMPLES))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits a sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
