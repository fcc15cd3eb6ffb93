"""Find and collapse periodic runs: passages that repeat the same few words over and over.

A run is a stretch of words that repeats its first ``period`` words at least four times and
has six words or more, as long as it goes on; its period is the smallest one that fits.

Periods are searched an octave at a time (1, 2 to 3, 4 to 7, ...). For the octave that
starts at P, texts are laid out in overlapping tiles around a boundary every P words. A run
with a period of the octave holds a boundary whose next 2P words stand once more, that
period later. Such tiles are solved on their own: the values of the Z-functions from the
boundary, forwards and backwards, tell how far the words agree with those a period later.
The fragments are then shuffled by document and period, where those that overlap by a
period or more are stitched together to whole runs.

The work grows with the words times the logarithm of the longest text, also for texts that
consist of one repeated word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipshape.llm.tokens import in_slices
from shipshape.llm.words import WordCodes, scramble, split_words

#: A run repeats its period this often and has at least so many words.
REPEATS, SHORTEST = 4, 6

_FRAGMENTS = "_id long, _text long, period long, first long, stop long"


def _reach(words: np.ndarray, boundary: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """Z-values: how many words from each boundary on equal those its period later.

    ``step`` 1 reads forwards from the boundary, -1 backwards from the word before it.
    """
    at = boundary[:, None] + step * np.arange(most) - (step < 0)
    differs = words[at] != words[at + period[:, None]]
    return np.where(differs.any(axis=1), differs.argmax(axis=1), most)


def fragments(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Fragments of periodic runs in texts given as word codes.

    Yields (text, period, first word, word after the last) arrays per octave of periods.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    words = np.concatenate(texts) if texts else np.zeros(0, np.uint64)
    octave = 1
    text = np.flatnonzero(lengths >= SHORTEST)
    owner = np.repeat(np.arange(len(texts)), lengths)
    words = words[np.isin(owner, text)]
    while len(text):
        lengths_now = lengths[text]
        # Words that occur nowhere else part the texts, so nothing matches across them.
        gap = 6 * octave
        room = lengths_now + gap
        start = np.cumsum(room) - room + gap
        line = scramble(np.arange(gap + room.sum(), dtype=np.uint64) + np.uint64(octave << 40))
        place = np.arange(len(words)) + np.repeat(start - (np.cumsum(lengths_now) - lengths_now), lengths_now)
        line[place] = words
        # A print tells the next 2P words; it grows from prints of half as many.
        prints, size = line, 1
        while size < 2 * octave:
            prints = scramble(prints[:-size] * np.uint64(0x9E3779B97F4A7C15) + prints[size:])
            size *= 2
        boundary = np.arange(gap, len(prints) - 2 * octave, octave)
        later = np.lib.stride_tricks.sliding_window_view(prints, octave)[boundary + octave]
        again = later == prints[boundary, None]
        live = again.any(axis=1)
        boundary, period = boundary[live], again[live].argmax(axis=1) + octave
        # Where the words stand once more even sooner, the period is a multiple of one in an earlier octave.
        sooner = np.lib.stride_tricks.sliding_window_view(prints, octave)[boundary][:, 1:]
        least = ~(sooner == prints[boundary, None]).any(axis=1)
        boundary, period = boundary[least], period[least]
        for some in range(0, len(boundary), max(1, 1_000_000 // octave)):
            b, p = (a[some:some + max(1, 1_000_000 // octave)] for a in (boundary, period))
            first = b - _reach(line, b, p, -1, octave)
            stop = b + p + _reach(line, b, p, 1, 3 * octave)
            whose = np.searchsorted(start, b, side="right") - 1
            yield text[whose], p, first - start[whose], stop - start[whose]
        octave *= 2
        longer = lengths_now >= REPEATS * octave
        words = words[np.repeat(longer, lengths_now)]
        text = text[longer]


def _merged(text: np.ndarray, period: np.ndarray, first: np.ndarray, stop: np.ndarray) -> list[np.ndarray]:
    """Join neighbouring fragments of one text and period that overlap by a period or more."""
    order = np.lexsort((first, period, text))
    text, period, first, stop = (a[order] for a in (text, period, first, stop))
    new = np.append(True, (text[1:] != text[:-1]) | (period[1:] != period[:-1])
                    | (stop[:-1] - first[1:] < period[1:]))[:len(text)]
    head = np.flatnonzero(new)
    return [text[head], period[head], first[head], np.maximum.reduceat(stop, head) if len(head) else stop]


def _tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _FRAGMENTS.split(", ")]
    codes = WordCodes(300_000)
    for batch in batches:
        keys = [batch.column(k).to_numpy() for k in range(2)]
        for start, texts in in_slices(batch.column(2).to_pylist()):
            for found in fragments([codes.of(split_words(t)) for t in texts]):
                text, period, first, stop = _merged(*found)
                yield pa.record_batch([pa.array(k[start + text]) for k in keys]
                                      + [pa.array(a.astype(np.int64)) for a in (period, first, stop)], names=names)


def _keys() -> list[Column]:
    # Rows with equal ids and texts have equal runs, so the two need not be told apart.
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("_id"), F.xxhash64("text").alias("_text")]


def _runs(docs: DataFrame) -> DataFrame:
    """The runs of each text: _id, _text, runs."""
    found = docs.select(*_keys(), F.col("text").cast("string")).mapInArrow(_tiles, _FRAGMENTS)
    line = Window.partitionBy("_id", "_text", "period").orderBy("first")
    before = F.max("stop").over(line.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(before - F.col("first") < F.col("period"), F.lit(True)).cast("int")
    stitched = found.withColumn("_new", apart).withColumn("_run", F.sum("_new").over(line)).groupBy(
        "_id", "_text", "period", "_run").agg(F.min("first").alias("start"), F.max("stop").alias("stop"))
    length = F.col("stop") - F.col("start")
    whole = stitched.where((length >= REPEATS * F.col("period")) & (length >= SHORTEST))
    # A stretch with a period also has its multiples; the smallest one counts.
    smallest = whole.groupBy("_id", "_text", "start", "stop").agg(F.min("period").alias("period"))
    return smallest.groupBy("_id", "_text").agg(F.array_sort(F.collect_list(
        F.struct("start", "period", length.alias("length")))).alias("runs"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and more) with every periodic run cut down to its first period.

    A word goes when any run holds it after the run's first ``period`` words. Texts that
    lose words are given as the words left with single spaces; others stay as they are.
    Adds n_words, n_removed and runs: an array of start (in words from 0), period and
    length, in that order. These replace columns of the same names. Null and empty texts
    have no runs and stay. Rows with one doc_id are judged one by one.
    """
    kept = docs.drop("n_words", "n_removed", "runs")
    found = _runs(kept)
    keyed = kept.select("*", *_keys())
    joined = keyed.join(found, ["_id", "_text"], "left").select(*kept.columns, "runs")
    names, text_at = kept.columns, kept.columns.index("text")

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = [], [], []
            for text, runs in zip(batch.column(text_at).to_pylist(), batch.column(len(names)).to_pylist(), strict=True):
                own = split_words(text)
                words.append(len(own))
                removed.append(0)
                if runs:
                    gone = np.zeros(len(own) + 1, dtype=np.int64)
                    for run in runs:
                        gone[run["start"] + run["period"]] += 1
                        gone[run["start"] + run["length"]] -= 1
                    stays = np.cumsum(gone[:-1]) == 0
                    removed[-1] = int(len(own) - stays.sum())
                    text = b" ".join([own[k] for k in np.flatnonzero(stays)]).decode("utf-8", "surrogatepass")
                texts.append(text)
            columns = [*batch.columns[:-1], pa.array(words, pa.int64()), pa.array(removed, pa.int64()), batch.column(len(names))]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=[*names, "n_words", "n_removed", "runs"])

    schema = joined.select(*names, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                           "runs").schema
    none = F.expr("cast(array() as array<struct<start: long, period: long, length: long>>)")
    return joined.mapInArrow(collapse, schema).withColumn("runs", F.coalesce("runs", none))
