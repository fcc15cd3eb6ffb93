"""Remove passages that an earlier document already holds.

The corpus is a De Bruijn graph of words: every window of ``WINDOW`` consecutive words
is an edge between its first and its last words. A window is repeated when a document
with a smaller id has the same edge.

Each window has an anchor, the least of the hashed word runs inside it, and neighbouring
windows mostly share theirs, so a document falls into short unbranched pieces of edges
with one anchor. Equal windows have equal anchors. The anchor therefore names the bucket
where a piece meets all others that could repeat it, and a task sends all its pieces of one
bucket as a single row. In the bucket each edge learns its first document and its place
there. Pieces that continue each other in both documents are then compacted to long spans
with the coordinates of their source.

Windows that repeat inside one task's documents are settled there and need no comparing,
so a passage that very many documents share reaches its bucket once per task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipshape.llm.tokens import in_slices
from shipshape.llm.words import WordCodes, run_codes, split_words
from shipshape.llm.workers import frugal
from shipshape.session import range_partitions

WINDOW = 13
#: Words of the runs that anchors are chosen from.
ANCHOR = 5
#: Buckets for each shuffle partition; a task holds one bucket's windows at a time.
BUCKETS = 8
#: Bytes of a window's code. Only windows of one bucket are compared.
CODE = 7
#: Stands for a null doc_id, which counts as larger than all others.
LAST = 2**63 - 1

_PIECE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


_REPEATS = "doc_id long, tag int, start int, windows int, source_id long, source_start int"
_SPAN = np.dtype([("doc_id", "<i8"), ("tag", "<i4"), ("start", "<i4"), ("windows", "<i4"), ("source_id", "<i8"),
                  ("source_start", "<i4")])
#: Rows of a bucket hold its pieces' documents (as differences), tags, starts and sizes, compressed
#: column after column, and then their windows' codes. Rows of a negative bucket hold settled spans.
_SENT = "bucket int, pieces binary"
_COLUMNS = (("doc_id", "<i8"), ("tag", "<u2"), ("start", "<i4"), ("size", "<i4"))


def _first_seen(edges: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each window the index of the first equal one, by document and place."""
    order = np.lexsort((start, doc_id, edges))
    heads = np.append(True, edges[order][1:] != edges[order][:-1])[:len(order)]
    source = np.empty(len(order), dtype=np.int64)
    source[order] = order[heads][np.cumsum(heads) - 1]
    return source


def _spans(at: np.ndarray, source: np.ndarray, doc_id: np.ndarray, tag: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The windows ``at``, which repeat those at ``source``, as spans of neighbours that repeat neighbours."""
    found = np.zeros(len(at), dtype=_SPAN)
    for name, column in (("doc_id", doc_id[at]), ("tag", tag[at]), ("start", start[at]), ("source_id", doc_id[source]),
                         ("source_start", start[source])):
        found[name] = column
    a, b = found[:-1], found[1:]
    goes_on = (a["doc_id"] == b["doc_id"]) & (a["tag"] == b["tag"]) & (a["start"] + 1 == b["start"]) \
        & (a["source_id"] == b["source_id"]) & (a["source_start"] + 1 == b["source_start"])
    heads = np.flatnonzero(np.append(True, ~goes_on)[:len(found)])
    spans = found[heads]
    spans["windows"] = np.diff(np.append(heads, len(found)))
    return spans


def _pieces(ids: np.ndarray, texts: list[str], codes: WordCodes, buckets: int) -> Iterator[tuple[int, bytes]]:
    """What some documents send to each bucket."""
    tags, words = [], []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        tags.append(zlib.crc32(data) & 0xFFFF)
        words.append(codes.of(data.split()))
    lengths = np.array([len(w) for w in words])
    flat = np.concatenate(words)
    doc = np.repeat(np.arange(len(texts)), lengths)
    starts = np.flatnonzero(doc[:max(0, len(flat) - WINDOW + 1)] == doc[WINDOW - 1:])
    if not len(starts):
        return
    runs = run_codes(flat, ANCHOR)
    least, at = runs[starts], starts.copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        other = runs[starts + k]
        lower = other < least
        least, at = np.where(lower, other, least), np.where(lower, starts + k, at)
    edges, owner = run_codes(flat, WINDOW)[starts], doc[starts]
    doc_id, tag, start = ids[owner], np.array(tags)[owner], starts - (np.cumsum(lengths) - lengths)[owner]

    source = _first_seen(edges, doc_id, start)
    settled = doc_id > doc_id[source]
    known = np.flatnonzero(settled)
    if len(known):
        yield -1 - int(edges[known[0]] % np.uint64(buckets)), _spans(known, source[known], doc_id, tag, start).tobytes()

    free = np.flatnonzero(~settled)
    heads = np.flatnonzero(np.append(True, (at[free][1:] != at[free][:-1]) | (free[1:] != free[:-1] + 1)))
    bucket = (least[free[heads]] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.diff(np.append(heads, len(free)))[order]
    first, bucket = free[heads][order], bucket[order]
    ends = np.cumsum(sizes)
    sent = edges[np.arange(ends[-1]) + np.repeat(first - (ends - sizes), sizes)].astype("<u8").view(np.uint8).reshape(-1, 8)
    cuts = [0, *(np.flatnonzero(bucket[1:] != bucket[:-1]) + 1).tolist(), len(bucket)]
    columns = [a.astype(t) for a, (_, t) in zip((doc_id[first], tag[first], start[first], sizes), _COLUMNS, strict=True)]
    columns[0] = np.diff(columns[0], prepend=0)
    columns[0][cuts[:-1]] = doc_id[first][cuts[:-1]]
    pack = zstandard.ZstdCompressor(level=1).compress
    window = np.append(0, ends)[cuts].tolist()
    for k, (a, b) in enumerate(pairwise(cuts)):
        packed = pack(b"".join([c[a:b].tobytes() for c in columns]))
        yield int(bucket[a]), b"".join([len(packed).to_bytes(8, "little"), packed, sent[window[k]:window[k + 1], :CODE].tobytes()])


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _cut(buckets: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in batches:
        ids = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False)
        for first, texts in in_slices(batch.column(1).to_pylist(), 4_000_000):
            found = list(_pieces(ids[first:first + len(texts)], texts, codes, buckets))
            if found:
                yield pa.record_batch([pa.array([f[0] for f in found], pa.int32()), pa.array([f[1] for f in found], pa.binary())],
                                      names=_names(_SENT))


def _compared(rows: list[bytes]) -> np.ndarray:
    """The repeated windows of one bucket, as spans."""
    columns: list[list[np.ndarray]] = [[] for _ in range(len(_COLUMNS) + 1)]
    unpack = zstandard.ZstdDecompressor().decompress
    for row in rows:
        end = 8 + int.from_bytes(row[:8], "little")
        packed, at = unpack(row[8:end]), 0
        count = len(packed) // sum(np.dtype(kind).itemsize for _, kind in _COLUMNS)
        for k, (_, kind) in enumerate(_COLUMNS):
            columns[k].append(np.frombuffer(packed, kind, count, at))
            at += columns[k][-1].nbytes
        columns[0][-1] = np.cumsum(columns[0][-1])
        codes = np.zeros(((len(row) - end) // CODE, 8), dtype=np.uint8)
        codes[:, :CODE] = np.frombuffer(row, np.uint8, offset=end).reshape(-1, CODE)
        columns[-1].append(codes.view("<u8")[:, 0])
    doc_id, tag, start, sizes, edges = (np.concatenate(c) for c in columns)
    ends = np.cumsum(sizes)
    start = np.repeat(start - (ends - sizes), sizes) + np.arange(len(edges))
    doc_id, tag = np.repeat(doc_id, sizes), np.repeat(tag, sizes)
    source = _first_seen(edges, doc_id, start)
    again = np.flatnonzero(doc_id > doc_id[source])
    return _spans(again, source[again], doc_id, tag, start)


def _match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of rows sorted by bucket."""
    rows = ((b, p) for batch in batches for b, p in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for bucket, group in groupby(rows, key=lambda r: r[0]):
        parts = (np.frombuffer(p, _SPAN) for _, p in group) if bucket < 0 else [_compared([p for _, p in group])]
        for spans in parts:
            yield pa.record_batch([pa.array(spans[n].copy()) for n in _names(_REPEATS)], names=_names(_REPEATS))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where documents of ``docs`` (doc_id, text) repeat windows of earlier documents.

    Returns a row per repeated span: doc_id, tag (tells texts with one doc_id apart),
    start (in words), windows (how many windows start in a row) and the same span's
    source_id and source_start. The source is the smallest doc_id that has the window.
    """
    buckets = BUCKETS * range_partitions(docs.sparkSession)
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(frugal(partial(_cut, buckets)), _SENT)
    met = pieces.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(frugal(_match), _REPEATS)
    # Pieces on one diagonal of a document and its source that touch are one path.
    by = F.col("start") - F.col("source_start")
    path = Window.partitionBy("doc_id", "tag").orderBy("source_id", by, "start")
    touches = lambda before: (before["source_id"] == F.col("source_id")) & (before["by"] == by) & (before["end"] == F.col("start"))
    last = F.lag(F.struct("source_id", by.alias("by"), (F.col("start") + F.col("windows")).alias("end"))).over(path)
    breaks = F.when(touches(last), 0).otherwise(1)
    numbered = met.withColumn("_break", breaks).withColumn("_path", F.sum("_break").over(path))
    return numbered.groupBy("doc_id", "tag", "_path").agg(
        F.min("start").alias("start"), F.sum("windows").cast("int").alias("windows"),
        F.first("source_id").alias("source_id"), F.min("source_start").alias("source_start")).select(*_names(_REPEATS))


def _tag(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(0xFFFF)).cast("int")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words of windows that a document with a smaller id has too.

    Windows are judged on the texts as given. Returns all columns of ``docs`` with the
    new text, plus n_words and n_removed (replacing columns of those names). White
    space stays with the word before it; texts that lose nothing stay as they are.
    Null texts stay null and have no words. A null doc_id counts as larger than all
    others, and texts with equal doc_ids do not repeat each other.
    """
    kept = docs.drop("n_words", "n_removed", "_spans")
    spans = repeated_spans(docs).groupBy("doc_id", "tag").agg(
        F.collect_list(F.struct("start", "windows")).alias("_spans")).withColumnRenamed("doc_id", "_id")
    joined = kept.join(spans, (F.coalesce(kept["doc_id"].cast("long"), F.lit(LAST)) == F.col("_id"))
                       & (_tag(kept["text"]) == F.col("tag")), "left").select(kept["*"], "_spans")
    names, text_at = kept.columns, kept.columns.index("text")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, words, removed = [], [], []
            for text, spans in zip(batch.column(text_at).to_pylist(), batch.column(len(names)).to_pylist(),
                                   strict=True):
                own = split_words(text) if not spans else _PIECE.findall(text.encode("utf-8", "surrogatepass"))
                words.append(len(own))
                removed.append(0)
                if spans:
                    keep = np.ones(len(own), dtype=bool)
                    for span in spans:
                        keep[span["start"]:span["start"] + span["windows"] + WINDOW - 1] = False
                    removed[-1] = int(len(own) - keep.sum())
                    text = b"".join(compress(own, keep)).decode("utf-8", "surrogatepass")
                texts.append(text)
            columns = [*batch.columns[:len(names)], pa.array(words, pa.int64()), pa.array(removed, pa.int64())]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=[*names, "n_words", "n_removed"])

    schema = kept.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(frugal(remove), schema)
