"""Pack token streams into fixed-length training sequences with little padding.

Documents keep their order. Where a sequence ends is chosen by dynamic programming
over candidate cuts: document ends cost nothing, sentence ends a little, other cuts
more, and every padded position costs one. The cheapest predecessor of a cut is the
minimum over the cuts at most one sequence length back, which a monotone queue
yields in constant time, so a stream is packed in one pass.

Every partition packs its own documents, so nothing is shuffled; only the last
sequence of a partition can be left partly empty.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.tokens import WordEncoder, in_slices, word_encoder
from shipshape.llm.workers import frugal

#: Costs of a cut, in padded positions.
SENTENCE_CUT = 2
OTHER_CUT = 8
#: Distance of the candidate cuts inside long sentences.
GRID = 32

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def choose_cuts(positions: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Indices into ``positions`` where sequences end, at least total cost.

    ``positions`` are increasing stream positions at most ``length`` apart, the last
    one being the stream's end; ``costs`` are their cut costs.
    """
    where, price = positions.tolist(), costs.tolist()
    best_from = [0] * len(where)
    # The queue holds (position, cost up to it + position, index), costs increasing.
    queue: deque[tuple[int, int, int]] = deque([(0, 0, -1)])
    for i, at in enumerate(where):
        while at - queue[0][0] > length:
            queue.popleft()
        best_from[i] = queue[0][2]
        key = queue[0][1] + length + price[i]  # the cost up to here, plus this position
        while queue and queue[-1][1] >= key:
            queue.pop()
        queue.append((at, key, i))
    cuts, i = [], len(where) - 1
    while i >= 0:
        cuts.append(i)
        i = best_from[i]
    return cuts[::-1]


@dataclass
class _Part:
    """Consecutive ids of one document that still wait for their sequence."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class _Packer:
    """Packs one partition's stream, ``stretch`` tokens at a time."""

    length: int
    ends_sentence: np.ndarray
    first_sequence: int
    stretch: int = 1_000_000
    parts: list[_Part] = field(default_factory=list)
    waiting: int = 0
    made: int = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        self.parts.append(_Part(doc_id, 0, len(ids), ids))
        self.waiting += len(ids)
        if self.waiting >= self.stretch:
            yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Rows of the packed pieces; unless ``last``, the final sequence goes on waiting."""
        if not self.parts:
            return
        ids = np.concatenate([p.ids for p in self.parts])
        ends = np.cumsum([len(p.ids) for p in self.parts])
        cost = np.full(len(ids) + 1, -1, dtype=np.int16)
        cost[GRID::GRID] = OTHER_CUT
        cost[1:][self.ends_sentence[ids]] = SENTENCE_CUT
        cost[ends] = 0
        positions = np.flatnonzero(cost >= 0)
        cuts = positions[choose_cuts(positions, cost[positions], self.length)].tolist()
        if not last:
            cuts.pop()
        at, k, begins = 0, 0, [0, *ends[:-1].tolist()]
        for cut in cuts:
            first = at
            while at < cut:
                part = self.parts[k]
                stop = min(cut, int(ends[k]))
                yield (part.doc_id, part.start + at - begins[k], stop - at, zlib.crc32(ids[at:stop].tobytes()),
                       part.doc_tokens, self.first_sequence + self.made, at - first)
                at = stop
                k += at == ends[k]
            self.made += 1
        rest = self.parts[k:]
        if rest and at > begins[k]:
            cut = at - begins[k]
            rest[0] = _Part(rest[0].doc_id, rest[0].start + cut, rest[0].doc_tokens, rest[0].ids[cut:])
        self.parts, self.waiting = rest, len(ids) - at


def _sentence_ends(encoder: WordEncoder, end_id: int) -> np.ndarray:
    """For every id, whether its text closes a sentence or line."""
    vocabulary = encoder.tokenizer.get_vocab()
    ends = np.zeros(max([*vocabulary.values(), end_id]) + 1, dtype=bool)
    for token, i in vocabulary.items():
        ends[i] = token[-1:] in (".", "!", "?", "Ċ")  # the last is a line break's sign
    return ends


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text; more columns are ignored).

    A document's tokens are its text's ids by the byte-level ``tokenizer`` file plus
    ``end_id``; a null or empty text is the end id alone. Each token lies in exactly
    one piece. Returns a row per piece: the document, where the piece starts in it,
    its length, the CRC-32 of its ids as little-endian unsigned 32-bit integers, the
    document's tokens, the sequence and the piece's offset there. Sequences hold at
    most ``length`` tokens without gaps. Repeated or null ``doc_id`` values are
    separate documents; an empty table gives no rows.
    """
    names = [c.split()[0] for c in PIECES.split(", ")]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, keeps_space=True)
        packer = _Packer(length, _sentence_ends(encoder, end_id), TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4")

        def rows(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in in_slices(batch.column(1).to_pylist()):
                found: list[tuple] = []
                for doc_id, packed in zip(ids[first:first + len(texts)], encoder.encode(texts), strict=True):
                    found += packer.add(doc_id, np.concatenate([np.frombuffer(packed, "<u4"), end]))
                if found:
                    yield rows(found)
        yield rows(list(packer.pack(last=True)))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(frugal(pack), PIECES)
