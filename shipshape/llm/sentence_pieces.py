"""Encode whole texts with a SentencePiece model and know which bytes every piece came from.

A text is first normalised through the model's compiled character map: at each place the
longest key that the text goes on with is replaced. Every normalised byte remembers the
source byte it came from, so the pieces found in the normalised text project back to spans
of the original one. The spans of a text follow each other without gaps.

Pieces never reach from a word into the space after it. Texts are therefore cut before
spaces, and every distinct part is normalised and encoded once, which gives the ids of the
whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipshape.llm.tokens import in_slices

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

PIECE_BPE = "piece_bpe_32k.model"

#: SentencePiece writes a space as this character.
SPACE = "▁".encode()

#: Kinds of pieces in a model file.
_USER_DEFINED, _BYTE = 4, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of the fields of a protocol-buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 keys, and their replacements.

    The map starts with the trie's size in bytes. A unit of the trie holds the byte that
    leads to it, the distance to its children and whether a key ends there.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that ``data`` holds at ``at``."""
        if not self.units:
            return None
        found, node = None, self._children(self.units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(self.units) or self.units[node] & (1 << 31 | 255) != data[end]:
                break
            unit = self.units[node]
            node ^= self._children(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & (1 << 31) - 1
        if found is None:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]


class PieceEncoder:
    """Encode texts to piece ids and the source bytes at which the pieces end.

    ``memory`` bounds the number of remembered text parts; beyond it the memory starts
    afresh, which changes speed only. Models need byte fallback and no pieces of the user's.
    """

    def __init__(self, path: str, memory: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            model = file.read()
        pieces, options = [], {1: b"", 2: b"", 3: 1, 4: 1, 5: 1}
        for number, value in _fields(model):
            if number == 1:
                pieces.append({3: 1} | dict(_fields(value)))
            elif number == 3:
                options |= dict(_fields(value))
        kinds = {p[3] for p in pieces}
        if _BYTE not in kinds or _USER_DEFINED in kinds or not options[5]:
            raise ValueError(f"{path}: only models with byte fallback and without user-defined pieces are read")
        self.map = CharacterMap(options[2])
        self.prefix, self.trims = bool(options[3]), bool(options[4])
        # A byte of a character without a piece of its own counts as one normalised byte.
        self.sizes = np.array([1 if p[3] == _BYTE else len(p[1]) for p in pieces])
        # The same model without a normaliser: fields of a message given again replace earlier ones.
        plain = bytes([2 << 0 | 16, 0, 3 << 3, 0, 4 << 3, 0, 5 << 3, 0])
        self.model = SentencePieceProcessor(model_proto=model + bytes([3 << 3 | 2, len(plain)]) + plain)
        self.end = self.model.eos_id()
        across = re.compile(f"[^{SPACE.decode()}]{SPACE.decode()}|\n".encode())
        whole = self.trims or self.map.units or any(across.search(p[1]) for p in pieces)
        self.parts = re.compile(r"(?s).+" if whole else r"[ ▁]*[^ ▁\n]+|\n|[ ▁]+")
        self.memory = memory
        self.known: dict[str | tuple[str], bytes] = {}

    def _replaced(self, text: bytes) -> tuple[bytes, list[int]]:
        """``text`` after the character map, and the source byte of each of its bytes."""
        out, source, at = bytearray(), [], 0
        while at < len(text):
            found = self.map.longest(text, at)
            if found is None:
                size = 1
                while at + size < len(text) and text[at + size] & 0xC0 == 0x80:
                    size += 1
                found = size, text[at:at + size]
            out += found[1]
            source += [at] * len(found[1])
            at += found[0]
        return bytes(out), source

    def normalise(self, parts: list[str], first: list[bool]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Normalise parts of texts, one after the other.

        ``first`` tells the parts that start a text, where some models put a space. Returns
        the normalised bytes, where each part starts in them, the source byte of each (in the
        parts joined), and where each part's source starts and ends.
        """
        texts = [p.encode("utf-8", "surrogatepass") for p in parts]
        bounds = np.cumsum([0, *map(len, texts)])
        if self.map.units:
            replaced = [self._replaced(t) for t in texts]
            data = np.frombuffer(b"".join([r[0] for r in replaced]), np.uint8)
            part = np.repeat(np.arange(len(parts)), [len(r[0]) for r in replaced])
            source = np.fromiter(chain.from_iterable(r[1] for r in replaced), np.int64, len(data)) + bounds[part]
        else:
            data = np.frombuffer(b"".join(texts), np.uint8)
            part = np.repeat(np.arange(len(parts)), np.diff(bounds))
            begins = np.flatnonzero(data & 0xC0 != 0x80)
            source = np.repeat(begins, np.diff(np.append(begins, len(data))))
        stops = bounds[1:].copy()
        if self.trims and len(data):
            edge = part[1:] != part[:-1]
            kept = (data != 32) | ~np.append(True, (data[:-1] == 32) | edge)
            data, source, part = data[kept], source[kept], part[kept]
            last = (data == 32) & np.append(part[1:] != part[:-1], True)[:len(data)]
            stops[part[last]] = source[last]
            data, source, part = data[~last], source[~last], part[~last]
        if self.prefix and len(data):
            head = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            head = head[np.array(first, dtype=bool)[part[head]]]
            data, source, part = (np.insert(a, head, v) for a, v in (
                (data, 32), (source, source[head]), (part, part[head])))
        space = data == 32
        wide = np.where(space, len(SPACE), 1)
        out = np.repeat(data, wide)
        out[np.repeat(space, wide)] = np.tile(np.frombuffer(SPACE, np.uint8), int(space.sum()))
        starts = np.searchsorted(np.repeat(part, wide), np.arange(len(parts) + 1))
        return out.tobytes(), starts, np.append(np.repeat(source, wide), bounds[-1]), bounds[:-1], stops

    def _learn(self, new: set[str | tuple[str]]) -> None:
        """Remember each part's ids and the source bytes each covers; the first part of a text is a tuple."""
        keys = list(new)
        first = [isinstance(k, tuple) for k in keys]
        parts = [k[0] if f else k for k, f in zip(keys, first, strict=True)]
        text, starts, source, begins, stops = self.normalise(parts, first)
        found = self.model.encode([text[a:b].decode("utf-8", "replace") for a, b in pairwise(starts.tolist())])
        counts = np.cumsum([0, *map(len, found)])
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts[-1])
        # Pieces lie close together in the normalised text, so their sizes add up to places in it.
        ends = source[np.cumsum(self.sizes[ids])]
        some = counts[1:] > counts[:-1]
        ends[counts[1:][some] - 1] = stops[some]
        before = np.roll(ends, 1)
        before[counts[:-1][some]] = begins[some]
        data = np.column_stack([ids, ends - before]).astype(np.int32).tobytes()
        self.known.update(zip(keys, [data[a:b] for a, b in pairwise((counts * 8).tolist())], strict=True))

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and ends (in bytes of the text) of each text's pieces, then the end id."""
        split = [self.parts.findall(t) for t in texts]
        for parts in split:
            parts[:1] = [(p,) for p in parts[:1]]
        if len(self.known) > self.memory:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        for text, parts in zip(texts, split, strict=True):
            found = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32).reshape(-1, 2)
            size = len(text.encode("utf-8", "surrogatepass"))
            yield np.append(found[:, 0], self.end), np.append(np.cumsum(found[:, 1]), size)


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The process's encoder for a model file; later tasks go on with the parts it knows."""
    return PieceEncoder(path)


@lru_cache(maxsize=1)
def piece_decoder(path: str) -> SentencePieceProcessor:
    """The process's decoder for a model file."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays), pa.int32()))


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text; more columns are ignored) with a model file.

    Returns a row per row of ``docs``: doc_id, ids (of all pieces, then the end id) and ends
    (the byte of the UTF-8 text where each piece ends; it starts where the one before it
    ends). A character without a piece of its own gives a piece per byte, of which the last
    one has its span. Null and empty texts have the end id alone.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            for first, texts in in_slices(batch.column(1).to_pylist(), 1_000_000):
                ids, ends = zip(*encoder.encode(texts), strict=True)
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), _lists(ids), _lists(ends)],
                                      names=["doc_id", "ids", "ends"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        run, "doc_id long, ids array<int>, ends array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with a further column text, decoded from ids (replacing a column of that name).

    Null ids give a null text.
    """
    kept = encoded.drop("text")
    names, at = [*kept.columns, "text"], kept.columns.index("ids")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = piece_decoder(model)
        for batch in batches:
            # A few documents at a time: lists of numbers take far more memory than arrays.
            texts = []
            for first in range(0, batch.num_rows, 64):
                ids = batch.column(at).slice(first, 64).to_pylist()
                texts += [None if i is None else decoder.decode(i) for i in ids]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=names)

    return kept.mapInArrow(run, kept.selectExpr("*", "string(null) text").schema)
