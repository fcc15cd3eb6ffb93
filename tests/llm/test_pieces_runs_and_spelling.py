"""Sentence pieces, periodic runs and spelling variants against the library itself and brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import pytest
import sentencepiece

from shipshape.llm import periodic_runs, queries, sentence_pieces, spelling
from shipshape.llm.sentence_pieces import PIECE_BPE, PieceEncoder
from shipshape.llm.tokens import tokenizer_path

ODD = ["", " ", "  ", "\n", " a  b ", "ﬁ  Ａ①é é 　x\t y  ", "<s> </s> ▁▁ a▁b", "\x00\x01", "ｶ\nﾞ", "x" * 5000]


def size(number: int) -> bytes:
    """A number as a protocol buffer writes it."""
    out = b""
    while number > 127:
        out += bytes([number & 127 | 128])
        number >>= 7
    return out + bytes([number])


@pytest.mark.parametrize("rule,trims", [(None, False), ("nmt_nfkc", False), ("nmt_nfkc", True)])
def test_pieces_and_spans_equal_the_library(tmp_path, rule, trims):
    """Also with a compiled character map, put into the model for this test."""
    with open(tokenizer_path(PIECE_BPE), "rb") as file:
        model = file.read()
    if rule:
        normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        own = next(v for n, v in sentence_pieces._fields(normalizer) if n == 3) + bytes([4 << 3, trims])
        model += bytes([3 << 3 | 2]) + size(len(own)) + own
    path = tmp_path / "own.model"
    path.write_bytes(model)
    library, encoder = sentencepiece.SentencePieceProcessor(model_file=str(path)), PieceEncoder(str(path), memory=50)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" \n\ta▁be1.é\x85　☃ﬁÅ̈ガｶﾞ𝔸", k=rng.randint(1, 40))) for _ in range(500)]
    for some in (texts[:200], texts[200:]):
        for text, (ids, ends) in zip(some, encoder.encode(some), strict=True):
            pieces = library.encode(text, return_type="proto").pieces
            assert ids.tolist() == [p.id for p in pieces] + [library.eos_id()]
            assert ends.tolist() == [p.end for p in pieces] + [len(text.encode())]


def test_pieces_of_tables(docs, rows, nothing):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))
    encoded = sentence_pieces.encode(docs, tokenizer_path(PIECE_BPE))
    found = {r["doc_id"]: r for r in sentence_pieces.decode(encoded, tokenizer_path(PIECE_BPE)).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_eos=True)
        assert (found[i]["ids"], found[i]["text"]) == (ids, library.decode(ids))
    assert sentence_pieces.encode(nothing, tokenizer_path(PIECE_BPE)).count() == 0


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """All periodic runs as (start, period, length), by trying every period."""
    found = {}
    for period in range(len(words) // 4, 0, -1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        edges = [-1, *[k for k, s in enumerate(same) if not s]]
        for before, after in pairwise(edges):
            length = after - before - 1 + period
            if length >= max(6, 4 * period):
                found[before + 1, length] = period
    return sorted((start, period, length) for (start, length), period in found.items())


@pytest.fixture(scope="module")
def periodic(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(400):
        letters, words = "abcdefgh"[:rng.choice([1, 2, 3, 8])], []
        for _ in range(rng.randint(0, 12)):
            words += rng.choices(letters, k=rng.randint(1, 12)) * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(" ".join(words))
    texts += [None, "", " \n", texts[0], "one  two", "a " * 3000, "a b c d e f g " * 700 + "x"]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")


def test_periodic_runs(periodic, nothing):
    found = {r["doc_id"]: r for r in periodic_runs.collapse_runs(periodic).collect()}
    digests = {r["doc_id"]: r for r in queries.periodic_runs_of(periodic).collect()}
    for i, text, _ in periodic.collect():
        words = (text or "").split()
        runs = runs_of(words)
        gone = {k for start, period, length in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert found[i]["text"] == (" ".join(w for k, w in enumerate(words) if k not in gone) if gone else text)
        most = max(runs, key=lambda r: (r[2] / r[1], -r[0], -r[1]), default=(None,) * 3)
        assert (digests[i]["start"], digests[i]["period"], digests[i]["length"]) == most
    assert periodic_runs.collapse_runs(nothing).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.mark.parametrize("listed", [20_000, 7])
def test_spelling_variants(spark, nothing, monkeypatch, listed):
    monkeypatch.setattr(spelling, "LISTED", listed)
    rng = random.Random(2)
    words = ["".join(rng.choices("abÀÿ", k=rng.randint(4, 8))) for _ in range(150)]
    texts = ["-".join(rng.choices(words, [2 ** (k % 9) for k in range(150)], k=60)) + " AbAbAb1ababab" for _ in range(80)] + [None, "", "..", "ab"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts
                     for w in re.findall(spelling.WORD, t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if abs(len(w) - len(x)) < 2 and one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    found = {r["word"]: r for r in spelling.spelling_variants(docs).collect()}
    assert found.keys() == counts.keys() and any(form.values())
    for w, row in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert tuple(row) == (w, form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    assert spelling.spelling_variants(nothing).count() == 0
