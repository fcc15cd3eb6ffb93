"""Language identification word by word with a linear-chain conditional random field.

Each word scores the languages by its affixes, character n-grams and membership in
word lists; learned transitions say how readily a text changes language from one word
to the next. Forward-backward turns both into a probability of every language for
every word, so texts that switch languages are labelled piece by piece. A document's
language is the one with the largest mean probability.

Text in scripts without spaces is cut into short pieces that each count as a word, and so
are words too long for their features to cover every letter.

Word lists, feature weights and transitions are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipshape.llm.tokens import in_slices
from shipshape.llm.workers import frugal

UNKNOWN = "und"
#: Size of the hashed feature space, and features of a word at most.
FEATURES = 1 << 15
PER_WORD = 24
#: Letters of a word whose features all fit: six affixes, a word list and a trigram for each letter.
LONGEST = PER_WORD - 7
#: The chain restarts after so many words, which bounds memory for any text length.
CHAIN = 256


def _hashed(name: str) -> int:
    return 1 + crc32(name.encode("utf-8", "surrogatepass")) % (FEATURES - 1)


#: Up to four characters of scripts without spaces between words: Thai to Burmese, Khmer, Japanese, Chinese.
_UNSPACED = re.compile(
    "[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,4}")


def _pieces(word: str) -> list[str]:
    letters = "".join(filter(str.isalpha, word))
    return [letters[k:k + LONGEST] for k in range(0, len(letters), LONGEST)]


def words_of(text: str) -> list[str]:
    """The lower-case words of a text that hold a letter, long runs of letters in pieces."""
    text = text.lower()
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    words = text.split()
    if max(map(len, words), default=0) > LONGEST:
        words = [p for w in words for p in (_pieces(w) if len(w) > LONGEST else (w,))]
    return [w for w in words if w[0].isalpha() or any(map(str.isalpha, w))]


def word_features(word: str, lists: dict[str, tuple[str, ...]]) -> list[int]:
    """Hashed features of a lower-case word; 0 is padding."""
    core = "".join(c for c in word if c.isalpha())
    if not core:
        return []
    names = [f"prefix:{core[:k]}" for k in (1, 2, 3)] + [f"suffix:{core[-k:]}" for k in (1, 2, 3)]
    names += [f"list:{x}" for x in lists.get(core, ())]
    marked = f"^{core}$"
    names += [f"gram:{marked[i:i + 3]}" for i in range(len(marked) - 2)]
    return [_hashed(x) for x in names[:PER_WORD]]


def _word_lists(texts: list[tuple[str, str]], size: int = 200) -> dict[str, tuple[str, ...]]:
    # A language's list: its most frequent words that are rarer in the other languages together.
    counts: dict[str, Counter] = {}
    for lang, text in texts:
        counts.setdefault(lang, Counter()).update("".join(filter(str.isalpha, w)) for w in words_of(text))
    totals = {lang: max(1, c.total()) for lang, c in counts.items()}
    lists: dict[str, list[str]] = {}
    for lang in sorted(counts):
        own = [w for w, n in counts[lang].most_common(5 * size)
               if w and n / totals[lang] > sum(counts[x][w] / totals[x] for x in counts if x != lang)]
        for word in own[:size]:
            lists.setdefault(word, []).append(lang)
    return {w: tuple(x) for w, x in lists.items()}


def forward_backward(scores: np.ndarray, lengths: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of every label at every step, scaled to sum to 1.

    ``scores`` (chains, steps, labels) are exponentiated word scores, ``lengths``
    descending chain lengths and ``move`` the exponentiated transitions.
    """
    chains, steps, labels = scores.shape
    ahead = np.zeros_like(scores)
    back = np.ones_like(scores)
    active = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(steps + 1)]  # chains longer than t
    now = np.full((chains, labels), 1.0 / labels, dtype=scores.dtype)
    for t in range(steps):
        a = active[t]
        now = (now[:a] @ move if t else now[:a]) * scores[:a, t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[:a, t] = now
    for t in range(steps - 2, -1, -1):
        a = active[t + 1]
        if a:
            now = (back[:a, t + 1] * scores[:a, t + 1]) @ move.T
            back[:a, t] = now / now.sum(axis=1, keepdims=True)
    return ahead, back


def marginals(ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    """Probabilities of every label at every step."""
    both = ahead * back
    return both / np.maximum(both.sum(axis=2, keepdims=True), 1e-30)


@dataclass
class LanguageModel:
    """Learned languages, weights (features, languages), transitions and word lists."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lists: dict[str, tuple[str, ...]]


def _examples(texts: list[tuple[str, str]], index: dict[str, int], rng: np.random.Generator) -> Iterator[tuple]:
    # All words in pieces, two of any documents joined to a chain, so that changes are learned too.
    pieces = []
    for lang, text in texts:
        words, start = words_of(text), 0
        while start < len(words):
            some = words[start:start + int(rng.integers(8, 40))]
            pieces.append(([index[lang]] * len(some), some))
            start += len(some)
    order = rng.permutation(len(pieces))
    for i in range(0, len(order), 2):
        tags, words = zip(*(pieces[k] for k in order[i:i + 2]), strict=True)
        yield sum(tags, []), sum(words, [])


def fit(texts: list[tuple[str, str]], epochs: int = 4, batch: int = 64, seed: int = 1) -> LanguageModel:
    """Learn from (language, text) pairs by AdaGrad steps on the chains' likelihood."""
    languages = sorted({lang for lang, _ in texts})
    index, labels = {x: i for i, x in enumerate(languages)}, len(languages)
    lists = _word_lists(texts)
    weights = np.zeros((FEATURES, labels))
    transitions = np.zeros((labels, labels))
    seen_w, seen_t = np.full_like(weights, 1e-2), np.full_like(transitions, 1e-2)
    rng = np.random.default_rng(seed)
    known: dict[str, list[int]] = {}
    chains = list(_examples(texts, index, rng))
    for _ in range(epochs):
        rng.shuffle(chains)
        for first in range(0, len(chains), batch):
            some = sorted(chains[first:first + batch], key=lambda x: -len(x[0]))
            lengths = np.array([len(x[0]) for x in some])
            steps = lengths[0]
            features = np.zeros((len(some), steps, PER_WORD), dtype=np.int64)
            truth = np.zeros((len(some), steps, labels))
            for i, (tags, words) in enumerate(some):
                truth[i, np.arange(len(tags)), tags] = 1
                for t, word in enumerate(words):
                    if word not in known:
                        known[word] = word_features(word, lists)
                    features[i, t, :len(known[word])] = known[word]
            scores = np.exp(np.clip(weights[features].sum(axis=2), -30, 30))
            move = np.exp(transitions)
            ahead, back = forward_backward(scores, lengths, move)
            found = marginals(ahead, back)
            there = np.arange(steps) < lengths[:, None]
            gap = (truth - found) * there[..., None]
            flat = features.reshape(-1)
            step = np.stack([np.bincount(flat, np.repeat(gap[..., k].reshape(-1), PER_WORD), FEATURES)
                             for k in range(labels)], axis=1)
            step[0] = 0
            pairs = ahead[:, :-1, :, None] * move * (scores * back)[:, 1:, None, :]
            pairs *= there[:, 1:, None, None] / np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-30)
            moves = np.einsum("ijk,ijl->kl", truth[:, :-1], truth[:, 1:]) - pairs.sum(axis=(0, 1))
            for value, change, seen in ((weights, step, seen_w), (transitions, moves, seen_t)):
                seen += change**2
                value += 0.2 * change / np.sqrt(seen)
            transitions = np.clip(transitions, -6, 6)
    return LanguageModel(languages, weights, transitions, lists)


def labelled_sample(docs: DataFrame, rows: int = 400, seed: int = 1) -> list[tuple[str, str]]:
    """At most ``rows`` (language, text) pairs of every language of ``docs`` (lang, text).

    Chosen by a hash of the text, so runs agree. ``und`` names no language.
    """
    named = docs.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull()).select("lang", "text")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "text"), "text"))
    sample = named.withColumn("_place", place).where(F.col("_place") <= rows)
    return sorted((r["lang"], r["text"]) for r in sample.select("lang", "text").toLocalIterator())


class Labeller:
    """Applies a model to texts, remembering the scores of words it has seen."""

    def __init__(self, model: LanguageModel, memory: int = 300_000):
        self.model, self.memory = model, memory
        self.move = np.exp(model.transitions).astype(np.float32)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.ones((1024, len(self.model.languages)), dtype=np.float32)

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > self.memory:
            self._forget()
        features = np.zeros((len(words), PER_WORD), dtype=np.int64)
        for i, word in enumerate(words):
            own = word_features(word, self.model.lists)
            features[i, :len(own)] = own
        first = len(self.known)
        need = first + len(words)
        if need > len(self.scores):
            self.scores = np.resize(self.scores, (max(need, 2 * len(self.scores)), self.scores.shape[1]))
        for i in range(0, len(words), 8192):
            sums = self.model.weights[features[i:i + 8192]].sum(axis=1)
            sums -= sums.max(axis=1, keepdims=True)
            self.scores[first + i:first + i + len(sums)] = np.exp(np.maximum(sums, -30))
        self.known.update(zip(words, range(first, need), strict=True))

    def word_probabilities(self, texts: list[list[str]]) -> Iterator[tuple[int, np.ndarray]]:
        """(text's index, probabilities of consecutive words) for all words of all texts."""
        new = set().union(*texts)
        if len(self.known) + len(new) > self.memory:
            self._forget()
        self._learn(sorted(new.difference(self.known)))
        chains = []
        for i, words in enumerate(texts):
            rows = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
            chains += [(i, rows[k:k + CHAIN]) for k in range(0, len(rows), CHAIN)]
        chains.sort(key=lambda x: -len(x[1]))
        for first in range(0, len(chains), 2048):
            some = chains[first:first + 2048]
            lengths = np.array([len(x) for _, x in some])
            rows = np.zeros((len(some), lengths[0]), dtype=np.int64)
            for k, (_, x) in enumerate(some):
                rows[k, :len(x)] = x
            found = marginals(*forward_backward(self.scores[rows], lengths, self.move))
            for k, (i, x) in enumerate(some):
                yield i, found[k, :len(x)]

    def shares(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's mean word probabilities, and its number of words."""
        words = [words_of(t) for t in texts]
        sums = np.zeros((len(texts), len(self.model.languages)))
        for i, found in self.word_probabilities(words):
            sums[i] += found.sum(axis=0)
        counts = np.array([len(w) for w in words])
        return sums / np.maximum(counts, 1)[:, None], counts


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (0 to 1) and languages (share of each) to ``docs``.

    ``docs`` needs ``text``; columns of the new names are replaced. Null texts, texts
    without a letter, and all texts under a model without languages get ``und`` and
    score 0. Equal shares go to the first language in alphabetical order.
    """
    added = ["lang_pred", "score", "languages"]
    kept = docs.drop(*added)
    text_at = kept.columns.index("text")
    names = np.array([*model.languages, UNKNOWN])
    types = [pa.string(), pa.float64(), pa.map_(pa.string(), pa.float64())]

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(model)
        for batch in batches:
            for first, texts in in_slices(batch.column(text_at).to_pylist()):
                if model.languages:
                    shares, counts = labeller.shares(texts)
                else:
                    shares, counts = np.zeros((len(texts), 1)), np.zeros(len(texts))
                best = np.where(counts > 0, shares.argmax(axis=1), len(names) - 1)
                score = np.where(counts > 0, np.clip(shares.max(axis=1), 0, 1), 0.0)
                parts = [[(str(x), float(s)) for x, s in zip(names, row, strict=False) if s >= 0.01] if n else []
                         for row, n in zip(shares, counts, strict=True)]
                new = [names[best].tolist(), score.tolist(), parts]
                part = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(c, t) for c, t in zip(new, types, strict=True))],
                    names=[*part.schema.names, *added])

    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0),
                               "languages": F.create_map(F.lit(""), F.lit(0.0))}).schema
    for name in added:
        schema[name].nullable = True
    return kept.mapInArrow(frugal(label), schema)
