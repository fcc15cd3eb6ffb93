"""Exact tokenizer encoding of whole texts at corpus speed.

Tokenizer files of the ``tokenizers`` library split a text into words before they
merge characters, so a word's ids never depend on its neighbours. ``WordEncoder``
therefore encodes each distinct word once and joins the remembered ids, which
gives the same ids as encoding the whole text and saves most of the merging.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

#: How byte-level BPE splits a text into words.
BYTE_BPE_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words whose characters word BPE neither composes nor drops, and how it splits them in lower case.
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PLAIN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|\n|[^a-zß-öø-ÿ0-9\n]+")

#: Marks the end of a word to merge; no plain word holds it.
WORD_END = "\0"

#: A single space between two visible characters: byte-level BPE never merges across it.
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> dict[str, int]:
    # Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merger(tokenizer, words: str):
    """A faster merger of single words over the tokenizer's own vocabulary; ``words`` is their pattern.

    The ids of both vocabularies are in merge order, so the ids are the ranks. Word BPE
    has tokens of their own for the ends of words, which ``WORD_END`` stands for: bytes
    followed by it have the lowest ranks, so they merge before anything else does.
    """
    import tiktoken

    letters = _byte_alphabet()
    ranks = {}
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        body = token.removesuffix("</w>")
        if token not in ("<|startoftext|>", "<|endoftext|>") and all(c in letters for c in body):
            ranks[bytes(letters[c] for c in body) + WORD_END.encode() * (body != token)] = i
    return tiktoken.Encoding("words", pat_str=words, mergeable_ranks=ranks, special_tokens={})


class _SpacedWords(dict):
    """Packed ids of words after a space, merged when a word is first asked for.

    Next to other white space a space may merge with it; None marks such words.
    """

    def __init__(self, merge: Callable[[str], list[int]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, word: str) -> bytes | None:
        alone = word and not word[0].isspace() and not word[-1].isspace()
        ids = self[word] = array("I", self.merge(" " + word)).tobytes() if alone else None
        return ids


class WordEncoder:
    """Encode texts to little-endian unsigned 32-bit ids, remembering words.

    ``keeps_space`` says how the tokenizer treats white space: byte-level BPE puts
    a space into the following word's tokens, word BPE drops white space.
    ``memory`` bounds the number of remembered words; when it is reached the memory
    starts afresh, which changes speed only.
    """

    def __init__(self, path: str, keeps_space: bool, memory: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keeps_space = keeps_space
        self.merger = _merger(self.tokenizer, BYTE_BPE_WORDS if keeps_space else f"[^{WORD_END}]+{WORD_END}")
        self.line_break = None if keeps_space else self.merger.encode_single_token(f"\n{WORD_END}")
        self.memory = memory
        self.known: dict[str, bytes | None] = _SpacedWords(self.merger.encode_ordinary) if keeps_space else {}
        self.heads: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _forget(self) -> None:
        """Start the memories afresh once they hold enough words."""
        for words in (self.known, self.heads):
            if len(words) > self.memory:
                words.clear()

    def _learn(self, texts: Iterable[list[str]]) -> None:
        """Learn words that word BPE splits further."""
        new = set().union(*texts).difference(self.known)
        self.known[""] = b""
        new.discard("")
        plain = [w for w in new if _PLAIN.fullmatch(w)]
        other = list(new.difference(plain))
        self.known.update(zip(other, self._whole(other), strict=True))
        # All words are merged in one call, line breaks between them.
        parts = _PLAIN_PARTS.findall("".join(f"{w}\n" for w in plain).lower())
        ids = np.array(self.merger.encode_ordinary("".join(f"{p}{WORD_END}" for p in parts)), dtype="<u4")
        ends = np.flatnonzero(ids == self.line_break) * 4
        data = ids.tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(plain, [0, *(ends + 4).tolist()], ends.tolist(), strict=False))

    def _head(self, word: str) -> bytes:
        if word not in self.heads:
            self.heads[word] = self._whole([word])[0]
        return self.heads[word]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed bytes, without special tokens."""
        self._forget()
        if not self.keeps_space:
            split = [t.replace("\n", " ").split(" ") for t in texts]
            self._learn(split)
            return [b"".join(map(self.known.__getitem__, words)) for words in split]
        split = [t.split(" ") for t in texts]
        out = []
        for text, words in zip(texts, split, strict=True):
            ids = list(map(self.known.__getitem__, words[1:]))
            head = words[0]
            if None in ids or (ids and (not head or head[-1].isspace())):
                # White space beside a space: cut only where a lone space separates words.
                parts = _SAFE_SPACE.split(text)
                rest = [self.known.get(p) for p in parts[1:]]
                fresh = self._whole([" " + p for p, x in zip(parts[1:], rest, strict=True) if x is None])
                again = iter(fresh)
                ids = [next(again) if x is None else x for x in rest]
                head = parts[0]
            out.append(self._head(head) + b"".join(ids))
        return out


@lru_cache(maxsize=1)
def word_encoder(path: str, keeps_space: bool) -> WordEncoder:
    """The process's encoder for a tokenizer file; later tasks go on with the words it knows."""
    return WordEncoder(path, keeps_space)


def in_slices(texts: list[str | None], characters: int = 2_000_000) -> Iterable[tuple[int, list[str]]]:
    """(first index, texts) slices of about ``characters`` each; null texts become empty."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= characters:
            yield start, held
            start, held, size = i + 1, [], 0
    if held:
        yield start, held
