"""Group spelling variants: words that are one inserted, deleted or replaced letter apart.

Two such words share the first half or the last half of the shorter one, cut at the same
letter. Words are therefore grouped by both halves, and compared inside their groups only.

A group is a sorted list. To find a word's neighbours there, the list is read in order
while the edit matrix against the word grows a row for each letter. Only the three cells
around the diagonal matter for one edit. Neighbouring words of the list share the rows of
their common beginning, and where a row has no cell of one edit or less, all words with that
beginning are skipped at once.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import ceil, log2
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.llm.tables import stored

#: A word: a run of ASCII letters and of the characters from U+00C0 to U+00FF.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A group's words are held in lists of about this many; each word of the group visits all of them.
LISTED = 20_000

_FAR = 2


def count_words(docs: DataFrame) -> DataFrame:
    """The words of all texts with the number of their occurrences, A-Z in lower case: word, n."""
    lower = F.translate("text", _UPPER, _UPPER.lower())
    return docs.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word")) \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def one_edit_away(word: str, listed: list[str], shared: list[int]) -> Iterator[int]:
    """Where ``listed``, a sorted list, holds words exactly one edit from ``word``.

    ``shared`` tells how many first letters each listed word shares with the one before it.
    """
    # Row d: fewest edits between the first d letters of the listed word and the first d - 1, d, d + 1 of the word.
    size, rows, k = len(word), [(_FAR, 0, 1)], 0
    while k < len(listed):
        other = listed[k]
        del rows[shared[k] + 1:]
        for d in range(len(rows) - 1, len(other)):
            less, same, more = rows[d]
            letter = other[d]
            less = min(less + (word[d - 1:d] != letter), same + 1) if d <= size else _FAR
            same = min(same + (word[d] != letter), more + 1, less + 1) if d < size else _FAR
            more = min(more + (word[d + 1] != letter), same + 1) if d + 1 < size else _FAR
            rows.append((less, same, more))
            if less >= _FAR and same >= _FAR and more >= _FAR:
                # No word with this beginning is near: go on behind the last of them.
                k = bisect_left(listed, other[:d] + chr(ord(letter) + 1), k + 1)
                break
        else:
            gap = size - len(other)
            if -1 <= gap <= 1 and rows[-1][gap + 1] == 1:
                yield k
            k += 1


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per group and word the number of near words and the most frequent one.

    Rows come sorted by group, the listed words of a group before those that only visit.
    """
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    out: list[tuple] = []
    for (back, size, half, _), group in groupby(rows(), key=lambda r: r[:4]):
        start = len(half)
        listed, counts, shared = [], [], []
        for *_, visits, rest, n in group:
            if not visits:
                shared.append(len(commonprefix([listed[-1], rest])) if listed else 0)
                listed.append(rest)
                counts.append(n)
                continue
            near, best = 0, None
            for k in one_edit_away(rest, listed, shared):
                other = listed[k]
                both = len(rest) + start, len(other) + start
                # Longer pairs have a group of their own, and pairs with both halves alike meet by the first one.
                if min(both) > size or back and _same_first_half(half + rest, half + other, size):
                    continue
                near += 1
                named = (half + other)[::-1] if back else half + other
                if best is None or (-counts[k], named) < best:
                    best = -counts[k], named
            if near:
                own = half + rest
                out.append((own[::-1] if back else own, near, -best[0], best[1]))
            if len(out) >= 10_000:
                yield _near_rows(out)
                out = []
    if out:
        yield _near_rows(out)


def _same_first_half(a: str, b: str, size: int) -> bool:
    """Whether two words given backwards begin with the same half of the shorter one."""
    half = size // 2
    return a[len(a) - half:] == b[len(b) - half:]


_NEAR = "word string, near long, form_n long, form string"


def _near_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                           names=[c.split()[0] for c in _NEAR.split(", ")])


def near_words(words: DataFrame) -> DataFrame:
    """For words (word, n; each word once) that have near ones: word, near (how many), form_n and form.

    The form is the near word of largest n, of equal ones the smallest in code-point order.
    """
    length = F.length("word")
    shorter = F.explode(F.array(length, length - 1)).alias("size")
    forth = words.select("word", "n", shorter).select(
        F.lit(False).alias("back"), "size", F.col("word").alias("own"), F.expr("size div 2").alias("half"), "n")
    back = words.select("word", "n", shorter).select(
        F.lit(True).alias("back"), "size", F.reverse("word").alias("own"), F.expr("size - size div 2").alias("half"), "n")
    both = forth.unionByName(back).select(
        "back", "size", F.substring(F.col("own"), F.lit(1), F.col("half")).alias("start"),
        F.substring(F.col("own"), F.col("half") + 1, F.col("size") + 1).alias("rest"), "n")
    group = ["back", "size", "start"]
    # A group with one word has no pairs; large ones are divided into lists.
    sizes = both.groupBy(*group).agg(F.count(F.lit(1)).alias("_words")).where("_words > 1") \
        .select(*group, F.ceil(F.col("_words") / LISTED).cast("int").alias("_lists"))
    met = both.join(sizes, group)
    own_list = F.pmod(F.xxhash64("rest"), F.col("_lists")).cast("int")
    kept = met.select(*group, own_list.alias("list"), F.lit(False).alias("visits"), "rest", "n")
    visits = met.select(*group, F.explode(F.sequence(F.lit(0), F.col("_lists") - 1)).alias("list"),
                        F.lit(True).alias("visits"), "rest", "n")
    rows = kept.unionByName(visits).repartition(*group, "list").sortWithinPartitions(*group, "list", "visits", "rest")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return rows.mapInArrow(_compare, _NEAR).groupBy("word").agg(F.sum("near").alias("near"), best.alias("_best")) \
        .select("word", "near", (-F.col("_best.less")).alias("form_n"), "_best.form")


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """Group the words of ``docs`` (text; more columns are ignored) with their common spellings.

    Words are those of ``shortest`` letters and ``least`` occurrences. A word's form is the
    most frequent word one edit away, if that is at least twice as frequent. Returns a row
    per word: word, form (null for none), root (reached from word by form after form; the
    word itself without one), n, n_near (words one edit away) and form_n. Null and empty
    texts have no words.
    """
    words = stored(count_words(docs).where((F.col("n") >= least) & (F.length("word") >= shortest)), "words")
    judged = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= 2 * F.col("n")
    judged = stored(judged.select(
        "word", "n", F.coalesce("near", F.lit(0)).alias("n_near"), F.when(common, F.col("form")).alias("form"),
        F.when(common, F.col("form_n")).alias("form_n")), "forms")
    # Every form is twice as frequent as its word, which bounds the steps to a root; each round doubles them.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(2.0, log2(most) + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root")), "roots")
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
