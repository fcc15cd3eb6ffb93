"""Find licence mentions in whole texts with ordered signature rules.

Texts are normalised to words. A rule's expression runs only where its keyword occurs.
Its matches are intervals of the normalised text; an interval inside another one is
suppressed, and of equal ones the rule with the smallest priority number stays. So
"gnu lesser general public license" does not also count as the general one.

Everything is built from DataFrame functions on the row itself: nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.license_rules import Rule, rules

#: Phrases whose every occurrence is counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The words of a text in lower case, each between single spaces; " " for none.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(table: list[Rule]) -> Column:
    rows = ", ".join(
        f"named_struct('label', '{r.label}', 'priority', {r.priority}, 'keyword', ' {r.keyword} ', "
        f"'pattern', '(?<= )({r.pattern})(?= )', 'confidence', {r.confidence}D)" for r in table)
    return F.expr(f"array({rows})")


def _matches(words: Column, rule: Column) -> Column:
    """The intervals of a rule's matches, from what lies between them and their lengths."""
    between = F.transform(F.split(words, rule["pattern"], -1), F.length)
    lengths = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), F.length)
    hit = lambda start, length: F.struct(
        start.alias("start"), (-start - length).alias("before_end"), rule["priority"].alias("priority"),
        rule["label"].alias("label"), rule["confidence"].alias("confidence"))
    none = F.expr("cast(array() as array<struct<start: int, before_end: int, priority: int, label: string, "
                  "confidence: double>>)")
    step = lambda state, pair: F.struct(
        (state["at"] + pair["between"] + pair["length"]).alias("at"),
        F.concat(state["hits"], F.array(hit(state["at"] + pair["between"], pair["length"]))).alias("hits"))
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(lengths)), lengths,
                       lambda a, b: F.struct(a.alias("between"), b.alias("length")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("hits")), step, lambda state: state["hits"])


def _outermost(hits: Column) -> Column:
    """The hits that no earlier, wider or preferred hit contains.

    In order of start, widest first, a hit is contained when one before it ends no sooner.
    """
    kept = lambda state, hit: F.struct(
        F.least(state["before_end"], hit["before_end"]).alias("before_end"),
        F.when(hit["before_end"] < state["before_end"], F.concat(state["hits"], F.array(hit)))
        .otherwise(state["hits"]).alias("hits"))
    start = F.struct(F.lit(1).alias("before_end"), F.slice(hits, F.lit(1), F.lit(0)).alias("hits"))
    return F.aggregate(F.array_sort(hits), start, kept, lambda state: state["hits"])


def detections(words: Column, table: list[Rule] | None = None) -> Column:
    """Surviving rule matches in normalised text, in order, as an array of structs.

    Each has start and before_end (the negative end, in characters of the normalised
    text), priority, label and confidence.
    """
    chosen = F.filter(_rule_table(table or rules()), lambda r: F.contains(words, r["keyword"]))
    return _outermost(F.flatten(F.transform(chosen, lambda r: _matches(words, r))))


def scan(docs: DataFrame) -> DataFrame:
    """Scan the texts of ``docs`` (doc_id, text; more columns are ignored) for licences.

    Returns doc_id, n_words, n_base (places where the words of a phrase in ``PHRASES``
    stand in a row), first_word and last_word (their smallest and largest start, null
    without any), base_labels, labels (the rules' labels too; both distinct, sorted and
    joined by commas), score (the surest detection's confidence, 0 for none) and found
    (the detections). Null and empty texts have no words and nothing found.
    """
    words = F.col("_words")
    has = {p: F.contains(words, F.lit(f" {p} ")) for p in PHRASES}
    count = lambda p: F.when(has[p], F.regexp_count(words, F.lit(f"(?<= ){p}(?= )"))).otherwise(0)
    before = lambda at: _spaces(F.substring(words, F.lit(1), at)) - 1
    first = lambda p: F.when(has[p], before(F.locate(f" {p} ", words)))
    # The last place is the first one in the reversed text.
    last = lambda p: F.when(has[p], before(
        F.length(words) - F.locate(f" {p} "[::-1], F.reverse(words)) - len(p)))
    base = F.array_compact(F.array(*[F.when(has[p], F.lit(label)) for p, label in PHRASES.items()]))
    # Most texts hold none of the rules' words, which one pass over the text tells.
    keywords = "|".join(sorted({r.keyword for r in rules()}))
    found = F.when(words.rlike(f" ({keywords}) "), detections(words))
    columns = docs.select("doc_id", normalised(F.col("text")).alias("_words"))
    found_in = columns.select("*", found.alias("_found"))
    labels = F.coalesce(F.transform("_found", lambda x: x["label"]), F.array().cast("array<string>"))
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    surest = F.array_max(F.transform("_found", lambda x: x["confidence"]))
    any_base = reduce(lambda a, b: a | b, has.values())
    return found_in.select(
        "doc_id", (_spaces(words) - 1).cast("long").alias("n_words"),
        sum((count(p) for p in PHRASES), F.lit(0)).cast("long").alias("n_base"),
        F.least(*map(first, PHRASES)).cast("long").alias("first_word"),
        F.greatest(*map(last, PHRASES)).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, labels)).alias("labels"),
        F.greatest(F.coalesce(surest, F.lit(0.0)), F.when(any_base, 0.7).otherwise(0.0)).alias("score"),
        F.transform("_found", lambda x: F.struct(
            x["label"].alias("label"), before(x["start"]).alias("word"), x["confidence"].alias("confidence")))
        .alias("found"))
