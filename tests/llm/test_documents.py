"""Operators on documents against brute-force versions over small rows."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipshape.llm import language, license_rules, licenses, mixing, weighted_fingerprints
from shipshape.llm.near_duplicates import near_duplicates
from shipshape.llm.packing import choose_cuts, pack_documents
from shipshape.llm.repeated_text import remove_repeats
from shipshape.llm.token_files import read_token_files, write_token_files
from shipshape.llm.tokens import BYTE_BPE, WORD_BPE, WordEncoder, tokenizer_path


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def shingles(text):
    own = words(ascii_lower(text))
    return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def test_near_duplicates(docs, rows, nothing):
    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in rows:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates(nothing).count() == 0


def test_repeated_passages(docs, rows, nothing):
    first = {}
    for i, text, *_ in rows:
        own = words(text)
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    found = {r["doc_id"]: r for r in remove_repeats(docs).collect()}
    for i, text, *_ in rows:
        own = words(text)
        gone = {k + d for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for d in range(13)}
        assert words(found[i]["text"]) == [w for k, w in enumerate(own) if k not in gone]
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(own), len(gone))
        if not gone:
            assert found[i]["text"] == text
    assert remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("name,keeps_space", [(BYTE_BPE, True), (WORD_BPE, False)])
def test_word_by_word_ids_equal_whole_texts(rows, name, keeps_space):
    encoder = WordEncoder(tokenizer_path(name), keeps_space, memory=50)
    rng = np.random.default_rng(0)
    texts = [r[1] or "" for r in rows] + ["".join(rng.choice(list(" \n\tab'1.é\x85　"), 30)) for _ in range(300)]
    texts += ["".join(rng.choice(list("AeRSt'd!?9ßÀ× \0"), 40)) for _ in range(300)]
    whole = [np.array(x.ids, dtype="<u4").tobytes()
             for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == whole


def test_words_are_merged_once_when_first_asked_for():
    encoder, asked = WordEncoder(tokenizer_path(BYTE_BPE), True), []
    merge = encoder.known.merge
    encoder.known.merge = lambda word: asked.append(word) or merge(word)
    texts = ["the red fox", "a red  fox", "one red\n fox"]
    assert encoder.encode(texts) == encoder.encode(texts) == encoder._whole(texts)
    assert sorted(asked) == [" fox", " red"]


def test_packing(docs, rows, nothing):
    encoder = WordEncoder(tokenizer_path(BYTE_BPE), True)
    ids = {r[0]: np.append(np.frombuffer(encoder.encode([r[1] or ""])[0], "<u4"), 0).astype("<u4") for r in rows}
    pieces = pack_documents(docs.coalesce(1), tokenizer_path(BYTE_BPE), length=64).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        assert own["length"].sum() == len(ids[doc_id]) == own["doc_tokens"].iloc[0]
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[doc_id][p.start:p.start + p.length].tobytes())
    ordered = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert (ordered.cumsum() - pieces["length"] == pieces["offset"]).all()
    assert ordered.sum().max() <= 64 and ordered.sum().sum() > 0.8 * 64 * ordered.ngroups
    assert pack_documents(nothing, tokenizer_path(BYTE_BPE)).count() == 0


def test_cuts_cost_least():
    rng = np.random.default_rng(2)
    for _ in range(30):
        at = np.cumsum(rng.integers(1, 6, 12))
        price = rng.integers(0, 9, 12)
        best = {0: 0}
        for p, c in zip(at.tolist(), price.tolist(), strict=True):
            best[p] = min(v + 10 - (p - q) + c for q, v in best.items() if p - q <= 10)
        cuts = choose_cuts(at, price, 10)
        ends = at[cuts]
        assert (10 - np.diff(ends, prepend=0) + price[cuts]).sum() == best[at[-1]]


def test_token_files(spark, docs, rows, nothing, tmp_path):
    encoder = WordEncoder(tokenizer_path(WORD_BPE), False)
    files = write_token_files(docs, f"{tmp_path}/tokens", tokenizer_path(WORD_BPE))
    found = {r["doc_id"]: r for r in read_token_files(spark, files).collect()}
    start = 0
    for i, text, *_ in rows:
        ids = encoder.encode([text or ""])[0] + np.array([2], dtype="<u4").tobytes()
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    empty = write_token_files(nothing, f"{tmp_path}/none", tokenizer_path(WORD_BPE))
    assert read_token_files(spark, empty).count() == 0


def test_mixing(docs, rows, nothing):
    mixed = mixing.mix(docs).toPandas()
    sizes = {r[0]: len(words(r[1])) for r in rows}
    assert dict(zip(mixed["doc_id"], mixed["size"], strict=True)) == sizes
    assert mixed["copies"].between(0, 3).all()
    taken = (mixed["size"] * mixed["copies"]).groupby(mixed["source"].fillna("-")).sum()
    target = mixed.groupby(mixed["source"].fillna("-"))["target"].first()
    assert ((taken - target).abs() <= 0.02 * target + 2).all()
    assert target.sum() == pytest.approx(sum(sizes.values()))
    assert mixing.mix(nothing).count() == 0


def test_mixing_repeats_whole_rows_without_moving_texts(docs, nothing):
    taken = mixing.mixed(docs)
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix(docs).collect() if r["copies"]}
    assert taken.columns == docs.columns
    assert {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()} == copies
    assert taken.exceptAll(docs.crossJoin(docs.sparkSession.range(3)).drop("id")).count() == 0
    assert "Exchange hashpartitioning" not in taken._jdf.queryExecution().executedPlan().toString()
    assert mixing.mixed(nothing).count() == 0


def test_licenses(docs, rows, nothing):
    found = {r["doc_id"]: r for r in licenses.scan(docs).collect()}
    for i, text, *_ in rows:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        at = [k for k in range(len(own)) for p in licenses.PHRASES if own[k:k + len(p.split())] == p.split()]
        assert (found[i]["n_words"], found[i]["n_base"]) == (len(own), len(at))
        assert (found[i]["first_word"], found[i]["last_word"]) == ((min(at), max(at)) if at else (None, None))
    assert [r["labels"] for r in found.values() if r["n_base"]] == ["gpl,gpl-3.0,mit"]
    assert licenses.scan(nothing).count() == 0


def test_inner_detections_are_suppressed(spark):
    text = "Under the GNU Lesser General Public License v3"
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [x["label"] for x in row["found"]] == ["lgpl-3.0"] and row["base_labels"] == "gpl"


def texts_of(pattern):
    """All texts that a signature matches, repeated characters once."""
    if group := re.search(r"\(([^()]*)\)([?+]?)", pattern):
        options = group[1].split("|") + [""] * (group[2] == "?")
    elif group := re.search(r"\[([^]]*)\]\+?", pattern):
        options = group[1].replace("-", "")
    elif group := re.search(r"(.)\?", pattern):
        options = [group[1], ""]
    else:
        return [pattern]
    return [t for x in options for t in texts_of(pattern[:group.start()] + x + pattern[group.end():])]


def test_every_match_of_a_rule_holds_its_keyword():
    for rule in license_rules.rules():
        for text in texts_of(rule.pattern):
            assert re.fullmatch(rule.pattern, text) and f" {rule.keyword} " in f" {text} "


def test_names_that_only_contain_bsd(spark):
    texts = ["Under the FreeBSD License.", "0BSD", "New BSD License"]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["labels"] for r in found.orderBy("doc_id").collect()] == ["bsd-2-clause", "0bsd", "bsd-3-clause"]


def test_long_texts_behind_an_address(spark):
    texts = ["see creativecommons.org/licenses for text. The code is under the Mozilla Public License.",
             "creativecommons.org/licenses/by-sa/4.0 " + "plain words " * 100_000 + "MIT License"]
    found = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["labels"] for r in found.orderBy("doc_id").collect()] == ["creative-commons,mpl", "creative-commons,mit"]
    assert not [r for r in license_rules.rules() if re.search("[+*{]", r.pattern)]


def test_fingerprints_estimate_similarity(spark, nothing):
    rng = np.random.default_rng(1)
    # Pairs of texts, each pair with words of its own, so that their errors are independent.
    texts = [" ".join(f"{i}w{w}" for w in rng.integers(0, 26, 60)) for i in range(50) for _ in range(2)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["samples"] for r in weighted_fingerprints.fingerprints(table, ["doc_id"]).collect()}
    counts, gaps = [Counter(words(t)) for t in texts], []
    for a in range(0, 100, 2):
        exact = (counts[a] & counts[a + 1]).total() / (counts[a] | counts[a + 1]).total()
        gaps.append(np.mean(np.array(found[a]) == np.array(found[a + 1])) - exact)
    assert abs(np.mean(gaps)) < 0.02 and np.std(gaps) < 0.1
    assert found[100] == found[101] and found[100] != found[0]
    assert weighted_fingerprints.fingerprints(nothing, ["doc_id"]).count() == 0


def test_languages_of_held_out_and_switched_texts(spark):
    rng = np.random.default_rng(3)
    # Two made-up languages with their own syllables.
    make = lambda parts, n: " ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(n))
    one, two = ["the", "ing", "wh", "er"], ["que", "ado", "ción", "er"]
    model = language.fit([("x", make(one, 80)) for _ in range(20)] + [("y", make(two, 80)) for _ in range(20)])
    held = [make(one, 30), make(two, 30), None, "12 ☃ !", "", make(one, 900)]
    table = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(held)], "doc_id long, text string, score double")
    found = language.identify(table, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["x", "y", "und", "und", "und", "x"]
    assert all(0 <= r["score"] <= 1 for r in found)
    switched = language.words_of(make(one, 20) + " " + make(two, 20))
    (_, labels), = language.Labeller(model).word_probabilities([switched])
    assert (labels.argmax(axis=1) == [0] * 20 + [1] * 20).mean() > 0.9
    untrained = language.identify(table, language.fit([]))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}
    assert language.identify(table.where(F.lit(False)), model).count() == 0


def test_every_letter_of_text_without_spaces_counts():
    # Made-up texts: random letters of each script, without any meaning.
    rng = np.random.default_rng(5)
    make = lambda letters, n: "".join(rng.choice(list(letters), n))
    han, thai, latin = "的一是不了人我在有他", "กขคงจชซญดต", "abcdefghij"
    spaced = lambda n: " ".join(make(latin, 5) for _ in range(n))
    model = language.fit([(lang, text) for _ in range(30) for lang, text in (
        ("en", spaced(60)), ("th", make(thai, 300)), ("zh", make(han, 300)))])
    shares, _ = language.Labeller(model).shares([
        make(han, 20) + make(thai, 200) + make(han, 3), spaced(20) + " " + make(han, 100)])
    assert shares[0].argmax() == 1 and shares[0][1] > 0.8
    assert 0.4 < shares[1][2] < 0.7
    assert "".join(language.words_of("x" * 50 + "-" + "y" * 50)) == "x" * 50 + "y" * 50
    assert all(len(w) <= language.LONGEST for w in language.words_of("xy" * 50))


def test_all_words_of_labelled_texts_are_learned_from():
    texts = [("x", " ".join(f"{chr(97 + i)}a{'b' * k}" for k in range(1, 17) for _ in range(size)))
             for i, size in enumerate((1, 9, 40))]
    seen = Counter(w for _, words in language._examples(texts, {"x": 0}, np.random.default_rng(0)) for w in words)
    assert seen == Counter(w for _, text in texts for w in language.words_of(text))
