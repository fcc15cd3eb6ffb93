"""Near-duplicate documents by a chosen-path set similarity join.

Documents are sets of word shingles, represented by minwise tokens: the least hash of
the set under each of many hash functions, which two sets share with a probability
equal to their Jaccard similarity. Several independent trees branch the documents:
every node picks one or two of the hash functions, and a document moves on to the child
of its minwise token there. Small nodes are compared exhaustively by their tokens. A
node that hardly shrinks when it branches holds documents that resemble each other and
is kept together as it is.

What the trees bring together forms candidate clusters, each document in one of them.
Links are confirmed there on the full sets, so the trees decide only what is compared.
A pair at the similarity limit is missed by one tree with a probability of about 0.3 to
0.5, and by all with less than one in a thousand.

Equal sets are compared once. Clusters too large for one task are dealt into blocks
that all hold a few common documents; what these do not connect is then compared with
every block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipshape.llm.components import connected_components
from shipshape.llm.tables import stored
from shipshape.llm.words import WordCodes, run_codes, split_words
from shipshape.llm.workers import frugal

#: Hash functions of a document's minwise tokens, and bytes of a token.
TOKENS = 128
WIDTH = 4
TREES = 10
#: Nodes up to this size are compared exhaustively.
LEAF = 50
#: A node that keeps this share of its parent holds similar documents.
DENSE = 0.5
#: Documents of one confirming task, and documents that all blocks of a cluster share.
BLOCK = 1000
COMMON = 8


def shingle_codes(text: str | None, codes: WordCodes, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit codes.

    A-Z are lower-cased. A text of fewer than ``words`` words is one shingle, a text
    without words has none.
    """
    own = codes.of(split_words(text, lower=True))
    if 0 < len(own) < words:
        return run_codes(own, len(own)) ^ np.uint64(len(own))
    return np.unique(run_codes(own, words))


def _hash_functions() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return (rng.integers(0, 1 << 32, TOKENS, dtype=np.uint32),
            rng.integers(0, 1 << 31, TOKENS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))


def minwise_tokens(shingles: np.ndarray) -> bytes:
    """The least value of the shingles under every hash function."""
    turn, factor = _HASHES
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(TOKENS, 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, ((short[k:k + 2048, None] ^ turn) * factor).min(axis=0), out=least)
    return least.tobytes()


_HASHES = _hash_functions()


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, a code of the whole set (two longs) and its minwise tokens."""
    names = ["doc_id", "n_shingles", "set_a", "set_b", "tokens"]

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            sizes, first, second, tokens = [], [], [], []
            for text in batch.column(1):
                own = shingle_codes(text.as_py(), codes, words)
                sizes.append(len(own))
                first.append(np.bitwise_xor.reduce(own) if len(own) else 0)
                second.append(own.sum() if len(own) else 0)
                tokens.append(minwise_tokens(own) if len(own) else None)
            yield pa.record_batch([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(first, dtype=np.uint64).view(np.int64)),
                pa.array(np.array(second, dtype=np.uint64).view(np.int64)), pa.array(tokens, pa.binary())],
                names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        frugal(describe), "doc_id long, n_shingles long, set_a long, set_b long, tokens binary")


def _child(node: Column, branch: int) -> Column:
    # The node picks a hash function for each branch; a document follows its token there.
    pick = F.pmod(F.xxhash64(node, F.lit(branch)), F.lit(TOKENS)).cast("int")
    return F.xxhash64(node, pick, F.substring("tokens", pick * WIDTH + 1, WIDTH))


def _branch(nodes: DataFrame, parent_size: Column) -> DataFrame:
    """The children of ``nodes`` (node, doc, tokens) that hold several documents.

    A node has one branch and every third a second, 4/3 on average, so that a pair at
    the similarity limit of 3/4 shares one child on average.
    """
    second = F.when(F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(3)) == 0, _child(F.col("node"), 1))
    rows = nodes.select("doc", parent_size.alias("above"),
                        F.explode(F.array_compact(F.array(_child(F.col("node"), 0), second))).alias("node"))
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return rows.join(sizes, "node")


def whole_groups(batches: Iterable[pa.RecordBatch], key: int = 0) -> Iterator[pa.Table]:
    """Tables of rows sorted by column ``key`` that never split a key's rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(values, values[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def least_alike(similarity: float) -> float:
    """The share of equal tokens to ask for: four standard deviations below ``similarity``."""
    return similarity - 4 * (similarity * (1 - similarity) / TOKENS) ** 0.5


class _Groups:
    """Union-find over document ids; the smallest id names a group."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def of(self, x: int) -> int:
        root = x
        while (up := self.above.get(root, root)) != root:
            root = up
        while x != root:
            self.above[x], x = root, self.above[x]
        return root

    def join(self, x: int, y: int) -> None:
        x, y = sorted((self.of(x), self.of(y)))
        if x != y:
            self.above[y] = x


def _compare_leaves(leaves: DataFrame, share: float) -> DataFrame:
    """Links (a, b) that connect each small node's documents with ``share`` of their tokens alike."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            node = table.column("node").to_numpy()
            doc = table.column("doc").to_numpy()
            tokens = np.frombuffer(b"".join(table.column("tokens").to_pylist()), np.uint32).reshape(-1, TOKENS)
            groups = _Groups()
            for k in range(1, LEAF):
                at = np.flatnonzero(node[k:] == node[:-k])
                if not len(at):
                    break
                for part in np.array_split(at, len(at) // 20_000 + 1):
                    alike = (tokens[part] == tokens[part + k]).sum(axis=1) >= share * TOKENS
                    for x, y in zip(doc[part[alike]].tolist(), doc[part[alike] + k].tolist(), strict=True):
                        groups.join(x, y)
            a = list(groups.above)
            b = [groups.of(x) for x in a]
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (leaves.select("node", "doc", "tokens").repartition("node").sortWithinPartitions("node")
            .mapInArrow(frugal(compare), "a long, b long"))


def candidate_clusters(sets: DataFrame, similarity: float) -> DataFrame:
    """Clusters (node, component) of ``sets`` (doc, tokens) that the trees bring together."""
    everything = sets.count()
    roots = sets.select("doc", "tokens", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long"))).alias("node"))
    level, found = _branch(roots, F.lit(everything)), None
    while True:
        level = stored(level.join(sets, "doc"), "tree-level")
        dense = (F.col("size") > LEAF) & (F.col("size") >= F.col("above") * DENSE)
        pairs = _compare_leaves(level.where(F.col("size") <= LEAF), least_alike(similarity))
        heads = level.where(dense).groupBy("node").agg(F.min("doc").alias("b"))
        kept = level.where(dense).select("node", F.col("doc").alias("a")).join(heads, "node").select("a", "b")
        found = pairs.union(kept) if found is None else found.union(pairs).union(kept)
        large = level.where((F.col("size") > LEAF) & ~dense)
        if not large.limit(1).count():
            return connected_components(found)
        level = _branch(large, F.col("size"))


def _confirm(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the documents of each block that connect what is linked there.

    ``rows`` has block, doc, label (a group it is known to belong to) and text. All
    pairs alike in enough tokens are compared on their full sets, unless links found
    before connect them.
    """
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for table in whole_groups(batches):
            blocks = table.column("block").to_numpy()
            ends = [*(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
            start, links = 0, []
            for end in ends:
                part = table.slice(start, end - start)
                start = end
                links += _links(part, codes, words, percent)
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (rows.select("block", "doc", "label", "text").repartition("block").sortWithinPartitions("block", "doc")
            .mapInArrow(frugal(link), "a long, b long"))


def _links(part: pa.Table, codes: WordCodes, words: int, percent: int) -> list[tuple[int, int]]:
    docs, labels, texts = (part.column(c).to_pylist() for c in ("doc", "label", "text"))
    sets = [shingle_codes(text, codes, words) for text in texts]
    tokens = np.frombuffer(b"".join(map(minwise_tokens, sets)), np.uint32).reshape(-1, TOKENS)
    groups, links = _Groups(), []
    for i, own in enumerate(sets):
        alike = (tokens[:i] == tokens[i]).sum(axis=1) >= least_alike(percent / 100) * TOKENS
        for j in np.flatnonzero(alike).tolist():
            if groups.of(labels[i]) != groups.of(labels[j]):
                shared = len(np.intersect1d(own, sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(own) + len(sets[j]) - shared):
                    links.append((docs[i], docs[j]))
                    groups.join(labels[i], labels[j])
    return links


def _confirm_large(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect clusters of more than a block, as ``_confirm`` finds them in blocks.

    ``rows`` has cluster, blocks (their number), doc and text.
    """
    spread = F.xxhash64(F.lit("common"), "doc")
    place = F.row_number().over(Window.partitionBy("cluster").orderBy(spread, "doc"))
    common = rows.select("cluster", "doc", "blocks").withColumn("_place", place).where(F.col("_place") <= COMMON)
    mine = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    block = lambda *parts: F.xxhash64("cluster", *parts)
    everywhere = rows.join(common.select("doc"), "doc", "left_semi").withColumn(
        "_at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    first = stored(_confirm(
        rows.select(block(mine).alias("block"), "doc", F.col("doc").alias("label"), "text").union(
            everywhere.where(F.col("_at") != mine).select(block("_at"), "doc", "doc", "text")), words, percent), "links")

    groups = connected_components(first)
    labelled = rows.join(groups, rows["doc"] == groups["node"], "left").select(
        rows["*"], F.coalesce("component", "doc").alias("label"))
    labelled = stored(labelled, "labelled")
    sizes = labelled.groupBy("cluster", "label").count()
    main = sizes.groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    rest = labelled.join(main, "cluster").where("label <> main").drop("main")
    queries = rest.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("chunks"))
    if not queries.limit(1).count():
        return first
    # Every document outside a cluster's main group meets all documents of the cluster.
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), "doc"), F.col("chunks"))
    members = labelled.join(queries, "cluster").withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    asked = rest.join(queries, "cluster").withColumn("_chunk", chunk).withColumn(
        "_at", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = members.select(block(mine, "_chunk").alias("block"), "doc", "label", "text").union(
        asked.where((F.col("_at") != mine)).select(block("_at", "_chunk"), "doc", "label", "text"))
    second = _confirm(meeting, words, percent)
    return first.union(second)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Group near-duplicate documents of ``docs`` (doc_id, text; more columns are ignored).

    Two documents are linked when their shingle sets' intersection is at least
    ``percent`` of the union. Returns doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links, its own included) and kept (whether that is its own).
    Null and empty texts have no shingles and are linked with nothing. Rows that repeat
    a doc_id count as one document each; a null doc_id is never linked, and kept. An
    empty table gives no rows.
    """
    described = stored(profiles(docs, words), "profiles")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    members = stored(filled.join(firsts, same).select("doc_id", "first_id", "tokens"), "members")
    sets = members.where("doc_id = first_id").select(F.col("doc_id").alias("doc"), "tokens")
    clusters = stored(candidate_clusters(sets, percent / 100), "clusters")

    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string"))
    # The clusters grow with the corpus, so they are never broadcast to the texts.
    grouped = stored(texts.join(clusters.join(sizes, "component").hint("merge"), texts["doc"] == clusters["node"]).select(
        F.col("component").alias("cluster"), "blocks", "doc", "text"), "clustered")
    links = _confirm(grouped.where("blocks = 1").select(F.col("cluster").alias("block"), "doc",
                                                        F.col("doc").alias("label"), "text"), words, percent)
    large = grouped.where("blocks > 1")
    if large.limit(1).count():
        links = links.union(_confirm_large(large, words, percent))
    found = connected_components(links)
    ids = members.select("doc_id", "first_id").distinct().join(
        found, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return described.select("doc_id", "n_shingles").join(ids, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
