"""Find near-duplicate documents with a chosen-path similarity join.

Documents branch down independent trees: a node selects one or two of the
minwise tokens, and all documents with the same token go to the same child, so
similar documents meet again in some tree with high probability.  Nodes with few
documents are compared exhaustively on short sketches; larger ones branch on, or
are compared in blocks if that no longer divides them.
What the sketches join loosely is then compared on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.llm.common import written
from caregrid.llm.components import connected_components

#: Minwise tokens per document; their low bytes are its sketch.
TOKENS = 64
#: Trees that each look for all similar pairs.  A pair at a similarity of 0.8
#: reaches a common node of depth 3 in one tree with probability 0.64, and so in
#: one of eight with 0.9997.
TREES, DEPTH = 8, 3
#: Share of equal sketch bytes from which two documents are compared in full:
#: 3.6 standard deviations below 0.8.
ALIKE = 0.62
#: Most documents of a node that one task compares.
NODE = 4096
#: Members of a larger node with which each of its parts is compared.
COMMON = 64
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    x = (x ^ (x >> np.uint64(28))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``words`` words.

    Only A-Z are lower-cased, and words end at ASCII white space.  A text with
    fewer words is one shingle, a text without words has none.
    """
    split = [(text or "").encode().lower().split() for text in texts]
    codes, distinct = pd.factorize(np.array([w for part in split for w in part] or [b""], dtype=object))
    hashes = pd.util.hash_array(distinct, categorize=False)[codes]
    sets, at = [], 0
    for part in split:
        own = hashes[at : at + len(part)]
        at += len(part)
        size = min(words, len(own))
        if not size:
            sets.append(own)
            continue
        value = np.full(len(own) - size + 1, size, np.uint64)
        for i in range(size):
            value = mix(value + own[i : len(own) - size + 1 + i])
        sets.append(np.unique(value))
    return sets


def minwise(shingles: np.ndarray) -> np.ndarray:
    """The set's ``TOKENS`` minwise tokens."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i : i + 4096, None] * FACTORS).min(0), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a whole set; 0 for the empty one."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64)).astype(np.int64)[0]) if len(shingles) else 0


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_key, tokens`` of every document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch = whole.iloc[i : i + 500]
                sets = shingle_sets(batch["text"].tolist(), words)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].astype("Int64"),
                        "text_key": batch["text_key"],
                        "n_shingles": [len(s) for s in sets],
                        "set_key": [set_key(s) for s in sets],
                        "tokens": [minwise(s).tobytes() for s in sets],
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return rows.mapInPandas(sign, "doc_id long, text_key long, n_shingles long, set_key long, tokens binary")


def branch(nodes: DataFrame, depth: int, trees: int) -> DataFrame:
    """Children ``depth`` levels below of ``node, size, set_key, tokens``.

    Returns ``node, set_key, sketch, parent_size``.
    """

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            tokens = np.frombuffer(b"".join(batch["tokens"]), np.uint32).reshape(len(batch), TOKENS)
            sketches = np.array([row.tobytes() for row in tokens.astype(np.uint8)], dtype=object)
            start, keys = batch["node"].to_numpy().astype(np.uint64), batch["set_key"].to_numpy()
            sizes = batch["size"].to_numpy()
            for tree in range(trees):
                node, row = mix(start + np.uint64(tree)), np.arange(len(batch))
                for _ in range(depth):
                    # A node selects its tokens by its own hash: one, and a second in a quarter of cases.
                    first, second = node % np.uint64(TOKENS), (node >> np.uint64(8)) % np.uint64(TOKENS)
                    twice = (node >> np.uint64(16)) % np.uint64(4) == 0
                    token = np.concatenate([first, second[twice]])
                    node, row = np.concatenate([node, node[twice]]), np.concatenate([row, row[twice]])
                    node = mix(node + mix((token << np.uint64(32)) + tokens[row, token.astype(np.int64)]))
                yield pd.DataFrame(
                    {
                        "node": node.astype(np.int64),
                        "set_key": keys[row],
                        "sketch": sketches[row],
                        "parent_size": sizes[row],
                    }
                )

    return nodes.mapInPandas(children, "node long, set_key long, sketch binary, parent_size long")


def small_nodes(nodes: DataFrame, tokens: DataFrame, most: int = NODE) -> tuple[DataFrame, DataFrame | None]:
    """The rows of nodes with at most ``most`` rows, and those of larger nodes that don't shrink.

    Larger nodes branch.  That makes about four times the rows, so a node goes on
    only if it has at most a quarter of its parent's rows: near copies share most
    tokens, and would stay together at any depth.
    """
    small = firm = None
    while True:
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size"), F.max("parent_size").alias("parent"))
        large = written(sizes.where(F.col("size") > most), "large-nodes")
        part = nodes
        if more := not large.isEmpty():
            part = nodes.join(large, "node", "left_anti")
        small = part if small is None else small.unionByName(part)
        if not more:
            return small, firm
        shrinks = F.col("size") * 4 <= F.col("parent")
        part = nodes.join(large.where(~shrinks).select("node"), "node", "left_semi")
        firm = part if firm is None else firm.unionByName(part)
        inside = nodes.join(large.where(shrinks).select("node", "size"), "node").select("node", "size", "set_key")
        # More trees where a node first branches; later levels only go deeper.
        nodes = written(branch(inside.join(tokens, "set_key"), DEPTH, 2).distinct(), "nodes")


def classes(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """First member of each item's class, where ``linked(i, others)`` tells the neighbours of ``i``.

    An item is compared only with those that no class has reached yet, so a
    group of copies takes about one comparison for each.
    """
    first, left = np.arange(n), np.arange(n)
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            hit = linked(reached.pop(), left)
            new, left = left[hit], left[~hit]
            first[new] = root
            reached += new.tolist()
    return first


def alike(node: pd.DataFrame) -> np.ndarray:
    """Classes of a node's documents by their sketches."""
    sketches = np.frombuffer(b"".join(node["sketch"]), np.uint8).reshape(len(node), TOKENS)
    return classes(len(node), lambda i, left: (sketches[left] == sketches[i]).sum(1) >= ALIKE * TOKENS)


def overlapping(words: int, percent: int) -> Callable[[pd.DataFrame], np.ndarray]:
    """Classes of documents by the similarity of their full shingle sets."""

    def compare(node: pd.DataFrame) -> np.ndarray:
        sets = shingle_sets(node["text"].tolist(), words)
        sizes = np.array([len(s) for s in sets])
        flat = pd.factorize(np.concatenate(sets))[0]
        ends = np.cumsum(sizes)
        marked = np.zeros(len(flat) + 1, np.int32)

        def linked(i: int, left: np.ndarray) -> np.ndarray:
            own = flat[ends[i] - sizes[i] : ends[i]]
            marked[own] = 1
            if 4 * len(left) < len(sizes):
                common = np.array([marked[flat[ends[j] - sizes[j] : ends[j]]].sum() for j in left])
            else:
                common = np.add.reduceat(marked[flat], ends - sizes)[left]
            marked[own] = 0
            return 100 * common >= percent * (sizes[i] + sizes[left] - common)

        return classes(len(node), linked)

    return compare


def node_links(nodes: DataFrame, compare: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """Links ``a, b`` of set keys: in each node, from each document to the first of its class."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for last, batch in _with_last(batches):
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            ids = batch["node"].to_numpy()
            # The last node may go on in the next batch.
            whole = len(ids) if last else int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
            rest, out = batch.iloc[whole:], []
            edges = np.flatnonzero(np.diff(ids[:whole])) + 1
            starts, ends = np.append(0, edges), np.append(edges, whole)
            for start, end in zip(starts, ends):
                if end - start > 1:
                    node = batch.iloc[start:end]
                    keys, first = node["set_key"].to_numpy(), compare(node)
                    out.append(np.stack([keys, keys[first]])[:, first != np.arange(len(keys))])
            a, b = np.concatenate(out, 1) if out else np.empty((2, 0), np.int64)
            yield pd.DataFrame({"a": a, "b": b})

    return nodes.repartition("node").sortWithinPartitions("node").mapInPandas(links, "a long, b long")


def large_node_links(
    nodes: DataFrame,
    compare: Callable[[pd.DataFrame], np.ndarray],
    load: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    most: int = NODE,
) -> DataFrame:
    """Like :func:`node_links`, for nodes of any size: no task compares many more than ``most`` rows.

    First each part of a node is compared together with the same few members,
    which makes most of a group of copies one class.  Then the members outside the
    node's largest class are compared with all others, a pair of blocks at a time.
    ``load`` adds the columns that ``compare`` needs.
    """
    half, place = most // 2, F.xxhash64("set_key")

    def blocks(rows):
        return F.ceil(rows / F.lit(half)).cast("long")

    sizes = nodes.groupBy("node").agg(blocks(F.count("*")).alias("parts"))
    rows = nodes.join(sizes, "node")
    # The smallest key of each slice of a node's members.
    slices = rows.groupBy("node", F.pmod(F.xxhash64("set_key", F.lit(1)), F.lit(min(COMMON, half))).alias("slice"))
    common = rows.join(slices.agg(F.min("set_key").alias("set_key")), ["node", "set_key"], "left_semi")
    parts = rows.withColumn("part", F.pmod(place, "parts")).unionByName(
        common.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    )
    parts = parts.withColumn("node", F.xxhash64("node", "part")).drop("part", "parts")
    links = written(node_links(load(parts), compare), "part-links")

    known = connected_components(links).withColumnRenamed("node", "set_key")
    rows = nodes.join(known, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    counts = rows.groupBy("node", "component").count()
    main = counts.groupBy("node").agg(
        F.max_by("component", "count").alias("main"),
        blocks(F.max("count")).alias("inner"),
        blocks(F.sum("count") - F.max("count")).alias("outer"),
    )
    rows = rows.join(main.where("outer > 0"), "node")
    outside = F.col("component") != F.col("main")
    block = F.when(outside, F.pmod(place, "outer")).otherwise(F.col("outer") + F.pmod(place, "inner"))
    others = F.sequence(F.lit(0).cast("long"), F.col("outer") - 1 + F.when(outside, F.col("inner")).otherwise(0))
    pairs = rows.withColumn("block", block).withColumn("other", F.explode(others)).where("block != other")
    pairs = pairs.withColumn("node", F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")))
    return links.unionByName(node_links(load(pairs.select(nodes.columns)), compare))


def _with_last(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """Each batch, after whether it is the last."""
    held = next(batches, None)
    while held is not None:
        following = next(batches, None)
        yield following is None, held
        held = following


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``percent`` of their union or more.

    Returns ``doc_id, n_shingles, component_id, kept``: the component is the
    smallest ``doc_id`` reachable over such links, and the document with that id
    is kept.  Documents with equal sets are one node of the search, so any number
    of copies costs one comparison.  Null and empty texts are linked with
    nothing.  A null ``doc_id`` names a component only if all its ids are null;
    rows that repeat an id are compared by their own texts.
    """
    signed = written(signatures(docs, words), "signatures")
    one = F.min(F.struct("doc_id", "text_key", "tokens")).alias("one")
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(one).select("set_key", "one.*")
    sets = written(sets, "shingle-sets")
    tokens = sets.select("set_key", "tokens")
    root = tokens.withColumn("node", F.lit(0).cast("long")).withColumn("size", F.lit(sets.count()).cast("long"))
    small, firm = small_nodes(branch(root, DEPTH, TREES), tokens)
    links = node_links(small, alike)
    if firm is not None:
        firm = written(firm.select("node", "set_key", "sketch"), "firm-nodes")
        links = links.unionByName(large_node_links(firm, alike))
    loose = connected_components(links).select(F.col("component").alias("node"), F.col("node").alias("set_key"))
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).alias("d")

    def with_texts(nodes: DataFrame) -> DataFrame:
        same = (F.col("n.text_key") == F.col("d.text_key")) & F.col("n.doc_id").eqNullSafe(F.col("d.doc_id"))
        chosen = nodes.join(sets.drop("tokens"), "set_key").alias("n")
        return chosen.join(texts, same).select("node", "set_key", "text")

    compare = overlapping(words, percent)
    large = written(loose.groupBy("node").count().where(F.col("count") > NODE).select("node"), "large-components")
    if large.isEmpty():
        links = node_links(with_texts(loose), compare)
    else:
        links = node_links(with_texts(loose.join(large, "node", "left_anti")), compare)
        links = links.unionByName(large_node_links(loose.join(large, "node", "left_semi"), compare, with_texts))
    linked = connected_components(links)
    linked = linked.withColumnRenamed("node", "set_key").join(sets.select("set_key", "doc_id"), "set_key")
    named = written(linked.select("set_key", "component", "doc_id"), "components")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    first = sets.select("set_key", F.col("doc_id").alias("first_id"))
    first = first.join(named.join(names, "component").select("set_key", "component_id"), "set_key", "left")
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(first, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", alone).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def distinct_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """All columns of the documents that :func:`near_duplicates` keeps, one of each group.

    Rows that repeat an id and text are one document.
    """
    kept = near_duplicates(docs, words, percent).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    rows = rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["id", "key"])
    return rows.select("row.*")
