"""Approximate nearest neighbours with a forest of hash prefixes.

In each tree a vector has a long string of bits, one for each random plane, and
the vectors lie in the order of their strings.  A search descends to the longest
prefix that other vectors share, then ascends in all trees at once until enough
vectors share a prefix with the query, and compares those exactly.

How many are enough is measured on the table itself: a few hundred queries are
compared with all vectors first, which shows how far a search must ascend to meet
the true neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.common import written

BITS = 48
#: Vectors of a tree, and queries, that one task compares.
CELL = 50_000
#: Scores that a task holds at a time.
SCORES = 4_000_000


def bits_of(vectors: np.ndarray, tree: int) -> np.ndarray:
    """Each vector's string of ``BITS`` bits in a tree, as a number with the first bit highest."""
    planes = np.random.default_rng(1000 + tree).normal(size=(vectors.shape[1], BITS))
    return (vectors @ planes > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def unpacked(vectors: pd.Series, kind: str) -> np.ndarray:
    """A matrix of doubles from vectors kept as bytes."""
    return np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)


def shared(strings: np.ndarray, wanted: np.ndarray, length: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where in the sorted strings those begin and end that share a prefix with each wanted one."""
    rest = BITS - np.asarray(length, np.int64)
    low = (wanted >> rest) << rest
    return np.searchsorted(strings, low), np.searchsorted(strings, low + (np.int64(1) << rest))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores of each row, ties by smaller id."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero(scores >= least[:, None])
    else:
        row, column = (part.ravel() for part in np.indices(scores.shape))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def planted(vectors: DataFrame, trees: int, kind: str, depth: int) -> DataFrame:
    """Every vector's string in every tree; ``cell`` is its prefix of length ``depth``."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = unpacked(batch["vector"], kind) if len(batch) else None
            for tree in range(trees if len(batch) else 0):
                bits = bits_of(data, tree)
                yield batch.assign(tree=tree, bits=bits, cell=bits >> (BITS - depth))

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(places, f"{fields}, tree long, bits long, cell long")


def meeting(rows: DataFrame, asks: DataFrame, cells: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """What ``compare`` returns for the rows and the queries of each cell.

    ``cells`` counts the rows of each.  A cell with many rows is dealt out over slices and one with
    many queries over blocks, so that a task holds a bounded number of both.  Rows of cells that
    no query visits are left where they are.
    """
    # Both sides may come from one table; new columns keep them apart.
    asks = asks.select(*(F.col(name).alias(name) for name in asks.columns))
    counts = asks.groupBy("tree", "cell").agg(F.count("*").alias("asks")).join(cells, ["tree", "cell"])
    parts = {"slices": F.ceil(F.col("rows") / CELL), "blocks": F.ceil(F.col("asks") / CELL)}
    counts = written(counts.select("tree", "cell", *(n.alias(name) for name, n in parts.items())), "visited-cells")

    def dealt(df: DataFrame, own: str, number: str, other: str, others: str) -> DataFrame:
        df = df.join(counts, ["tree", "cell"]).withColumn(own, F.pmod(F.xxhash64("key"), F.col(number)))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))
        return df.withColumn(other, every).drop(number, others).groupBy("tree", "cell", "slice", "block")

    left, right = dealt(rows, "slice", "slices", "block", "blocks"), dealt(asks, "block", "blocks", "slice", "slices")
    return left.cogroup(right).applyInPandas(compare, schema)


def range_sizes(forest: DataFrame, cells: DataFrame, depth: int) -> DataFrame:
    """``total`` for every query: how many vectors share its prefix of each length, over all trees."""
    asks = forest.where("asked").select("key", "tree", "bits", "cell")

    def inside(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        strings, wanted = np.sort(rows["bits"].to_numpy()), asks["bits"].to_numpy()
        found = np.zeros((len(asks), BITS + 1), np.int64)
        for length in range(depth, BITS + 1):
            start, end = shared(strings, wanted, length)
            found[:, length] = end - start
        return pd.DataFrame({"key": asks["key"], "sizes": pd.Series(list(found), index=asks.index, dtype=object)})

    sizes = meeting(forest.select("key", "tree", "bits", "cell"), asks, cells, inside, "key long, sizes array<long>")
    if depth:
        # Shorter prefixes span cells, whose counts add up.
        lengths = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("length")
        prefix = F.call_function("shiftright", F.col("cell"), F.lit(depth) - F.col("length")).alias("prefix")
        wide = cells.select("tree", "cell", "rows", lengths).select("tree", "length", prefix, "rows")
        wide = wide.groupBy("tree", "length", "prefix").agg(F.sum("rows").alias("rows"))
        across = asks.select("key", "tree", "cell", lengths).select("key", "tree", "length", prefix)
        by_length = [F.sum(F.when(F.col("length") == i, F.col("rows")).otherwise(0)) for i in range(depth)]
        nothing = [F.lit(0).cast("long")] * (BITS + 1 - depth)
        across = across.join(wide, ["tree", "length", "prefix"]).groupBy("key")
        sizes = sizes.unionByName(across.agg(F.array(*by_length, *nothing).alias("sizes")))
    return sizes.groupBy("key").agg(F.array(*(F.sum(F.col("sizes")[i]) for i in range(BITS + 1))).alias("total"))


def enough(groups: DataFrame, totals: DataFrame, k: int, trees: int, kind: str, recall: float, sampled: int) -> int:
    """The number of candidates at which searches meet the share ``recall`` of the true neighbours.

    ``sampled`` queries are compared with every vector.  A neighbour that shares at most ``n`` bits with
    its query in any tree is met as soon as the search ascends to ``n``, that is, when more
    candidates are wanted than share ``n + 1`` bits.
    """
    sample = groups.where("asked").orderBy(F.xxhash64("key", F.lit(1)), "key").limit(sampled)
    sample = sample.join(totals, "key").select("key", "vector", "total").toPandas()
    if not len(sample):
        return 1
    queries, keys = unpacked(sample["vector"], kind), sample["key"].to_numpy()
    strings = [bits_of(queries, tree) for tree in range(trees)]

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            data, own = unpacked(batch["vector"], kind), batch["key"].to_numpy()
            scores = np.where(own == keys[:, None], -np.inf, queries @ data.T)
            row, column = best(scores, own, k)
            common = np.zeros(len(row), np.int64)
            for tree in range(trees):
                differ = strings[tree][row] ^ bits_of(data, tree)[column]
                common = np.maximum(common, BITS - np.frexp(differ.astype(np.float64))[1])
            found = pd.DataFrame({"query": row, "score": scores[row, column], "common": common})
            yield found[found["score"] > -np.inf]

    nearest_first = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("common").desc())
    true = groups.select("key", "vector").mapInPandas(neighbours, "query long, score double, common long")
    true = true.withColumn("n", F.row_number().over(nearest_first)).where(F.col("n") <= k).toPandas()
    if not len(true):
        return 1
    total = np.column_stack([np.stack(sample["total"]), np.zeros(len(sample), np.int64)])
    return int(np.quantile(total[true["query"], true["common"] + 1], recall, method="higher")) + 1


def nearest(
    vectors: DataFrame,
    asked: Column,
    k: int = 20,
    trees: int = 16,
    candidates: int | None = None,
    recall: float = 0.95,
    sampled: int = 200,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``asked`` holds.

    Takes ``vec_id, embedding`` and returns ``query_id, rank, vec_id, score``,
    nearest first and ties by smaller id; a row is no neighbour of itself.  With
    unit vectors this is the order of angles, which the forest searches by.  Each
    query compares the vectors that share its prefixes of the greatest common
    length at which the trees hold ``candidates`` of them together, or all.  Unless
    given, that number is the one at which ``sampled`` queries find the share
    ``recall`` of their true neighbours.

    Rows whose id or vector is null, or whose vector is zero, empty or holds null
    or non-finite numbers, take no part, nor do vectors of another length than
    the most frequent one (the longer of two).  Equal vectors are searched for and
    found as one, with their ``k + 1`` smallest ids, which is as many as a result can hold.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"), asked.alias("asked"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("key", F.xxhash64("vector"))
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.col("count").desc(), F.col("length").desc()).first()
    rows = rows.where(F.size("vector") == (usual["length"] if usual else 0))
    by_id = Window.partitionBy("key").orderBy("vec_id")
    ids = rows.select("key", "vec_id").distinct().withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    groups = rows.groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.max("asked").alias("asked"), F.min("vector").alias("vector")
    )
    # Single-precision tables stay so on the way, which halves what is moved and loses nothing.
    kind = "<f4" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "<f8"

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(vector=[np.asarray(v, kind).tobytes() for v in batch["vector"]])

    groups = groups.select("key", "first_id", F.coalesce("asked", F.lit(False)).alias("asked"), "vector")
    groups = written(groups.mapInPandas(packed, "key long, first_id long, asked boolean, vector binary"), "distinct-vectors")
    depth = max(0, int(np.ceil(np.log2(max(groups.count(), 1) / CELL))))
    forest = written(planted(groups, trees, kind, depth).drop("vector", "first_id"), "hash-forest")
    cells = written(forest.groupBy("tree", "cell").agg(F.count("*").alias("rows")), "forest-cells")
    totals = written(range_sizes(forest, cells, depth), "prefix-sizes")
    if candidates is None:
        candidates = enough(groups, totals, k, trees, kind, recall, sampled)

    def compared(cell: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"asked_key": [], "key": [], "score": []})]
        if len(cell) and len(asks):
            cell = cell.sort_values(["bits", "key"])
            data, keys, first_id = unpacked(cell["vector"], kind), cell["key"].to_numpy(), cell["first_id"].to_numpy()
            start, end = shared(cell["bits"].to_numpy(), asks["bits"].to_numpy(), asks["depth"].to_numpy())
            # Queries with the same range are compared with it together.
            for (low, high), same in asks.groupby([start, end]):
                step = max(1, SCORES // max(1, high - low))
                for at in range(0, len(same) if high > low else 0, step):
                    part = same.iloc[at : at + step]
                    scores = unpacked(part["vector"], kind) @ data[low:high].T
                    row, column = best(scores, first_id[low:high], k + 1)
                    found = {"asked_key": part["key"].to_numpy()[row], "key": keys[low:high][column]}
                    out.append(pd.DataFrame({**found, "score": scores[row, column]}))
        return pd.concat(out[1:] or out)

    met = F.size(F.filter("total", lambda n: n >= candidates)) - 1
    depths = totals.select("key", F.greatest(met, F.lit(0)).alias("depth"))
    asks = planted(groups.where("asked").select("key", "vector").join(depths, "key"), trees, kind, depth)
    up = F.greatest(F.lit(depth) - F.col("depth"), F.lit(0))
    first = F.call_function("shiftleft", F.call_function("shiftright", F.col("cell"), up), up)
    last = first + F.call_function("shiftleft", F.lit(1).cast("long"), up) - 1
    asks = asks.withColumn("cell", F.explode(F.sequence(first, last)))
    everyone = planted(groups.select("key", "first_id", "vector"), trees, kind, depth)
    found = (
        meeting(everyone, asks, cells, compared, "asked_key long, key long, score double")
        .groupBy("asked_key", "key")
        .agg(F.max("score").alias("score"))
    )
    order = [F.col("score").desc(), F.col("vec_id")]
    whole = Window.partitionBy("asked_key").orderBy(*order)
    found = found.join(ids, "key").withColumn("n", F.row_number().over(whole)).where(F.col("n") <= k + 1)
    queries = rows.where("asked").select(F.col("vec_id").alias("query_id"), F.col("key").alias("asked_key")).distinct()
    return (
        queries.join(found.select("asked_key", "vec_id", "score"), "asked_key")
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
