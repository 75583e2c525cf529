"""Mix sources to target weights by systematic sampling.

Every source has a target number of words.  Each of its documents is expected
``target / source size`` times in the mix.  With the documents in a fixed order,
the expected copies add up along the source; one random offset is added, and a
document is taken once for each whole number that its part of the sum crosses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.llm.common import WORD, written


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Adds each source's ``target`` to rows of ``source, source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    the total size by weight.  A target stops at ``most`` times the source's
    size; what is over goes to the other sources by weight until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    # With the sources in the order in which they reach their limit, take the
    # earlier ones at their limit and share the rest: that share per weight rises
    # up to the first source that stays below its limit, and falls after it.
    filled = Window.orderBy("room", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(most)
    return (
        sources.withColumn("weight", turn.cast("double"))
        .withColumn("room", limit / F.col("weight"))
        .withColumn(
            "share",
            (F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
            / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
        )
        .withColumn("share", F.max("share").over(whole))
        .select("source", "source_size", F.least(limit, F.col("share") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: float = 3.0,
    seed: int = 7,
    parts: int = 64,
    draws: int = 16,
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, mark, source, size, source_size, target, copies, taken``:
    ``mark`` is a hash of id and text, sizes and targets are in words, and
    ``taken`` is ``copies * size``.  A document gets at
    most ``ceil(most)`` copies.  A null text has size 0; null sources are one
    source of their own; repeated rows are documents of their own and equal rows
    can be exchanged; a source without words has target 0 and gives no copies.

    Documents are ordered by size class, then by one of ``parts`` hash parts,
    then by size, so a source of any length is numbered in many tasks and the
    taken words stay near the target.  Of ``draws`` random offsets, a source uses
    the one whose words come nearest.  The same rows give the same mix again.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("mark"))
    rows = written(rows, "mix-sizes").withColumns(
        {"class": F.floor(4 * F.log2(F.col("size") + 1.0)), "part": F.pmod("mark", F.lit(parts))}
    )
    group = ["source", "class", "part"]
    groups = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    sources = groups.groupBy("source").agg(F.sum("words").alias("source_size"))
    before = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    starts = (
        starts.alias("g")
        .join(source_targets(sources, weights, most).alias("s"), _same("g", "s", ["source"]))
        .select("g.source", "g.class", "part", "start", "source_size", "target")
    )
    place = Window.partitionBy(group).orderBy("size", "mark", "doc_id")
    numbered = rows.withColumn("place", F.row_number().over(place))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = (
        numbered.alias("d")
        .join(starts.alias("g"), _same("d", "g", group))
        .select("doc_id", "mark", "d.source", "size", "source_size", "target", rate.alias("rate"), (F.col("start") + F.col("place")).alias("end"))
    )
    offsets = [
        F.pmod(F.xxhash64("source", F.lit(seed), F.lit(i)), F.lit(1 << 30)) / F.lit(1 << 30) for i in range(draws)
    ]
    misses = [
        F.struct(F.abs(F.sum(_crossed(offset) * F.col("size")) - F.max("target")), F.max(offset).alias("offset"))
        for offset in offsets
    ]
    chosen = joined.groupBy("source").agg(F.array_min(F.array(*misses))["offset"].alias("offset"))
    return (
        joined.alias("d")
        .join(chosen.alias("c"), _same("d", "c", ["source"]))
        .select("doc_id", "mark", "d.source", "size", "source_size", "target", _crossed(F.col("offset")).alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as many times as :func:`mix_sources` takes it.

    Rows that repeat an id and text count together and lend each other their columns.
    """
    copies = mix_sources(docs, **options).groupBy("mark").agg(F.sum("copies").alias("copies"))
    marked = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("mark"))
    taken = marked.join(copies.where("copies > 0"), "mark").dropDuplicates(["mark"])
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _crossed(offset: Column) -> Column:
    """Whole numbers that a document's part of the summed expected copies crosses."""
    return F.floor(F.col("rate") * F.col("end") + offset) - F.floor(F.col("rate") * (F.col("end") - 1) + offset)


def _same(left: str, right: str, columns: list[str]) -> Column:
    """Equal in all columns, where null equals null."""
    return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))
