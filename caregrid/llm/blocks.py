"""Compare a set of queries with all rows of a table, a block of each at a time."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(
    rows: DataFrame,
    queries: DataFrame,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    blocks: int,
    query_blocks: int,
) -> DataFrame:
    """What ``compare`` returns for each block of rows with each block of queries.

    Both are dealt out evenly by a hash of their column ``key``, so no value can
    fill a block, and a task holds one block of each.  A block is sent once
    for every block on the other side; the larger the blocks, the less is sent.
    """

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("key", F.lit(3)), F.lit(count)).cast("int")).withColumn(other, every)

    left = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    right = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    return left.cogroup(right).applyInPandas(compare, schema)
