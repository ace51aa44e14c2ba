"""Search tables shard by shard: every query meets every shard of the rows.

Rows are dealt into shards and queries into blocks of bounded size; each task
searches one shard for one block, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192


def search_shards(rows: DataFrame, queries: DataFrame, shards: int, blocks: int, name: str,
                  search: Callable[[pa.Table, pa.Table], pa.Table], schema: str, k: int) -> DataFrame:
    """The ``k`` best rows of each query over all shards, best first.

    ``name`` is the id column of both tables. ``search`` returns (query_id,
    ``name``, score) for one shard and one block. Equal scores rank by id.
    """
    own = lambda count: F.pmod(F.xxhash64(name), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = rows.withColumn("shard", own(shards)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", own(blocks)).withColumn("shard", every(shards))
    found = (dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(search, schema))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), name)
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", name, "score"))
