"""Extract the main text of web pages by comparing neighbours on a host.

Pages of a host with similar paths come from one template. Each page meets the
next one by URL path; a longest common subsequence aligns their lines, and
lines that both share belong to the template and go. Markup decides where it
speaks plainly: what an article element holds stays although a neighbour
repeats it, and menus, adverts or comments go although they differ.

Pages are put in order by a range sort and compared by hashes of their lines,
so neither the size of a host nor the length of its pages loads one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType
from xxhash import xxh64_intdigest

from scorebook.llm.columns import carried, with_carried
from scorebook.llm.markup import ARTICLE, BOILERPLATE, blocks_of
from scorebook.llm.urls import host_of, path_of
from scorebook.plans.staging import stage


def common_lines(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """A longest common subsequence, as pairs of places.

    One bit per line of ``left`` tells where the length grows along a row of
    the usual table, so a row costs a few operations on long integers.
    """
    places: dict[int, int] = {}
    for i, line in enumerate(left):
        places[line] = places.get(line, 0) | 1 << i
    full = (1 << len(left)) - 1
    row, rows = full, []
    for line in right:
        shared = row & places.get(line, 0)
        row = (row + shared | row - shared) & full
        rows.append(row)
    pairs, i, j = [], len(left) - 1, len(right) - 1
    while i >= 0 and j >= 0:
        if rows[j] >> i & 1:
            i -= 1
        elif j and not rows[j - 1] >> i & 1:
            j -= 1
        else:
            pairs.append((i, j))
            i, j = i - 1, j - 1
    return pairs[::-1]


@F.pandas_udf(ArrayType(LongType()))
def _line_hashes(pages: pd.Series) -> pd.Series:
    return pages.map(lambda html: np.array([xxh64_intdigest(text.encode()) for text, _ in blocks_of(html)],
                                           dtype=np.uint64).view(np.int64))


@F.pandas_udf(StructType().add("own", ArrayType(IntegerType())).add("next", ArrayType(IntegerType())))
def _shared(own: pd.Series, following: pd.Series) -> pd.DataFrame:
    found = []
    for left, right in zip(own, following):
        pairs = common_lines(left.tolist(), right.tolist())
        # Two copies of one page tell nothing about their template.
        if len(pairs) == min(len(left), len(right)):
            pairs = []
        found.append(([i for i, _ in pairs], [j for _, j in pairs]))
    return pd.DataFrame(found, columns=["own", "next"])


@F.pandas_udf(StringType())
def _main_text(pages: pd.Series, shared: pd.Series) -> pd.Series:
    texts = []
    for html, lines in zip(pages, shared):
        template = set() if lines is None else set(lines.tolist())
        blocks = blocks_of(html)
        marked = any(part == ARTICLE for _, part in blocks)
        texts.append("\n".join(
            text for i, (text, part) in enumerate(blocks)
            if part == ARTICLE or part != BOILERPLATE and not marked and i not in template))
    return pd.Series(texts, dtype=object)


def shared_lines(pages: DataFrame) -> DataFrame:
    """Numbers of the lines that each page shares with a neighbour on its host.

    ``pages`` is (row, host, path, lines); returns (row, shared) for pages
    that share any.
    """
    order = ["host", "path", "row"]
    ordered = stage(pages.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "pages")
    within = Window.partitionBy("part").orderBy(*order)
    page = F.struct(*order, "lines")
    parts = ordered.groupBy("part").agg(F.min(page).alias("first"))
    parts = parts.withColumn("after", F.lead("first").over(Window.orderBy("part"))).select("part", "after")
    # The last page of a part meets the first one of the next part.
    paired = (ordered.withColumn("inside", F.lead(page).over(within)).join(parts, "part")
              .withColumn("following", F.coalesce("inside", "after")).where("host = following.host"))
    pairs = paired.select("row", F.col("following.row").alias("next_row"), _shared("lines", "following.lines").alias("shared"))
    both = F.explode(F.array(F.struct("row", F.col("shared.own").alias("lines")),
                             F.struct(F.col("next_row").alias("row"), F.col("shared.next").alias("lines"))))
    return (pairs.select(both.alias("page")).select("page.*").where("size(lines) > 0")
            .groupBy("row").agg(F.flatten(F.collect_set("lines")).alias("shared")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, one line for each block.

    ``pages`` needs ``url`` and ``html``; other columns stay, and a column
    ``text`` is replaced. In a page with an article or main element the text is
    what that holds; else it is all blocks but boilerplate and lines shared with
    a neighbour. Null or empty pages give an empty text, pages with a null URL
    or alone on their host are judged by markup alone, and repeated rows get
    the same text. An empty table gives an empty result.
    """
    named = carried(pages, F.xxhash64("url", "html").alias("row"), host_of(F.col("url")).alias("host"),
                    path_of(F.col("url")).alias("path"))
    lines = named.where("host <> ''").select("row", "host", "path", _line_hashes("carried.html").alias("lines"))
    # Written first, because sorting reads its input twice.
    lines = stage(lines, "lines")
    shared = shared_lines(lines)
    return with_carried(named.join(shared, "row", "left"), _main_text("carried.html", "shared").alias("text"))
