"""Cutting a corpus into shards of nearly equal size without splitting groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import keep

#: Hash ranges in which running sums are taken; each holds an equal part of all groups.
RANGE_BITS = 12

#: Capacities that one look at the sums tells apart.
CANDIDATES = 64


def greedy_cuts(sums: DataFrame, shards: int, capacities: list[int]) -> list[list[int]]:
    """Where each capacity ends its shards: at the last sum within reach of the previous end."""
    ends = [[0] for _ in capacities]
    for _ in range(shards):
        reach = [e[-1] + c for e, c in zip(ends, capacities)]
        steps = sorted(set(reach))
        near = sums.where((F.col("upto") > min(e[-1] for e in ends)) & (F.col("upto") <= steps[-1]))
        beyond = F.size(F.filter(F.lit(steps), lambda r: r < F.col("upto"))).alias("beyond")
        last = dict(near.groupBy(beyond).agg(F.max("upto")).collect())  # at most one row for each capacity
        for e, r in zip(ends, reach):
            e.append(max([e[-1], *(x for i, x in last.items() if steps[i] <= r)]))
    return ends


def smallest_capacity(sums: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The least capacity at which ``shards`` contiguous shards hold everything, and the cuts.

    ``sums`` has each group's ``size`` and the running sum ``upto`` in the groups' order.
    A few capacities are checked at once, then some between the last that was too small
    and the first that sufficed, until these differ by one.
    """
    total, largest = sums.agg(F.max("upto"), F.max("size")).first()
    if not total:
        return 0, [0] * shards
    low = max(largest, -(-total // shards))
    high = -(-total // shards) + largest
    while True:
        step = max(1, -(-(high - low) // (CANDIDATES - 1)))
        tried = [*range(low, high, step), high]
        cuts = greedy_cuts(sums, shards, tried)
        good = next(i for i, c in enumerate(cuts) if c[-1] >= total)
        if not good:
            return tried[0], cuts[0][1:]
        low, high = tried[good - 1], tried[good]
        if high - low == 1:
            return high, cuts[good][1:]


def text_group(text_col: str) -> Column:
    """The number by which texts are ordered; equal texts have the same."""
    return F.coalesce(F.xxhash64(F.col(f"`{text_col}`").cast("string")), F.lit(0))


def shard_of(group: Column, bounds: list[int]) -> Column:
    """The shard of a text group; ``bounds`` are the last groups of all shards but the last."""
    return sum((F.when(group > b, 1).otherwise(0) for b in bounds), F.lit(0)).cast("int")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``grp`` and scan ``task`` of every document, stored."""
    text = F.col(f"`{text_col}`").cast("string")
    return keep(
        docs.select(
            F.col(f"`{id_col}`").alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            text_group(text_col).alias("grp"),
            F.spark_partition_id().alias("task"),
        ),
        "rows",
    )


def shard_bounds(rows: DataFrame, shards: int) -> list[int]:
    """Where to cut the ordered text groups so that the largest shard is as small as it can be.

    ``rows`` has the ``grp`` and ``size`` of every document.
    """
    groups = rows.groupBy("grp").agg(F.sum("size").alias("size")).withColumn("range", F.shiftright("grp", 64 - RANGE_BITS))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each of the hash ranges
    ranges = groups.groupBy("range").agg(F.sum("size").alias("held")).select("range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy("grp")
    sums = keep(groups.withColumn("upto", F.sum("size").over(within)).join(ranges, "range").select("grp", "size", (F.col("upto") + F.col("before")).alias("upto")), "sums")
    _, cuts = smallest_capacity(sums, shards)
    last = sums.agg(*[F.max(F.when(F.col("upto") <= c, F.col("grp"))).alias(f"c{i}") for i, c in enumerate(cuts[:-1])]).first() if shards > 1 else []
    return [-(1 << 63) if x is None else x for x in last]


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into shards whose largest is as small as it can be.

    Documents with equal texts form a group that stays together.  Groups are put in
    the order of their texts' hashes and cut into contiguous shards at the smallest
    capacity that suffices.  Returns ``id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, a gapless number from 0 within the shard.

    A null text has size 1 and shares a group with the other null texts.  A group
    larger than an equal share gets a shard as large as itself.  Repeated rows each
    get a slot; shards may stay empty when there are few groups; an empty table gives
    an empty result.  Slots are dealt by hash range and scan task, so neither a shard
    nor a group is gathered in one task.
    """
    rows = measure(docs, id_col, text_col)
    rows = rows.withColumn("shard", shard_of(F.col("grp"), shard_bounds(rows, shards))).withColumn("range", F.shiftright("grp", 64 - RANGE_BITS))
    cells = ["shard", "range", "task"]
    earlier = Window.partitionBy("shard", "range").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.groupBy(cells).agg(F.count("*").alias("held")).withColumn("earlier", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.groupBy("shard", "range").agg(F.sum("held").alias("all")).select("shard", "range", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"))
    starts = counted.join(ranges, ["shard", "range"]).select(*cells, (F.col("earlier") + F.col("before")).alias("start"))
    number = F.row_number().over(Window.partitionBy(cells).orderBy("grp", "id")) - 1
    return rows.withColumn("number", number).join(starts, cells).select("id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).cast("bigint").alias("slot"))
