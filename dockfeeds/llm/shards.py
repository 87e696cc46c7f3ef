"""Contiguous shards of near-equal byte size from running totals, without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored


def balanced_shards(items: DataFrame, size_col: str, order_by: list[str], n_shards: int = 16) -> DataFrame:
    """Cut ``items``, in the order of ``order_by``, into shards 0 to ``n_shards - 1`` of near-equal size.

    Adds ``shard`` and ``slot`` (place in the shard, gapless from 0), replacing columns of those
    names. Each shard is a contiguous stretch of the order, and differs from an equal share of all
    bytes by at most the largest item.

    Rows are range-partitioned and stored with their partition's number. Partition totals (one row
    per partition) give the bytes and rows before each partition, a window inside each partition
    adds the rest, and an item goes to the shard that its middle byte falls in. A repeated order key
    is spread by all remaining columns, so no value of it gathers in one task.

    Defined cases: a null size counts as 0; null order keys come first; fully equal rows take
    neighbouring slots in any order; an empty table gives an empty result.
    """
    names = items.columns
    spread = [*order_by, *[c for c in names if c not in order_by]]
    keys = [f"row.`{c}`" for c in spread]
    packed = items.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("decimal(38,0)").alias("size"),
    )
    ordered = stored(
        packed.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()), "shard-items"
    )
    totals = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    # One row per partition, so this window stays small whatever the input holds.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*keys)
    placed = (
        ordered.withColumns(
            {
                "through": F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)),
                "nth": F.row_number().over(inside) - 1,
            }
        )
        .join(starts, "part")
        .withColumn("middle", F.col("bytes_before") + F.col("through") - F.col("size") / 2)
        .select(
            "row",
            F.when(F.col("all_bytes") == 0, F.lit(0))
            .otherwise(F.least(F.floor(F.col("middle") * n_shards / F.col("all_bytes")), F.lit(n_shards - 1)))
            .cast("int")
            .alias("shard"),
            (F.col("rows_before") + F.col("nth")).alias("index"),
        )
    )
    placed = stored(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("index").alias("first"))
    return placed.join(firsts, "shard").select(
        *[F.col(f"row.`{c}`").alias(c) for c in names if c not in ("shard", "slot")],
        "shard",
        (F.col("index") - F.col("first")).cast("long").alias("slot"),
    )
