"""Global sequence numbers without moving all rows into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` sends the whole table to a single
task.  Instead, rows are range-partitioned on the ordering (balanced ranges, sampled
by Spark), the ranged rows are checkpointed so partition ids stay fixed, each range is
numbered locally, and each range is offset by the row count of the ranges before it.
Only one row per range reaches the offset computation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargotally.sources.workspace import checkpoint_root


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_number") -> DataFrame:
    """Append ``name``: the 1-based position of each row in the total ``order``.

    ``order`` must be a total order (add a unique tie-break column); ties would be
    numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(parts, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).cast("bigint").alias("_offset")
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.withColumn("_local", local)
    return numbered.join(F.broadcast(offsets), "_range").select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_local")).alias(name)
    )
