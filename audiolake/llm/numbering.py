"""Gap-free numbers for rows in a given order, with no group held by one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiolake.session import materialize


def number_rows(df: DataFrame, order: list[str], group: str | None = None,
                out: str = "row_no") -> DataFrame:
    """Number the rows from 0 by ``order``, within each value of ``group`` if one is given.

    Rows are range-partitioned over group and order, so a large group spans
    many partitions; each partition's count per group gives the next ones
    their offset. Equal rows get different numbers; null groups count as one
    group. All columns are kept, so hand in narrow rows: they are written to
    the checkpoint folder once.
    """
    keys = ([group] if group else []) + order
    placed = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_pos", F.monotonically_increasing_id()))
    label = F.col(group) if group else F.lit(0)
    blocks = placed.groupBy("_part", label.alias("_group")).agg(
        F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(F.col("_part").alias("_block"), "_group", "_start",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    joined = placed.join(offsets, (F.col("_part") == F.col("_block"))
                         & label.eqNullSafe(F.col("_group")))
    return joined.select(*df.columns, (F.col("_before") + F.col("_pos") - F.col("_start")).alias(out))
