"""Dense, gap-free row numbering that scales past one task per group.

A window ``row_number() OVER (PARTITION BY dataset ORDER BY ...)`` would put a
whole dataset in one task, and one dataset may hold a large share of all rows.
Instead the keys are range-partitioned on the full ordering (so a large
dataset spreads over many partitions), each partition counts its rows per
group, a running sum over that small block table gives every block its start
offset, and each row adds its position inside the block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiolake.session import materialize

CLIP_KEYS = ["storage_name", "source_file", "file_row"]


def _by_range(df: DataFrame, cols: list[str], partitions: int | None) -> DataFrame:
    """Range-partition on ``cols``.

    Without a fixed count, adaptive execution merges neighbouring ranges up
    to its advisory partition size, so a narrow key table is not spread over
    every shuffle partition; merged ranges stay in key order.
    """
    if partitions:
        return df.repartitionByRange(partitions, *cols)
    return df.repartitionByRange(*cols)


def dense_index(keys: DataFrame, group: str | None, order: list[str], out: str = "row_idx",
                partitions: int | None = None) -> DataFrame:
    """Number the distinct rows of ``keys`` from 0 within ``group`` by ``order``.

    ``keys`` must be distinct on ``group`` plus ``order`` and should be narrow.
    With ``group=None`` the numbering runs over the whole table. The ranged and
    sorted keys are checkpointed, so the partition ids and positions that the
    numbering is built from stay fixed if a stage has to be recomputed.
    """
    grouped = group is not None
    g = group if grouped else "_all"
    if not grouped:
        keys = keys.withColumn(g, F.lit(0))
    cols = [g, *order]
    ranged = (_by_range(keys, cols, partitions)
              .sortWithinPartitions(*cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    blocks = ranged.groupBy("_part", g).agg(F.min("_pos").alias("_start"),
                                             F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_part", g, "_start",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(offsets, ["_part", g]).select(
        *cols, (F.col("_offset") + F.col("_pos") - F.col("_start")).cast("bigint").alias(out))
    return numbered if grouped else numbered.drop(g)


def index_rows(clips: DataFrame) -> DataFrame:
    """``row_idx`` of every distinct clip row: 0-based within its dataset in source order.

    Source order is ``(source_file, file_row)``; copies of a row count once.
    Only the three key columns are read, so audio payloads never shuffle here.
    """
    keys = clips.select(*CLIP_KEYS).distinct()
    return dense_index(keys, "storage_name", ["source_file", "file_row"])


INDEX_ROWS_SQL = """
SELECT storage_name, source_file, file_row,
       (row_number() OVER (PARTITION BY storage_name ORDER BY source_file, file_row) - 1)::BIGINT
         AS row_idx
FROM (SELECT DISTINCT storage_name, source_file, file_row FROM clips)
"""


def prefix_sum(df: DataFrame, group: str | None, order: list[str], value: str | list[str],
               out: str | list[str], partitions: int | None = None) -> DataFrame:
    """Running sums of ``value`` columns within ``group`` by ``order`` (which must be unique).

    Rows are range-partitioned on the ordering and checkpointed; each
    partition's block of a group is summed locally, block totals give each
    block its starting offsets, and a window over the block adds the rest.
    No group is ever held by a single task.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    grouped = group is not None
    g = group if grouped else "_all"
    if not grouped:
        df = df.withColumn(g, F.lit(0))
    cols = [g, *order]
    ranged = materialize(_by_range(df, cols, partitions)
                         .withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part", g).agg(*[F.sum(v).alias(f"_block{i}")
                                              for i, v in enumerate(values)])
    before = Window.partitionBy(g).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", g, *[F.coalesce(F.sum(f"_block{i}").over(before), F.lit(0))
                                          .alias(f"_offset{i}") for i in range(len(values))])
    inside = Window.partitionBy("_part", g).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = ranged
    for i, v in enumerate(values):
        summed = summed.withColumn(f"_local{i}", F.sum(v).over(inside))
    summed = summed.join(offsets, ["_part", g])
    for i, o in enumerate(outs):
        summed = summed.withColumn(o, F.col(f"_offset{i}") + F.col(f"_local{i}"))
    drop = ["_part", *[f"_local{i}" for i in range(len(values))],
            *[f"_offset{i}" for i in range(len(values))]]
    summed = summed.drop(*drop)
    return summed if grouped else summed.drop(g)
