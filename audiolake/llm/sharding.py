"""Shards that all match the mixture of the whole table.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked, all rows are sorted by their fractional rank within
their source, and that order is cut into equal parts. A source with a tenth of
all rows so has a tenth of each shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiolake.llm.numbering import number_rows


def interleave_into_shards(docs: DataFrame, shards: int, source: str = "source",
                           doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot``, the place within it from 0.

    Shard sizes differ by one row at most, and each source's share of a shard
    by about one row from its share of the table. Null sources count as one
    source, repeated rows get places of their own, and empty tables give no
    rows. Hand in the columns that are needed later, without the texts: every
    column is sorted twice. Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = (docs.drop("shard", "slot")
            .withColumn("_shuffle", F.xxhash64(F.lit(seed), F.col(doc_id)))
            .withColumn("_copy", F.monotonically_increasing_id()))
    ranked = number_rows(rows, ["_shuffle", doc_id, "_copy"], source, out="_rank")
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.count(F.lit(1)).alias("_rows"))
    placed = ranked.join(sizes, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "_fraction", (F.col("_rank") + 0.5) / F.col("_rows")).drop("_source", "_rank", "_rows")
    ordered = number_rows(placed, ["_fraction", "_shuffle", doc_id, "_copy"], out="_place")
    total = docs.count()
    shard = F.expr(f"CAST(_place * {shards} DIV {max(total, 1)} AS INT)")
    return (ordered.withColumn("shard", shard)
            .withColumn("slot", F.expr(f"_place - (CAST(shard AS BIGINT) * {total} + {shards - 1}) DIV {shards}"))
            .drop("_shuffle", "_copy", "_fraction", "_place"))
