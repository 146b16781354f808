"""JSON-safe metadata records of ingested rows.

Binary values anywhere in a row become text: up to 1,024 bytes are decoded as
UTF-8 with each invalid sequence replaced, longer values become a placeholder
naming their size. The walk over the schema builds native expressions, so no
row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiolake.operators.indexing import CLIP_KEYS

MAX_INLINE_BYTES = 1024

# How records are written and read: nulls are kept, and times to the microsecond.
RECORD_OPTIONS = {"ignoreNullFields": "false",
                  "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                  "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"}


def binary_text(b: Column) -> Column:
    """Binary as text: decoded when short, ``<N bytes of binary data (skipped)>`` when long."""
    n = F.octet_length(b)
    return (F.when(b.isNull(), F.lit(None).cast("string"))
            .when(n > MAX_INLINE_BYTES,
                  F.concat(F.lit("<"), n.cast("string"), F.lit(" bytes of binary data (skipped)>")))
            .otherwise(F.make_valid_utf8(b.cast("string"))))


def json_safe(c: Column, dtype: T.DataType) -> Column:
    """Rewrite every binary value inside ``c`` (of type ``dtype``) as text."""
    if isinstance(dtype, T.BinaryType):
        return binary_text(c)
    if isinstance(dtype, T.StructType):
        if not _has_binary(dtype):
            return c
        fields = [json_safe(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))
    if isinstance(dtype, T.ArrayType) and _has_binary(dtype.elementType):
        return F.transform(c, lambda x: json_safe(x, dtype.elementType))
    if isinstance(dtype, T.MapType) and _has_binary(dtype.valueType):
        return F.transform_values(c, lambda _, v: json_safe(v, dtype.valueType))
    return c


def _has_binary(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.BinaryType):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_binary(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_binary(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_binary(dtype.keyType) or _has_binary(dtype.valueType)
    return False


def sanitize_metadata(clips_indexed: DataFrame) -> DataFrame:
    """``meta_text``: each row's ``meta_blob`` made JSON-safe."""
    return clips_indexed.select("storage_name", "row_idx",
                                binary_text(F.col("meta_blob")).alias("meta_text"))


def metadata_records(clips: DataFrame, result: DataFrame) -> DataFrame:
    """One JSON record per kept row: every source column, audio replaced by its path.

    ``result`` holds the clip keys with ``row_idx``, ``status`` and
    ``audio_path``. The audio payload column of ``clips`` is not read here.
    """
    others = [f for f in clips.schema.fields if f.name not in ("audio", "storage_name")]
    rows = clips.select("storage_name", *[json_safe(F.col(f.name), f.dataType).alias(f.name)
                                          for f in others]).dropDuplicates(CLIP_KEYS)
    kept = result.filter(F.col("status") != "rejected").select(*CLIP_KEYS, "row_idx",
                                                               "audio_path")
    joined = rows.join(kept, CLIP_KEYS)
    record = F.struct(F.col("audio_path").alias("audio"), *[F.col(f.name) for f in others])
    return joined.select("storage_name", "row_idx",
                         F.to_json(record, RECORD_OPTIONS).alias("json"))
