"""Column expressions shared by the jobs: keys, names, sizes and formatting.

All are built-in Spark expressions, so they run inside whole-stage code
generation and are pushed around by the optimizer like any other column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1 << 30

# Java regex for white space in the Unicode sense, used to strip ids the way
# Python's str.strip does (Spark's trim only removes ASCII spaces).
_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, keeping null as null."""
    return F.regexp_replace(c, _WS, "")


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only strings."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def download_mode(subset: Column) -> Column:
    """``full`` when no subset is requested, else ``specific`` (an empty subset counts)."""
    return F.when(subset.isNull(), F.lit("full")).otherwise(F.lit("specific"))


def storage_name(hf_id: Column, revision: Column, subset: Column, split: Column) -> Column:
    """Storage key of a dataset variant.

    The id with each ``/`` replaced by ``__``, then ``__rev_<revision>`` in full
    mode or ``__subset_<subset>__split_<split>__rev_<revision>`` otherwise.
    Nothing else is escaped, so different ids can share a key.
    """
    safe = F.replace(hf_id, F.lit("/"), F.lit("__"))
    return F.when(
        subset.isNull(), F.concat(safe, F.lit("__rev_"), revision)
    ).otherwise(
        F.concat(safe, F.lit("__subset_"), subset, F.lit("__split_"), split,
                 F.lit("__rev_"), revision))


def path_stem(value: Column) -> Column:
    """Stem of the last path component, as used for output file names.

    Takes the last ``/``-separated component that is neither empty nor ``.``
    and removes its last extension when at least one character precedes the
    dot: ``a/b.tar.gz`` gives ``b.tar``, ``.hidden`` stays, ``a/b.wav/`` gives
    ``b``. Null stays null; a value with no usable component gives ``''``.
    """
    parts = F.filter(F.split(value, "/", -1), lambda p: (p != F.lit("")) & (p != F.lit(".")))
    last = F.coalesce(F.try_element_at(parts, F.lit(-1)), F.lit(""))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(last, r"(?<=.)[.][^.]+$", ""))


def to_gib(size_bytes: Column) -> Column:
    """Bytes as GiB, rounded half-even to two decimals."""
    return F.bround(size_bytes.cast("double") / F.lit(float(GIB)), 2)


def gib_label(size_bytes: Column) -> Column:
    """``x.xx GB`` for a positive size, ``N/A`` for null or zero."""
    return F.when(size_bytes.isNull() | (size_bytes == 0), F.lit("N/A")).otherwise(
        F.format_string("%.2f GB", to_gib(size_bytes)))


def percent_complete(done: Column, total: Column) -> Column:
    """``done / total * 100``, or 0 when the total is unknown (0)."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        done.cast("double") / total.cast("double") * F.lit(100.0))


def format_eta(seconds: Column) -> Column:
    """``<h>h <m>m`` from floored hours and minutes; ``Unknown`` for null."""
    hours = F.floor(seconds / F.lit(3600.0))
    minutes = F.floor(F.pmod(seconds, F.lit(3600.0)) / F.lit(60.0))
    return F.when(seconds.isNull(), F.lit("Unknown")).otherwise(
        F.concat(hours.cast("string"), F.lit("h "), minutes.cast("string"), F.lit("m")))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less (UTC) time, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in (fractional) seconds."""
    return (epoch_micros(later) - epoch_micros(earlier)).cast("double") / F.lit(1e6)


def subset_names(card_data: Column) -> Column:
    """Non-empty ``config_name`` values of a card's top-level ``configs`` list.

    Invalid JSON, a missing list or a list that is not an array gives an empty
    array; entries that are not objects or lack a name are left out.
    """
    card = F.try_parse_json(card_data)
    configs = F.try_variant_get(card, "$.configs", "array<variant>")
    names = F.transform(configs, lambda c: F.try_variant_get(c, "$.config_name", "string"))
    kept = F.filter(names, lambda n: n.isNotNull() & (n != F.lit("")))
    return F.coalesce(kept, F.array().cast("array<string>"))
