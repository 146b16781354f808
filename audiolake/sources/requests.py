"""Request files of the requests repository: routing and YAML parsing.

Parsing runs in Arrow batches on the executors (``mapInArrow``); routing is a
plain filter, applied before the Python stage so Spark prunes the scan first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADD_DIR = "requests/add/"
REMOVE_DIR = "requests/remove/"

# Keys a request file may set; anything else in the body is ignored.
REQUEST_FIELDS = ["hf_id", "description", "revision", "subset", "split",
                  "audio_column", "text_column", "reason"]

SCANNED_SCHEMA = (
    "seq bigint, action string, hf_id string, description string, revision string, "
    "subset string, split string, audio_column string, text_column string, reason string, "
    "requested_by string, error string")


def route_action(path: Column) -> Column:
    """``add`` or ``remove`` by directory and YAML suffix, else null (case-sensitive)."""
    yaml_suffix = path.endswith(".yaml") | path.endswith(".yml")
    return (F.when(path.startswith(ADD_DIR) & yaml_suffix, F.lit("add"))
            .when(path.startswith(REMOVE_DIR) & yaml_suffix, F.lit("remove")))


def route_requests(request_files: DataFrame) -> DataFrame:
    """Every request file with the action its path selects (null = not a request)."""
    return request_files.select("seq", "path", route_action(F.col("path")).alias("action"))


def _plain_loader():
    """A YAML loader that keeps scalars as written, resolving only nulls.

    Values are taken as text, so ``yes``, ``1.0`` or ``2024-01-01`` stay the
    strings the requester typed; ``null``, ``~`` and an empty value are absent.
    """
    import yaml

    class PlainLoader(yaml.SafeLoader):
        pass

    PlainLoader.yaml_implicit_resolvers = {
        first: [(tag, rx) for tag, rx in resolvers if tag == "tag:yaml.org,2002:null"]
        for first, resolvers in yaml.SafeLoader.yaml_implicit_resolvers.items()
    }
    return PlainLoader


def _as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    import json
    return json.dumps(value, ensure_ascii=False, default=str)


def parse_request_body(body: str | None, loader=None) -> tuple[dict | None, str | None]:
    """Parse one YAML body; returns ``(fields, None)`` or ``(None, 'unparsable')``."""
    import yaml
    loader = loader or _plain_loader()
    try:
        doc = yaml.load(body or "", Loader=loader)
    except Exception:
        return None, "unparsable"
    if not isinstance(doc, dict):
        return None, "unparsable"
    fields = {}
    for key in REQUEST_FIELDS:
        fields[key] = _as_text(doc.get(key))
    return fields, None


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    loader = _plain_loader()
    names = ["seq", "action", *REQUEST_FIELDS[:-1], "reason", "requested_by", "error"]
    for batch in batches:
        cols = batch.to_pydict()
        out = {n: [] for n in names}
        for seq, action, body, who in zip(cols["seq"], cols["action"], cols["body"],
                                          cols["requested_by"]):
            fields, error = parse_request_body(body, loader)
            out["seq"].append(seq)
            out["action"].append(action)
            for key in REQUEST_FIELDS:
                out[key].append(fields[key] if fields else None)
            out["requested_by"].append(who)
            out["error"].append(error)
        yield pa.RecordBatch.from_pydict(
            out, schema=pa.schema([(n, pa.int64() if n == "seq" else pa.string())
                                   for n in names]))


def scan_requests(request_files: DataFrame) -> DataFrame:
    """Typed add and remove requests, one per routed request file.

    A body that is not a YAML mapping (empty, unparsable, a list) gives
    ``error = 'unparsable'`` with every field null; field checks come later.
    """
    routed = (request_files
              .select("seq", "body", "requested_by", route_action(F.col("path")).alias("action"))
              .filter(F.col("action").isNotNull()))
    return routed.mapInArrow(_parse_batches, SCANNED_SCHEMA)


def requester_activity(request_files: DataFrame) -> DataFrame:
    """Request files per requester, split by routed action, with first and last commit."""
    action = route_action(F.col("path"))
    return request_files.groupBy("requested_by").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(action == "add").alias("adds"),
        F.count_if(action == "remove").alias("removes"),
        F.count_if(action.isNull()).alias("ignored"),
        F.min("committed_at").alias("first_at"),
        F.max("committed_at").alias("last_at"),
    )


ROUTE_REQUESTS_SQL = """
SELECT seq, path,
       CASE WHEN starts_with(path, 'requests/add/') AND (suffix(path, '.yaml') OR suffix(path, '.yml'))
            THEN 'add'
            WHEN starts_with(path, 'requests/remove/') AND (suffix(path, '.yaml') OR suffix(path, '.yml'))
            THEN 'remove' END AS action
FROM request_files
"""

REQUESTER_ACTIVITY_SQL = """
WITH r AS (
  SELECT requested_by, committed_at,
         CASE WHEN starts_with(path, 'requests/add/') AND (suffix(path, '.yaml') OR suffix(path, '.yml'))
              THEN 'add'
              WHEN starts_with(path, 'requests/remove/') AND (suffix(path, '.yaml') OR suffix(path, '.yml'))
              THEN 'remove' END AS action
  FROM request_files
)
SELECT requested_by, COUNT(*)::BIGINT AS files,
       COUNT(*) FILTER (WHERE action = 'add')::BIGINT AS adds,
       COUNT(*) FILTER (WHERE action = 'remove')::BIGINT AS removes,
       COUNT(*) FILTER (WHERE action IS NULL)::BIGINT AS ignored,
       MIN(committed_at) AS first_at, MAX(committed_at) AS last_at
FROM r GROUP BY requested_by
"""


def read_request_dir(spark, root: str) -> DataFrame:
    """Request files of a checked-out requests repository, in the ``request_files`` shape.

    Every file under ``<root>/requests`` is read whole; paths are relative to
    ``root``. Without commit metadata, ``seq`` follows modification time, then
    path, and ``committed_at`` is the modification time.
    """
    from audiolake.operators.indexing import dense_index

    base = root.rstrip("/")
    files = (spark.read.option("recursiveFileLookup", True)
             .text(f"{base}/requests", wholetext=True)
             .select(F.regexp_extract(F.col("_metadata.file_path"), r"(requests/.*)$", 1)
                     .alias("path"),
                     F.col("value").alias("body"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                     .alias("committed_at")))
    order = dense_index(files.select("committed_at", "path"), None, ["committed_at", "path"],
                        out="seq")
    return (files.join(order, ["committed_at", "path"])
            .select("seq", "path", "body", F.lit(None).cast("string").alias("requested_by"),
                    F.lit(None).cast("bigint").alias("pr_number"), "committed_at"))
