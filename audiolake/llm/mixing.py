"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed per cell of source, language and topic. Raking scales the
cells until the totals per source, per language and per topic all meet their
targets, and documents are then sampled with probabilities in proportion to
their cell's factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiolake.session import materialize

# Words that tell a topic; a document belongs to the topic with most hits.
TOPICS = {
    "contact": ["address", "call", "contact", "email", "phone", "www"],
    "legal": ["copyright", "licence", "license", "permission", "rights", "terms", "warranty"],
    "technology": ["api", "http", "https", "key", "password", "server", "software", "token"],
}

# A value's target is its share of all tokens to this power, scaled so that the targets
# add up to one: 1 keeps the shares as found, smaller powers even them out.
EVENING = {"source": 0.7, "lang": 0.7, "topic": 1.0}

ROUNDS_PER_CHECK = 4
MAX_CHECKS = 10
BROADCAST_CELLS = 100_000


def topic_of(text: Column, topics: dict[str, list[str]] | None = None) -> Column:
    """The topic with most of its words in the text, ties to the first name; ``general`` without any."""
    topics = topics or TOPICS
    words = "|".join(w for name in sorted(topics) for w in topics[name])
    hits = F.transform(F.regexp_extract_all(text, F.lit(rf"(?i)\b({words})\b"), F.lit(1)), F.lower)

    def count(of: list[str]) -> Column:
        return F.size(F.filter(hits, lambda w: w.isin(of)))

    counts = F.array(*[F.struct(count(topics[name]).alias("n"), F.lit(-i).alias("order"), F.lit(name).alias("name"))
                       for i, name in enumerate(sorted(topics))])
    best = F.array_max(counts)
    return F.when(best["n"] > 0, best["name"]).otherwise("general")


def evened_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """``value, share``: each value's share of tokens to the given power, adding up to one."""
    sums = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("tokens"))
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens").cast("double"), power)).otherwise(0.0)
    return sums.select("value", (raised / F.sum(raised).over(Window.partitionBy(F.lit(1)))).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3) -> DataFrame:
    """Add ``factor`` to ``cells(dimensions..., tokens)``.

    ``targets`` holds a table ``value, share`` for each dimension, whose shares
    add up to one. The sums of ``tokens * factor`` per value end within
    ``tolerance`` of the target shares of the total, or as near as the fixed
    number of rounds brings them where no factors meet all targets. Values
    without a target get factor 0.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    state = cells.withColumn("factor", F.lit(1.0))
    for d, shares in targets.items():
        state = state.join(shares.select(F.col("value").alias("_value"), F.col("share").alias(f"_want_{d}")),
                           F.col(d).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_want_{d}"])
    state = materialize(state)
    weight = F.col("tokens") * F.col("factor") / total
    for _ in range(MAX_CHECKS):
        for _ in range(ROUNDS_PER_CHECK):
            for d in targets:
                have = F.sum(weight).over(Window.partitionBy(d))
                state = state.withColumn("factor", F.when(
                    have > 0, F.col("factor") * F.col(f"_want_{d}") / have).otherwise(F.col("factor")))
        state = materialize(state)
        gaps = [state.groupBy(d).agg(F.abs(F.sum(weight) - F.first(f"_want_{d}")).alias("gap"))
                .agg(F.max("gap")).first()[0] or 0.0 for d in targets]
        if max(gaps) <= tolerance:
            break
    return state.select(*cells.columns, "factor")


def sampling_rates(cells: DataFrame, keep: float) -> DataFrame:
    """Add ``probability = min(1, rate * factor)``, with the rate that keeps ``keep`` of all tokens."""
    kept = F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("factor") * F.col("_rate")))
    rate = keep
    for _ in range(20):
        share, total = cells.withColumn("_rate", F.lit(rate)).agg(kept, F.sum("tokens")).first()
        if not share or abs(share / (keep * total) - 1) < 1e-3:
            break
        rate *= keep * total / share
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("factor") * rate))


def weigh(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``topic``, ``tokens`` and ``draw``, all that mixing needs of a text.

    A ``topic`` in ``docs`` stays as it is. ``tokens`` counts the words between
    blanks, tabs and line breaks, none for a null text. ``draw`` is a number from 0 to 1 by
    a seeded hash of the id, or of the text where the id is null.
    """
    if "topic" not in docs.columns:
        docs = docs.withColumn("topic", F.coalesce(topic_of(F.col(text)), F.lit("general")))
    words = F.regexp_count(F.col(text), F.lit(r"\S+"))
    key = F.coalesce(F.col(doc_id).cast("string"), F.col(text))
    return (docs.withColumn("tokens", F.coalesce(words, F.lit(0)).cast("long"))
            .withColumn("draw", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / F.lit(float(1 << 53))))


def mix_to_targets(weighed: DataFrame, keep: float = 0.5, evening: dict[str, float] | None = None,
                   at_least: bool = False) -> DataFrame:
    """Replace ``draw`` by ``probability`` and ``sampled`` in the result of :func:`weigh`.

    ``evening`` names the dimensions to rake over and how far each one's
    shares are evened out. The sample holds about ``keep`` of all tokens. With
    ``at_least`` it holds more where that still meets all targets, up to every
    document of a table that meets them as it is. Repeated rows share one
    fate, and a repeated run gives the same sample.
    Null values of a dimension count as one value, and an empty table gives no
    rows. The table is read twice: store it first where that is cheaper than
    finding topics again.
    """
    evening = evening or EVENING
    dims = list(evening)
    docs = weighed.drop("probability", "sampled")
    cells = materialize(docs.groupBy(*dims).agg(F.sum("tokens").alias("tokens")))
    raked = rake(cells, {d: evened_shares(cells, d, power) for d, power in evening.items()})
    if at_least:
        # Up to this share no cell is asked for more tokens than it has.
        largest = raked.filter("tokens > 0").agg(F.max("factor")).first()[0]
        keep = max(keep, min(1.0, 1 / largest)) if largest else keep
    rates = materialize(sampling_rates(raked, keep).select(
        *[F.col(d).alias(f"_{d}") for d in dims], "probability"))
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    same_cell = F.lit(True)
    for d in dims:
        same_cell = same_cell & F.col(d).eqNullSafe(F.col(f"_{d}"))
    return (docs.join(rates, same_cell).withColumn("sampled", F.col("draw") < F.col("probability"))
            .drop("draw", *[f"_{d}" for d in dims]))
