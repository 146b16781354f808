"""Phrases that occur more often than their parts suggest, by a weighted de Bruijn graph.

Words are joined by edges: four words in a row, or fewer where a piece of text
ends. Each task adds up equal edges before they are moved, and sends those that
leave one node as a single row: the node's words once, and behind them the
paths that go on from there. From a node's edges follow the counts of all
shorter phrases that begin with its words: what flows through the node, and
what ends there. Only texts are read word by word, and only edges are moved.

Edges meet by their first word. The few words that would make up too much of
the table are taken together with the next word, or the next two. Such a word's
own count then comes in parts, which are added at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiolake.llm.batches import begin_pass, slices
from audiolake.session import materialize

LONGEST = 4
ENDS = b".,;:!?\n\x0b\x0c\r"
# Every end of a piece becomes a full stop, which is then a word of its own; a tab becomes a space.
PLAIN = bytes.maketrans(ENDS + b"\t", b"." * len(ENDS) + b" ")
# Edges are counted in groups of whole nodes of about so many bytes.
CHUNK_BYTES = 4 << 20
# So many documents are read for each shuffle partition to find the words that are too frequent for one.
SAMPLE = 100


def _words(text: bytes) -> tuple[np.ndarray, list[bytes]]:
    """Each word's number, counted from 1, and the words by number; words stand between spaces."""
    letters = np.frombuffer(text + b" ", np.uint8)
    space = letters == 32
    letters = letters[~space | np.concatenate([[False], ~space[:-1]])]  # one space behind each word
    ends = np.flatnonzero(letters == 32) + 1
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(ends), [
        None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64) + 1, [n[:-1] for n in coded.dictionary.to_pylist()]


def _ragged(lengths: np.ndarray) -> np.ndarray:
    """0 to length - 1 for each length, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _texts(words: np.ndarray, names: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The named words of a matrix, 0 being none, as one text for all lines from each of ``rows`` to the next."""
    shown = words > 0
    listed = names[words[shown]].tolist()
    data = b" ".join(listed) + b" "
    ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, listed), np.int64, len(listed)) + 1)])
    count = shown.sum(axis=1)
    offsets = np.append(ends[(np.cumsum(count) - count)[rows]], ends[-1]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def edge_rows(text: bytes, frequent: set[bytes]) -> tuple[pa.Array, pa.Array]:
    """The edges of a text by node: the node's words, and the paths behind them.

    A path ends with a full stop, and with its weight if it isn't 1.
    """
    codes, names = _words(text.lower().translate(PLAIN).replace(b".", b" . "))
    stop = names.index(b".") + 1 if b"." in names else 0
    first = np.flatnonzero(codes != stop)
    if not len(first):
        return pa.array([], pa.binary()), pa.array([], pa.binary())
    # The words of each edge, 0 where the piece has ended.
    padded = np.concatenate([np.where(codes == stop, 0, codes), np.zeros(LONGEST, np.int64)])
    edge = [padded[first]]
    for i in range(1, LONGEST):
        edge.append(np.where(edge[-1] > 0, padded[first + i], 0))
    size = len(names) + 1
    order = np.lexsort((edge[2] * size + edge[3], edge[0] * size + edge[1]))
    edge = np.stack([e[order] for e in edge], axis=1)
    new = np.concatenate([[True], (edge[1:] != edge[:-1]).any(axis=1)])
    at = np.flatnonzero(new)
    edge, weight = edge[at], np.diff(at, append=len(new))

    often = np.array([False] + [n in frequent for n in names])
    node = np.ones(len(edge), np.int64)
    node += often[edge[:, 0]] & (edge[:, 1] > 0)
    node += (node == 2) & often[edge[:, 1]] & (edge[:, 2] > 0)
    column = np.arange(LONGEST)
    head = np.where(column < node[:, None], edge, 0)
    opens = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]).any(axis=1)]))

    weights, which = np.unique(weight, return_inverse=True)
    marks = [b"." if w == 1 else b".%d" % w for w in weights.tolist()]
    table = np.array([None, *names, *marks], object)
    path = np.concatenate([np.where(column >= node[:, None], edge, 0), (which + size)[:, None]], axis=1)
    return _texts(head[opens], table, np.arange(len(opens))), _texts(path, table, opens)


def _by_language(frequent: set[bytes]):
    def run(batches):
        begin_pass("edges")
        for batch in slices(batches, "text"):
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                texts = batch.column("text").filter(pc.equal(langs, lang)).to_pylist()
                nodes, paths = edge_rows(b".".join(t.encode("utf-8", "surrogatepass") for t in texts if t), frequent)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(nodes)), nodes, paths],
                    names=["lang", "node", "paths"])
    return run


def _groups(batches):
    """Tables of about CHUNK_BYTES, with all rows of a node in the same one."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if size >= CHUNK_BYTES:
            last = held[-1].slice(held[-1].num_rows - 1)
            same = pc.and_(pc.equal(table["lang"], last["lang"][0]), pc.equal(table["node"], last["node"][0]))
            n = pc.index(same, False).as_py()
            n = table.num_rows if n < 0 else n
            held.append(table.slice(0, n))
            table = table.slice(n)
            if not table.num_rows:
                continue
            yield pa.concat_tables(held)
            held, size = [], 0
        held.append(table)
        size += table["paths"].nbytes
    if held:
        yield pa.concat_tables(held)


def phrase_counts(table: pa.Table, frequent: set[bytes], least: int) -> pa.Table:
    """Counts of all phrases that begin with the words of the nodes in ``table``.

    Phrases below ``least`` are left out, except where other nodes count them
    too. The empty phrase counts all words.
    """
    nodes, paths = table["node"].combine_chunks(), table["paths"].combine_chunks()
    codes, names = _words(b"".join([*nodes.to_pylist(), *paths.to_pylist()]))
    in_node = pc.count_substring(nodes, b" ").to_numpy().astype(np.int64)
    heads, tail = codes[:in_node.sum()], codes[in_node.sum():]
    weight_of = np.array([0] + [int(n[1:] or 1) if n[:1] == b"." else 0 for n in names])
    stops = np.flatnonzero(weight_of[tail])
    weight = weight_of[tail[stops]]
    length = np.diff(stops, prepend=-1) - 1
    # Only the marks behind paths hold full stops.
    row = np.repeat(np.arange(len(nodes)), pc.count_substring(paths, b".").to_numpy())

    edge = np.zeros((len(stops), LONGEST), np.int64)
    known = np.zeros((len(nodes), LONGEST), np.int64)
    known[np.repeat(np.arange(len(nodes)), in_node), _ragged(in_node)] = heads
    edge[:] = known[row]
    inner = np.repeat(np.arange(len(stops)), length)
    at = _ragged(length)
    edge[inner, in_node[row[inner]] + at] = tail[(stops - length)[inner] + at]

    langs = table["lang"].combine_chunks().dictionary_encode()
    group = langs.indices.to_numpy().astype(np.int64)[row]
    often = np.array([False] + [n in frequent for n in names])
    total = np.bincount(group, weight).astype(np.int64)
    out = [(langs.dictionary.to_pylist(), [b""] * len(total), [0] * len(total), total.tolist())]
    # The edges that go on, the number of each one's phrase so far, and whether other nodes count that too.
    left, phrase, open_ = np.arange(len(edge)), group, np.ones(len(edge), bool)
    for n in range(LONGEST):
        go = edge[left, n] > 0
        left, phrase, open_ = left[go], phrase[go], open_[go]
        if not len(left):
            break
        _, start, phrase = np.unique(phrase * (len(names) + 1) + edge[left, n], return_index=True, return_inverse=True)
        count = np.bincount(phrase, weight[left]).astype(np.int64)
        open_ = open_ & often[edge[left, n]] & (n < 2)
        show = np.flatnonzero((count >= least) | open_[start])
        some = left[start[show]]
        out.append((langs.dictionary.take(pa.array(group[some])).to_pylist(),
                    [b" ".join(names[c - 1] for c in e) for e in edge[some, :n + 1].tolist()],
                    [n + 1] * len(some), count[show].tolist()))
    lang, text, words, count = ([x for part in column for x in part] for column in zip(*out))
    return pa.table({"lang": pa.array(lang, pa.string()), "phrase": pa.array(text, pa.binary()).cast(pa.string()),
                     "words": pa.array(words, pa.int32()), "count": pa.array(count, pa.int64())})


def frequent_phrases(docs: DataFrame, least: int = 30, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, phrase, words, count`` of all phrases of up to four words that occur ``least`` times or more.

    The empty phrase of each language has the number of all its words. See
    :func:`collocations` for words, pieces and odd rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLE * partitions / max(docs.count(), 1))
    sampled = texts.sample(share, 7).select(F.explode(F.split(F.translate(
        F.lower("text"), ENDS.decode() + "\t", " " * (len(ENDS) + 1)), " ")).alias("word")).filter("word != ''")
    often = materialize(sampled.groupBy("word").count())
    total = often.agg(F.sum("count")).first()[0] or 0
    # At most as many words as there are partitions; they steer how edges are dealt, not what is counted.
    frequent = {r["word"].encode() for r in often.filter(F.col("count") * partitions > total).collect()}
    known = spark.sparkContext.broadcast(frequent)

    edges = (texts.mapInArrow(lambda batches: _by_language(known.value)(batches), "lang string, node binary, paths binary")
             .repartition("lang", "node").sortWithinPartitions("lang", "node"))

    def count(batches):
        for table in _groups(batches):
            yield from phrase_counts(table, known.value, least).to_batches()

    return (edges.mapInArrow(count, "lang string, phrase string, words int, count long")
            .groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
            .filter((F.col("count") >= least) | (F.col("words") == 0)))


def _part(start, length) -> F.Column:
    return F.array_join(F.slice("w", start, length), " ")


def collocations(docs: DataFrame, least: int = 30, inside: int = 80, top: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to four words that stick together most.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    breaks, and pieces into words at spaces and tabs; phrases lie within a
    piece and occur ``least`` times or more. Cutting a phrase in two gives parts
    that occur ``l`` and ``r`` times; ``score`` is 2,000,000 times its own count
    ``a`` by ``l + r``, rounded down, at the cut where that is lowest. Phrases
    inside a longer one that has ``inside`` percent of their count are left out.
    ``n`` counts the language's words. Equal scores are ranked by count, then by
    phrase. A null language is ``und``; null and empty texts have no words;
    repeated rows count each time; an empty table gives no rows.
    """
    counts = materialize(frequent_phrases(docs, least, text, lang))
    phrases = counts.filter("words > 1").select(
        "lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "words", "a", "k", _part(1, F.col("k")).alias("_first"),
        _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("_rest"))
    for part, name in (("_first", "l"), ("_rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr("CAST(CAST(a AS decimal(20,0)) * 2000000 DIV (CAST(l AS decimal(20,0)) + r) AS long)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.filter("words > 2").select("lang", "a", "words", "w", F.explode(
        F.expr("sequence(2, words - 1)")).alias("n"))
    covered = longer.select("lang", "a", "w", "n", F.explode(F.expr("sequence(1, words - n + 1)")).alias("at")).select(
        "lang", _part(F.col("at"), F.col("n")).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("_longer"))
    open_ = scored.join(covered, ["lang", "phrase"], "left").filter(
        F.expr(f"_longer IS NULL OR CAST(_longer AS decimal(20,0)) * 100 < CAST(a AS decimal(20,0)) * {inside}"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = open_.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    words = F.broadcast(counts.filter("words = 0").select("lang", F.col("count").alias("n")))  # a row per language
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"),
        F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score"))
