"""N-gram Jaccard join of all documents through a token-group matrix.

1. Documents with equal shingle sets collapse to one representative.
2. Similar documents are partitioned into groups: those that share a minimal
   hash are compared with the first of them, and linked ones form a group.
3. Each group stores the union of its members' leading tokens: the matrix.
   In any common order, two sets that are similar enough share at least
   ``OVERLAP`` of their leading tokens, and of the smaller set the very first
   ones suffice.  So the overlap of two groups' unions bounds that of their
   members.
4. Only pairs of groups that reach the bound are opened.  Their first documents
   meet before the others.  In the groups that this doesn't connect, shingles
   that no other document there has are counted: they bound every similarity
   of their document.  Members that can still be similar are compared exactly.

The common order puts frequent shingles last, which keeps a passage that
thousands of documents share out of the matrix unless a document consists of
little else.  The order decides the cost only, never the result.

Defined results for odd input: a document with no words, or a null text, has
an empty set and is linked with nothing; rows with one id count as one
document for links; a null id is linked with nothing and gets a null
component; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.shingles import mixed, shingle_sets
from feedlens.operators.links import components
from feedlens.session import scratch_path, small_batches

PERCENT = 75
#: Leading tokens that two similar sets share at least, both having three or more.
OVERLAP = 3
#: Minimal hashes by which similar documents are first brought together.
KEYS = 3
#: Frequent shingles that are put last, the most frequent ones if there are more.
FREQUENT = 1 << 18
_LOCAL_REPEATS = 4
_COUNT_AT = 1 << 19


def _frequent(docs: DataFrame) -> np.ndarray:
    """The corpus' most frequent shingles, ascending by frequency."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            tokens, n = np.unique(np.concatenate([np.empty(0, np.uint64), *held]), return_counts=True)
            often = n >= _LOCAL_REPEATS
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(n[often])], ["token", "n"])

        for batch in batches:
            for tokens in shingle_sets(batch["text"].to_pylist()):
                held.append(tokens)
                size += tokens.size
                if size > _COUNT_AT:
                    yield repeated()
                    held, size = [], 0
        yield repeated()

    counted = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    return top["token"].to_numpy()[::-1].view(np.uint64)


def _signatures(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """(doc_id, n, digest, keys, leading) per document: size, identity and leading tokens of its set."""

    def leading(tokens: np.ndarray) -> np.ndarray:
        by_token, place = frequent.value
        wanted = tokens.size - -(-PERCENT * tokens.size // 100) + OVERLAP
        at = np.minimum(np.searchsorted(by_token, tokens), max(by_token.size - 1, 0))
        late = np.where(by_token[at] == tokens, place[at] + 1, 0) if by_token.size else np.zeros(tokens.size, int)
        return tokens[np.argsort(late, kind="stable")[:wanted]]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(1, KEYS + 1, dtype=np.uint64)[:, None] * np.uint64(0xD6E8FEB86659FD93)
        for batch in batches:
            rows = []
            for tokens in shingle_sets(batch["text"].to_pylist()):
                digest = (np.sum(tokens).tobytes() + np.bitwise_xor.reduce(mixed(tokens)).tobytes()) if tokens.size else None
                keys = mixed(tokens ^ salts).min(axis=1).view(np.int64) if tokens.size else []
                rows.append((tokens.size, digest, keys, leading(tokens).view(np.int64) if tokens.size >= OVERLAP else []))
            n, digests, keys, lead = zip(*rows) if rows else ((), (), (), ())
            longs = pa.list_(pa.int64())
            columns = [batch["doc_id"], pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, longs), pa.array(lead, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "digest", "keys", "leading"])

    return docs.mapInArrow(sign, "doc_id long, n long, digest binary, keys array<long>, leading array<long>")


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = scratch_path(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _known_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, tokens) of the ``wanted`` documents, their sets as bytes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens.tobytes() for tokens in shingle_sets(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "tokens"])

    # Written first, the ids have a known size: while they are small, the join sends
    # them to the documents and no text is shuffled.
    wanted = _stored(wanted.distinct(), "wanted-documents")
    return docs.join(wanted, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, tokens binary")


def _linked(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of documents whose whole sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for a, b in zip(batch["tokens_a"], batch["tokens_b"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.intersect1d(a, b, assume_unique=True).size
                ok.append(100 * both >= PERCENT * (a.size + b.size - both) > 0)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(ok, pa.bool_()))

    pairs = _stored(pairs, "pairs")
    known = _known_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    side = lambda x: known.select(F.col("doc_id").alias(x), F.col("tokens").alias(f"tokens_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(similar, "a long, b long")


def _shared_shingles(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with ``shared``: how many shingles of each another member has too."""

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(tokens.as_py()) // 8 for tokens in batch["tokens"]]
            tokens = np.frombuffer(b"".join(batch["tokens"].to_pylist()), np.int64)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(tokens)], ["doc_id", "token"])

    tokens = _known_sets(docs, members.select("doc_id")).mapInArrow(single, "doc_id long, token long")
    holders = tokens.groupBy("token").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
    # An id with several texts has no single set to bound.
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    alone = holders.where("doc_id = last").groupBy("doc_id").agg(F.count("*").alias("alone")).join(repeated, "doc_id", "left_anti")
    return members.join(alone, "doc_id", "left").withColumn("shared", F.expr("n - coalesce(alone, 0)")).drop("alone")


def _fitting(a: str, b: str) -> str:
    """Condition that two set sizes allow the wanted similarity."""
    return f"100 * least({a}, {b}) >= {PERCENT} * greatest({a}, {b})"


def _similar_by_shared() -> str:
    """Condition that two sets can be similar enough, by their sizes and shared shingles."""
    both = f"least(shared_a, shared_b)"
    return f"100 * {both} >= {PERCENT} * (n_a + n_b - {both})"


def _first_tokens() -> str:
    """How many leading tokens count where a set is the smaller one of a pair.

    It shares 2p / (100 + p) of its tokens, p being ``PERCENT``, so fewer are enough.
    """
    whole = 100 + PERCENT
    return f"n - (2 * {PERCENT} * n + {whole - 1}) div {whole} + {OVERLAP}"


def _matrix(members: DataFrame) -> DataFrame:
    """(token, group, small, low, high): one cell per leading token of a group.

    ``small`` is 1 if the token counts where a member is the smaller set of a
    pair.  The members' set sizes range from ``low`` to ``high``.
    """
    cells = members.select("group", "n", F.posexplode("leading").alias("position", "token"))
    return (
        cells.repartition("token")
        .groupBy("token", "group")
        .agg(F.max(F.expr(f"position < {_first_tokens()}").cast("long")).alias("small"), F.min("n").alias("low"), F.max("n").alias("high"))
    )


def _overlapping_groups(matrix: DataFrame) -> DataFrame:
    """(group_a, group_b) of groups whose tokens allow members that are similar enough."""
    names = ["token", "group", "small", "low", "high"]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((len(names), 0), np.int64)
        for batch in chain(batches, [None]):
            cells = rest if batch is None else np.hstack([rest, np.stack([batch[c].to_numpy() for c in names])])
            if not cells.size:
                continue
            # The last token may go on in the next batch.
            cut = cells.shape[1] if batch is None else np.searchsorted(cells[0], cells[0, -1])
            rest, cells = cells[:, cut:], cells[:, :cut]
            yield from pairs_of(*cells)

    def pairs_of(tokens, groups, small, low, high) -> Iterator[pa.RecordBatch]:
        # Small cells come first in a token.  Each meets the cells after it, one distance at a time.
        at, distance = np.flatnonzero(small), 1
        while at.size:
            at = at[at + distance < tokens.size]
            at = at[tokens[at] == tokens[at + distance]]
            to = at + distance
            fits = (100 * high[at] >= PERCENT * low[to]) & (100 * high[to] >= PERCENT * low[at])
            a, b = at[fits], to[fits]
            if a.size:
                a, b = np.where(groups[a] < groups[b], (a, b), (b, a))
                columns = [groups[a], groups[b], small[a], small[b]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["group_a", "group_b", "small_a", "small_b"])
            distance += 1

    ordered = matrix.sortWithinPartitions("token", F.desc("small"), "group")
    return (
        ordered.mapInArrow(meet, "group_a long, group_b long, small_a long, small_b long")
        .groupBy("group_a", "group_b")
        .agg(F.sum("small_a").alias("small_a"), F.sum("small_b").alias("small_b"))
        .where(f"greatest(small_a, small_b) >= {OVERLAP}")
        .select("group_a", "group_b")
    )


def _links_between(docs: DataFrame, members: DataFrame, links: DataFrame) -> DataFrame:
    """Links (a, b) that connect all groups of ``members`` which hold similar documents.

    A group is named after its first document and connected by ``links``.
    """
    met = _stored(_overlapping_groups(_matrix(members)), "group-pairs")
    side = lambda x: members.select(F.col("group").alias(f"group_{x}"), F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"))
    firsts = met.join(side("a").where("a = group_a"), "group_a").join(side("b").where("b = group_b"), "group_b")
    found = _linked(docs, firsts.where(_fitting("n_a", "n_b")).select("a", "b")).checkpoint()
    roots = components(links.unionByName(found))
    root = lambda x: roots.select(F.col("node").alias(f"group_{x}"), F.col("root").alias(f"root_{x}"))
    apart = (
        met.join(root("a"), "group_a", "left")
        .join(root("b"), "group_b", "left")
        .where("coalesce(root_a, group_a) <> coalesce(root_b, group_b)")
    )
    # Groups of one document each have been compared already.
    several = members.where("doc_id <> group").select("group").distinct()
    has = lambda x: several.select(F.col("group").alias(f"group_{x}"), F.lit(True).alias(f"several_{x}"))
    apart = apart.join(has("a"), "group_a", "left").join(has("b"), "group_b", "left").where("several_a or several_b")
    apart = _stored(apart.select("group_a", "group_b"), "groups-apart")
    opened = apart.select(F.explode(F.array("group_a", "group_b")).alias("group")).distinct()
    members = _stored(_shared_shingles(docs, members.join(opened, "group", "left_semi")), "opened-members")
    # What bounds the overlap of groups holds for their members too.
    bounds = members.groupBy("group").agg(F.max("shared").alias("shared"), F.min("n").alias("n"), F.count("*").alias("size"))
    of_group = lambda x: bounds.select(*(F.col(c).alias(f"{c}_{x}") for c in bounds.columns))
    close = apart.join(of_group("a"), "group_a").join(of_group("b"), "group_b").where(_similar_by_shared())
    # The smaller group is opened first, which makes the fewest rows.
    close = close.selectExpr("if(size_a <= size_b, group_a, group_b) group_a", "if(size_a <= size_b, group_b, group_a) group_b")
    first = F.expr(f"slice(leading, 1, cast({_first_tokens()} as int))").alias("first")
    tokens = lambda x: members.where(f"100 * shared >= {PERCENT} * n").select(
        F.col("group").alias(f"group_{x}"),
        F.col("doc_id").alias(x),
        F.col("n").alias(f"n_{x}"),
        F.col("shared").alias(f"shared_{x}"),
        F.struct("leading", first).alias(f"of_{x}"),
    )
    shared = "if(n_a <= n_b, array_intersect(of_a.first, of_b.leading), array_intersect(of_a.leading, of_b.first))"
    rest = (
        close.join(tokens("a"), "group_a")
        .join(tokens("b"), "group_b")
        .where(_similar_by_shared())
        .where(f"size({shared}) >= {OVERLAP}")
        .select("a", "b")
    )
    return found.unionByName(_linked(docs, rest))


def jaccard_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id reachable over links between documents
    whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.
    """
    spark = docs.sparkSession
    small_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = _frequent(docs)
    by_token = np.argsort(frequent)
    folder = scratch_path(spark, "shingles")
    _signatures(docs, spark.sparkContext.broadcast((frequent[by_token], by_token))).write.parquet(folder)
    signed = spark.read.parquet(folder)

    sets = signed.where("doc_id is not null and digest is not null")
    first = sets.groupBy("digest", "n").agg(F.min("doc_id").alias("first"))
    copies = sets.select("doc_id", "digest", "n").join(first, ["digest", "n"]).where("doc_id <> first")
    copies = copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    unique = sets.where(f"n >= {OVERLAP}").join(first.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")

    keyed = unique.select("doc_id", "n", F.posexplode("keys").alias("number", "key"))
    leaders = keyed.groupBy("number", "key").agg(F.min_by(F.struct("doc_id", "n"), "doc_id").alias("leader"))
    near = keyed.join(leaders, ["number", "key"]).where(f"doc_id <> leader.doc_id and {_fitting('n', 'leader.n')}")
    near = near.select(F.col("doc_id").alias("a"), F.col("leader.doc_id").alias("b")).distinct()
    links = _linked(docs, near).checkpoint()

    groups = components(links)
    members = unique.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.withColumn("group", F.coalesce("root", "doc_id"))
    between = _links_between(docs, members.select("doc_id", "n", "leading", "group"), links)
    stars = components(copies.unionByName(links).unionByName(between))
    return (
        signed.select("doc_id", F.col("n").alias("n_shingles"))
        .join(stars.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
    )


def one_per_component(docs: DataFrame) -> DataFrame:
    """``docs`` without those that are similar to one with a smaller id.

    Repeated rows stay once; rows without an id all stay.
    """
    first = jaccard_components(docs).where("component_id = doc_id").select("doc_id").distinct()
    again = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0)))
    # Longer than every name in use, so it replaces no column.
    name = "again_" + max(docs.columns, key=len)
    kept = docs.join(first, "doc_id", "left_semi").withColumn(name, again).where(F.col(name) == 1)
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Component of similar documents for every document of the store."""
    return jaccard_components(spark.read.parquet(f"{base}/documents.parquet"))
