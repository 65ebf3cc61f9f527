"""Near-duplicate embeddings by comparing all vectors with one another.

Distinct vectors are dealt into blocks of a few MB by their hash, and every
pair of blocks is compared by matrix products, many pairs at a time on all
cores.  No link is sought by chance, so none is missed, however dense a
cluster or rare a link is.  The work grows with the square of the number of
distinct vectors; the rows passed on don't: a pair of blocks reports one count
per linked vector and only as many links as connect the same vectors.  A large
component is spread over the blocks like all other vectors.

Defined results for odd input: a vector that is null, zero or has a null, NaN
or infinite component links with nothing; vectors of different length don't
link; equal vectors are compared once and counted in full; rows with one id
and different vectors are returned one by one, each with the links of its own
vector; a null id links with nothing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.links import components
from feedlens.session import checkpoint_root

COSINE = 0.9
#: Bytes of the vectors in a block, and the most blocks that one task holds in memory.
BLOCK_BYTES = 1 << 21
TASK_BLOCKS = 16
#: Parts in which few blocks are paired, so that all cores have some.
LEAST_PARTS = 8
_BLOCK = 256


def _unit(vector: list | None) -> bytes | None:
    """Direction of a vector as 64-bit floats, None when it has none."""
    if not vector or None in vector:
        return None
    v = np.array(vector, np.float64)
    largest = np.abs(v).max()
    if not np.isfinite(largest) or not largest:
        return None
    v /= largest
    return (v / np.linalg.norm(v)).tobytes()


def _units(vectors: DataFrame) -> DataFrame:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([_unit(v) for v in batch["embedding"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], found], ["vec_id", "unit"])

    return vectors.mapInArrow(convert, "vec_id long, unit binary")


def _hits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix that tells which rows of ``a`` link with which rows of ``b``.

    Products of 32-bit floats decide all but the rows with a cosine so near the
    threshold that rounding might; those are compared again with 64 bits.
    """
    slack = (a.shape[1] + 4) * 2.0**-23
    hits, short = np.empty((len(a), len(b)), bool), b.astype(np.float32).T
    for at in range(0, len(a), _BLOCK):
        part = a[at : at + _BLOCK]
        cosines = part.astype(np.float32) @ short
        found = np.greater(cosines, COSINE - slack, out=hits[at : at + _BLOCK])
        if found.any():
            unsure = (found & (cosines < COSINE + slack)).any(1)
            found[unsure] = part[unsure] @ b.T >= COSINE
    return hits


def _connect(hits: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hits (row, column) that connect all that ``hits`` connects, given that equal ``groups`` of columns are connected.

    Also the groups of the columns after that, each named by its smallest.
    """
    groups, chosen = groups.copy(), [np.empty((0, 2), np.int64)]
    for row in np.flatnonzero(hits.any(1)):
        columns = np.flatnonzero(hits[row])
        met, first = np.unique(groups[columns], return_index=True)
        chosen.append(np.stack([np.full(met.size, row), columns[first]], 1))
        if met.size > 1:
            groups[np.isin(groups, met)] = met[0]
    return np.concatenate(chosen), groups


def _counts(hits: np.ndarray, copies: np.ndarray, other_copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the table that link with each row, and with each column, of ``hits``."""
    linked, other_linked = np.zeros(len(copies), np.int64), np.zeros(len(other_copies), np.int64)
    for row in np.flatnonzero(hits.any(1)):
        linked[row] = other_copies[hits[row]].sum()
        other_linked[hits[row]] += copies[row]
    return linked, other_linked


def _matrix(units: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(units, np.float64).reshape(rows, -1)


def _blocks(unique: DataFrame) -> DataFrame:
    """Blocks of vectors of one length: ids, units, copies and, as position of its first member, the group that links form inside."""
    stored = unique.agg(F.sum(F.length("unit"))).first()[0] or 0
    count = stored // BLOCK_BYTES + 1
    parts = max(min(count, LEAST_PARTS), -(-count // TASK_BLOCKS))

    def pack(table: pa.Table) -> pa.Table:
        ids, copies, units = table["id"].to_numpy(), table["copies"].to_numpy(), b"".join(table["unit"].to_pylist())
        matrix = _matrix(units, ids.size)
        groups = _connect(_hits(matrix, matrix), np.arange(ids.size))[1]
        row = {"length": table["length"][0].as_py(), "block": table["block"][0].as_py()}
        row |= {"ids": ids.tobytes(), "units": units, "copies": copies.tobytes(), "groups": groups.tobytes()}
        return pa.Table.from_pylist([row], schema)

    schema = pa.schema([("length", pa.int32()), ("block", pa.int64()), *((c, pa.binary()) for c in ("ids", "units", "copies", "groups"))])
    dealt = unique.select("id", "unit", "copies", F.length("unit").alias("length"), F.pmod(F.xxhash64("unit"), F.lit(count)).alias("block"))
    packed = dealt.groupBy("length", "block").applyInArrow(pack, "length int, block long, ids binary, units binary, copies binary, groups binary")
    return packed.repartition(parts).checkpoint()


def _compare(blocks: DataFrame) -> DataFrame:
    """Results of every pair of blocks, as rows (a, b, linked).

    Rows with ``b`` are links, enough to connect all vectors which links connect.
    Rows without tell with how many rows, itself included, vector ``a`` links.
    """
    other = blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns))
    paired = (F.col("length") == F.col("other_length")) & (F.col("block") <= F.col("other_block"))
    # Each task reads its two parts of the blocks, without a shuffled copy per pair.
    pairs = blocks.hint("shuffle_replicate_nl").join(other, paired)

    def results(links: np.ndarray, ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
        links, ids, linked = links[links[:, 0] != links[:, 1]], ids[linked > 0], linked[linked > 0]
        a = pa.array(np.concatenate([links[:, 0], ids]))
        b = pa.concat_arrays([pa.array(links[:, 1]), pa.nulls(ids.size, pa.int64())])
        return pa.RecordBatch.from_arrays([a, b, pa.concat_arrays([pa.nulls(len(links), pa.int64()), pa.array(linked)])], ["a", "b", "linked"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch[c][row].as_py() for c in batch.schema.names}
                ids, copies, groups = (np.frombuffer(one[c], np.int64) for c in ("ids", "copies", "groups"))
                other_ids, other_copies, other_groups = (np.frombuffer(one[f"other_{c}"], np.int64) for c in ("ids", "copies", "groups"))
                hits = _hits(_matrix(one["units"], ids.size), _matrix(one["other_units"], other_ids.size))
                linked, other_linked = _counts(hits, copies, other_copies)
                if one["same"]:
                    yield results(np.stack([ids, ids[groups]], 1), ids, linked)
                else:
                    i, j = _connect(hits, other_groups)[0].T
                    links = np.unique(np.stack([ids[groups[i]], other_ids[other_groups[j]]], 1), axis=0)
                    yield results(links, np.concatenate([ids, other_ids]), np.concatenate([linked, other_linked]))

    same = (F.col("block") == F.col("other_block")).alias("same")
    return pairs.drop("length", "other_length").select("*", same).mapInArrow(compare, "a long, b long, linked long")


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding)."""
    checkpoint_root(vectors.sparkSession)
    rows = _units(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")))
    rows = rows.withColumn("unit", F.when(F.col("vec_id").isNotNull(), F.col("unit"))).checkpoint()
    unique = rows.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("smallest"), F.count("*").alias("copies"))
    # Ids may be used again for other vectors, so each vector gets a number of its own.
    unique = unique.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    compared = _compare(_blocks(unique)).checkpoint()
    stars = components(compared.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    linked = compared.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("linked"))
    members = unique.join(stars, "id", "left").withColumn("root", F.coalesce("root", "id"))
    named = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    counted = members.join(named, "root").join(linked, "id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(counted.select("unit", "component_id", "linked"), "unit", "left").select(
        "vec_id",
        (F.coalesce("linked", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links of every embedding of the store."""
    return link_embeddings(spark.read.parquet(f"{base}/embeddings.parquet"))
