"""SimHash near-duplicates: fingerprints partitioned by vantage points, linked exactly.

A fingerprint has 64 bits; a bit is set when it is set in over half of the
hashes of the text's word shingles (repeats count). Two texts are linked when
their fingerprints differ in at most `radius` bits.

Distinct fingerprints are split into shards by a vantage-point tree whose
levels each use one vantage point and the median distance to it. By the
triangle inequality, partners of a fingerprint inside a ball are at most
`radius` outside it, so fingerprints in that thin shell are copied inwards
and every linked pair meets in one shard. Inside a shard the same splitting
goes on until groups are small enough to compare outright. Shards return a
star of links per local group, never all pairs, and connected components
join the stars.

NULL and empty texts have fingerprint zero, which links like any other.
Rows without an id take part in links but never name a component; a component
without any id is NULL. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.components import connected_components, local_roots
from storeledger.llm.text import as_bytes, small_batches, whole_text
from storeledger.session import staged

SHINGLE_SEED = 42
SHARD_SIZE = 4096      # fingerprints aimed at per shard
SMALL_GROUP = 1024     # compared outright


def fingerprint(text: bytes, shingle: int) -> bytes:
    """The 8-byte fingerprint of a text; A-Z are lower-cased, words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined, k = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - k + 1]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SHINGLE_SEED)
                       for a, b in zip(starts.tolist(), (ends[k - 1:] - 1).tolist(), strict=True)])
    votes = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for i in range(0, len(rows), 4096):
        votes += np.unpackbits(rows[i:i + 4096], axis=1).sum(0, dtype=np.int64)
    return np.packbits(votes * 2 > len(rows)).tobytes()


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """All columns of `docs` with `_print`, the fingerprint as a signed 64-bit number."""
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            prints = b"".join(fingerprint(t or b"", shingle) for t in as_bytes(b.column("text")))
            values = np.frombuffer(prints, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(values)], [*b.schema.names, "_print"])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(printed, f"{fields}, _print bigint")


def _stars(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that connect every group of fingerprints linked within `radius`."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    todo = [np.arange(len(prints))]
    while todo:
        own = todo.pop()
        if len(own) > SMALL_GROUP:
            far = np.bitwise_count(prints[own] ^ prints[own[len(own) // 2]])
            middle = int(np.median(far))
            inner, outer = own[far <= middle + radius], own[far > middle]
            if len(inner) < len(own):
                todo += [inner, outer]
                continue
        for i in range(0, len(own), SMALL_GROUP):  # a dense group cannot be split further
            rows = prints[own[i:i + SMALL_GROUP]]
            a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ prints[own[i:]][None, :]) <= radius)
            a, b = own[i:][a[a < b]], own[i:][b[a < b]]
            if len(a):
                nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
                roots = local_roots(len(nodes), ends[:len(a)], ends[len(a):])
                found.append((nodes, nodes[roots]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def linked_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """`node` and `component` (smallest linked fingerprint) of every fingerprint in a group of two or more."""
    prints = prints.select("_print")
    levels = max(0, math.ceil(math.log2(max(1, prints.count()) / SHARD_SIZE)))
    # One vantage point a level: the fingerprint with the smallest hash for that level.
    picks = prints.agg(*[F.min_by("_print", F.xxhash64("_print", F.lit(i))) for i in range(levels)] or [F.lit(0)]).first()
    far = [F.bit_count(F.col("_print").bitwiseXOR(F.lit(p).cast("bigint"))) for p in picks[:levels]]
    middles = prints.agg(*[F.percentile(d, F.lit(0.5)).cast("int") for d in far] or [F.lit(0)]).first()
    placed = prints.withColumn("_shard", F.array(F.lit(0).cast("bigint")))
    for d, middle in zip(far, middles, strict=False):
        inside, outside = F.transform("_shard", lambda s: s * 2), F.transform("_shard", lambda s: s * 2 + 1)
        placed = placed.withColumn("_shard", F.when(d <= middle, inside).when(d > middle + radius, outside)
                                   .otherwise(F.concat(inside, outside)))
    placed = placed.select("_print", F.explode("_shard").alias("_shard"))

    def star(shard: pa.Table) -> pa.Table:
        own = shard.column("_print").to_numpy()
        nodes, roots = _stars(own.view(np.uint64), radius)
        return pa.table({"a": own[nodes], "b": own[roots]})

    links = placed.groupBy("_shard").applyInArrow(star, "a bigint, b bigint").where("a <> b")
    return connected_components(links)


def _linked_rows(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Per row: doc_id, _text (hash of the text), _print, component_id."""
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("_text", F.xxhash64("text"))
    rows = staged(with_fingerprints(texts, shingle).select("doc_id", "_text", "_print"))
    firsts = staged(rows.groupBy("_print").agg(F.min("doc_id").alias("_first")))
    groups = linked_fingerprints(firsts, radius)
    named = firsts.join(groups, firsts["_print"] == groups["node"], "left").select(
        "_print", "_first", F.coalesce("component", "_print").alias("_group"))
    smallest = named.groupBy("_group").agg(F.min("_first").alias("component_id"))
    return rows.join(named.join(smallest, "_group").select("_print", "component_id"), "_print")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id (smallest id reachable over links)."""
    return _linked_rows(docs, shingle, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each linked group stays: the one with the smallest id. Rows without an id all stay."""
    gone = _linked_rows(docs, shingle, radius).where("doc_id <> component_id").select(
        F.col("doc_id").alias("_id"), "_text").distinct()
    own = (docs["doc_id"] == gone["_id"]) & (F.xxhash64(whole_text(docs["text"])) == gone["_text"])
    return docs.join(gone, own, "left_anti")
