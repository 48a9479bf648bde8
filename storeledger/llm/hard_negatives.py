"""Hard negatives: rows of another label that score nearly as high as an anchor's own positives.

Vectors become whole numbers, so every score is an exact inner product.
Scores come from tables instead of multiplications (the method of the Four
Russians): for each group of eight dimensions, an anchor has a table with the
sum of its entries for each of the 256 subsets of the group. A candidate's
numbers are cut into bit planes, and the eight bits of a group in one plane
are the byte that selects the subset. Adding the selected sums over all
groups and shifting once per plane gives the full inner product.

Anchors are a stated query set. They are taken in blocks of bounded size, and
each block is compared with all rows where they lie: no row is shuffled, and
each task returns only its best few per anchor. The results of finished
blocks are stored, so a lost executor costs at most the block at hand.

Rows without an id or label, or without a finite vector, take no part. Missing
entries of shorter vectors count as zero. Rows that share an id all take part,
but none is a positive of its own id; of anchors that share an id, one counts.
Equal scores are ordered by the smaller id. An empty table, or one without
anchors, gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.vectors import matrix, whole_vectors
from storeledger.session import scratch_path

SCALE = 256                # entries become floor(SCALE * entry)
TABLE_BYTES = 16 << 20     # subset sums held at once
ROWS_AT_ONCE = 1024
NO_SCORE = -(1 << 62)      # below every real score

RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
          "positive_score bigint, negative_score bigint")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """By group of eight dimensions, byte and anchor: the sum of the anchor's entries at the byte's set bits."""
    n, width = anchors.shape
    entries = np.pad(anchors, ((0, 0), (0, -width % 8))).T.reshape(-1, 8, n)
    sums = np.zeros((len(entries), 256, n), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + entries[:, bit, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """By plane, row and group of eight dimensions: the bits of that plane as a byte; the last plane has the signs."""
    largest = max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0)))
    return np.stack([np.packbits((vectors >> p & 1).astype(bool), axis=1, bitorder="little")
                     for p in range(largest.bit_length() + 1)])


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products by row and anchor; in two's complement the sign plane counts negatively."""
    total = np.zeros((planes.shape[1], sums.shape[2]), np.int64)
    for weight, plane in enumerate(planes[::-1]):
        total *= 2
        for table, subsets in zip(sums, plane.T, strict=True):
            total += table[subsets]
        if weight == 0:
            total *= -1
    return total


def _best(scores: np.ndarray, ids: np.ndarray, ceilings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """By anchor and ceiling, the k highest scores not above it, and their ids; `ids` ascend."""
    order = np.argsort(-scores, axis=1, kind="stable")
    ranked = np.take_along_axis(scores, order, 1)
    above = np.stack([(ranked > c[:, None]).sum(1) for c in ceilings.T], 1)
    at = above[:, :, None] + np.arange(k)
    flat = np.minimum(at, len(ids) - 1).reshape(len(scores), -1)
    found = np.take_along_axis(ranked, flat, 1).reshape(at.shape)
    return np.where(at < len(ids), found, NO_SCORE), ids[np.take_along_axis(order, flat, 1)].reshape(at.shape)


class _Anchors:
    """The anchors of one label in a block, with the best rows that a task has seen for each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, ceilings: np.ndarray, k: int) -> None:
        self.ids, self.sums, self.ceilings, self.k = ids, subset_sums(vectors), ceilings, k
        self.scores = np.full((*ceilings.shape, k), NO_SCORE)
        self.found = np.zeros_like(self.scores)

    def see(self, ids: np.ndarray, planes: np.ndarray) -> None:
        scores = inner_products(self.sums, planes).T
        scores[self.ids[:, None] == ids] = NO_SCORE
        scores, found = _best(scores, ids, self.ceilings, self.k)
        scores, found = np.concatenate((self.scores, scores), 2), np.concatenate((self.found, found), 2)
        first = np.lexsort((found, -scores), axis=2)[:, :, :self.k]
        self.scores, self.found = np.take_along_axis(scores, first, 2), np.take_along_axis(found, first, 2)

    def rows(self) -> pa.RecordBatch:
        anchor, slot, at = np.nonzero(self.scores > NO_SCORE)
        return pa.record_batch({"anchor_id": self.ids[anchor], "slot": slot.astype(np.int32),
                                "row_id": self.found[anchor, slot, at], "score": self.scores[anchor, slot, at]})


def _ranker(anchors: dict[str, np.ndarray], k: int, same_label: bool) -> Callable:
    """A task: the k best rows, of the same or of other labels, for each anchor and ceiling."""
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = anchors["x"].shape[1]
        groups = {}
        for label in np.unique(anchors["label"]).tolist():
            own = anchors["label"] == label
            groups[label] = _Anchors(anchors["id"][own], anchors["x"][own], anchors["ceiling"][own], k)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = rows.column("_id").to_numpy()
                order = np.argsort(ids, kind="stable")
                ids, labels = ids[order], np.array(rows.column("_label").to_pylist())[order]
                planes = bit_planes(matrix(rows.column("_x"), width)[order])
                for label, group in groups.items():
                    wanted = (labels == label) == same_label
                    if wanted.any():
                        group.see(ids[wanted], planes[:, wanted])
        for group in groups.values():
            yield group.rows()

    return ranked


def _top(rows: DataFrame, by: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "row_id")
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _block_results(rows: DataFrame, anchors: dict[str, np.ndarray], positives: int, negatives: int,
                   lowest: int, highest: int) -> DataFrame:
    """RESULT rows for one block of anchors."""
    found = "anchor_id bigint, slot int, row_id bigint, score bigint"
    free = anchors | {"ceiling": np.full((len(anchors["id"]), 1), np.iinfo(np.int64).max)}
    own = _top(rows.mapInArrow(_ranker(free, positives, True), found), ["anchor_id"], positives)
    own = own.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("row_id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    held = own.toArrow()  # at most `positives` rows for each anchor of the block
    scores = np.full((len(anchors["id"]), positives), NO_SCORE)
    place = {a: i for i, a in enumerate(anchors["id"].tolist())}
    at = [place[a] for a in held["anchor_id"].to_pylist()]
    scores[at, held["slot"].to_numpy()] = held["positive_score"].to_numpy()
    ceilings = np.where(scores > NO_SCORE, scores * highest // 100, NO_SCORE)
    near = rows.mapInArrow(_ranker(anchors | {"ceiling": ceilings}, negatives, False), found)
    near = _top(near, ["anchor_id", "slot"], negatives)
    own = rows.sparkSession.createDataFrame(held)
    return near.join(F.broadcast(own), ["anchor_id", "slot"]).where(
        F.col("score") * 100 >= F.col("positive_score") * lowest).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within a band of scores.

    An anchor's positives are the `positives` highest-scoring other rows of its
    label. A negative scores between `lowest` and `highest` percent of the
    positive. Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.
    """
    spark = embeddings.sparkSession
    def prepared(df: DataFrame) -> DataFrame:
        known = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        return whole_vectors(known, vector_col, SCALE, _id=F.col(id_col).cast("bigint"), _label=F.col(label_col))

    rows, queries = prepared(embeddings), prepared(embeddings.where(is_anchor))
    size = queries.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("_x")).alias("width")).first()
    if not size["n"]:
        return spark.createDataFrame([], RESULT)
    width = max(1, size["width"])
    blocks = math.ceil(size["n"] * 256 * 8 * math.ceil(width / 8) / TABLE_BYTES)
    path = scratch_path(spark, "hard-negatives")
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("_id"), F.lit(blocks)) == block).groupBy("_id").agg(
            F.min(F.struct("_label", "_x")).alias("row")).select("_id", "row.*").toArrow().combine_chunks()
        if mine.num_rows:
            anchors = {"id": mine["_id"].to_numpy(), "label": np.array(mine["_label"].to_pylist()),
                       "x": matrix(mine["_x"].combine_chunks(), width)}
            _block_results(rows, anchors, positives, negatives, lowest, highest).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
