"""Finding every stretch of `window` symbols that occurs more than once in a corpus.

All windows of all texts are far too many to shuffle or to index in one place,
so the corpus is cut into shards in which all copies of a window meet:

1. Each window has an anchor, about a third as long: the run of symbols in it
   with the smallest hash. Equal windows have equal anchors. Neighbouring windows
   mostly share theirs and travel as one segment.
2. Segments whose anchor occurs once in the corpus can't hold a repeated
   window and are dropped. Equal segments are counted: all windows of a
   content that occurs twice are repeated.
3. Where an anchor has different contents, each travels once to the shard of
   that anchor. A suffix index of the shard tells which windows of the
   contents that occur once are found in others.
4. An anchor inside a passage that very many texts share can have more
   different contents than one task should hold. The windows of such a
   crowded anchor are told apart one by one, by hash, and so spread over all
   tasks.

Long anchors keep common phrases from bringing unrelated segments together,
which is most of what an index would otherwise hold.

Texts are named by hash and size, so copies of a text are worked out once.
What is returned covers every text, whole; nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.text import as_bytes, small_batches, whole_text
from storeledger.session import stored

SHARD_BYTES = 2 << 20      # of corpus text per shard
CROWD = 20_000             # different contents of one anchor that go into one shard, at most
TEXT = ["_text", "_size"]
CONTENT = ["anchor", "digest", "copies", *TEXT, "first", "windows"]
SPAN = "_text bigint, _size int, start int, stop int"


@dataclass(frozen=True)
class Symbols:
    """A text as numbers, with the bytes that each symbol covers."""

    codes: np.ndarray
    data: bytes
    starts: np.ndarray
    stops: np.ndarray


def byte_symbols(text: bytes) -> Symbols:
    at = np.arange(len(text) + 1)
    return Symbols(np.frombuffer(text, np.uint8).astype(np.uint64), text, at[:-1], at[1:])


def word_symbols(text: bytes) -> Symbols:
    words = text.split()
    codes = np.frombuffer(b"".join([xxhash.xxh3_64_digest(w) for w in words]), "<u8")
    stops = np.cumsum([len(w) + 1 for w in words], dtype=np.int64)
    return Symbols(codes, b" ".join(words), np.concatenate(([0], stops))[:-1], stops - 1)


def segments(codes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per segment: its anchor's hash, its first window, and the end of its windows. `anchor` is a power of two."""
    if len(codes) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = (codes + np.uint64(0x632BE59BD9B4E019)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    step = 1
    while step < anchor:
        mixed = mixed[:-step] * np.uint64(0xD6E8FEB86659FD93) + mixed[step:]
        mixed ^= mixed >> np.uint64(32)
        step *= 2
    mixed *= np.uint64(0xA0761D6478BD642F)
    # The smaller half decides, then the place: the leftmost of equal anchors wins.
    least = (mixed >> np.uint64(32) << np.uint64(32)) | np.arange(len(mixed), dtype=np.uint64)
    span, step = window - anchor + 1, 1
    while step * 2 <= span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < span:
        least = np.minimum(least[:step - span], least[span - step:])
    first = np.concatenate(([0], np.nonzero(least[1:] != least[:-1])[0] + 1))
    places = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return mixed[places], first, np.append(first[1:], len(least))


def _found_segments(texts: DataFrame, symbols: Callable[[bytes], Symbols], window: int, anchor: int) -> DataFrame:
    """Per segment: anchor, digest of its content, the text, its first window and how many windows it has."""
    names = ["anchor", "digest", *TEXT, "first", "windows"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            parts: list[list[np.ndarray]] = [[] for _ in names]
            for row, size, text in zip(b.column("_text").to_pylist(), b.column("_size").to_pylist(),
                                       as_bytes(b.column("text")), strict=True):
                if size < window:
                    continue
                own = symbols(text)
                anchors, first, stop = segments(own.codes, window, anchor)
                if not len(first):
                    continue
                ranges = zip(own.starts[first].tolist(), own.stops[stop + window - 2].tolist(), strict=True)
                digests = b"".join([xxhash.xxh3_64_digest(own.data[x:y]) for x, y in ranges])
                for p, v in zip(parts, (anchors.view(np.int64), np.frombuffer(digests, "<i8"), np.full(len(first), row),
                                        np.full(len(first), size, np.int32), first.astype(np.int32),
                                        (stop - first).astype(np.int32)), strict=True):
                    p.append(v)
            if parts[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(p)) for p in parts], names)

    return texts.mapInArrow(cut, "anchor bigint, digest bigint, _text bigint, _size int, first int, windows int")


def _shared_anchors(texts: DataFrame, symbols: Callable[[bytes], Symbols], window: int, anchor: int) -> DataFrame:
    """Anchors of more than one segment. Segments are cut again later, which costs less than keeping them all."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            anchors = [segments(symbols(text).codes, window, anchor)[0] for text in as_bytes(b.column("text")) if len(text) >= window]
            if anchors:
                kinds, n = np.unique(np.concatenate(anchors).view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], ["anchor", "n"])

    return texts.select("text").mapInArrow(cut, "anchor bigint, n bigint").groupBy("anchor").agg(
        F.sum("n").alias("n")).where("n > 1").select("anchor")


def _wanted(contents: DataFrame) -> DataFrame:
    """Per text: the contents to be read from it."""
    return contents.groupBy(*TEXT).agg(F.collect_list(F.struct(*[c for c in CONTENT if c not in TEXT])).alias("_wanted"))


def _repeats_in_crowds(texts: DataFrame, crowded: DataFrame, symbols: Callable[[bytes], Symbols], window: int) -> DataFrame:
    """Repeated windows of crowded contents that occur once, as spans of their text.

    Contents that occur more often are repeated as a whole, but their windows
    count here too. A text with copies may be read several times and gives the
    same places again, so the smallest and largest place of a window tell
    whether there are two.
    """
    names = ["anchor", "window", "copies", *TEXT, "start"]

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            for row, size, wanted, text in zip(b.column("_text").to_pylist(), b.column("_size").to_pylist(),
                                               b.column("_wanted").to_pylist(), as_bytes(b.column("text")), strict=True):
                own = symbols(text)
                for w in wanted:
                    at = np.arange(w["first"], w["first"] + w["windows"])
                    ranges = zip(own.starts[at].tolist(), own.stops[at + window - 1].tolist(), strict=True)
                    digests = b"".join([xxhash.xxh3_64_digest(own.data[x:y]) for x, y in ranges])
                    anchor, copies, name = (np.full(len(at), v, np.int64) for v in (w["anchor"], w["copies"], row))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                        anchor, np.frombuffer(digests, "<i8"), copies, name, np.full(len(at), size, np.int32),
                        at.astype(np.int32))], names)

    windows = stored(texts.join(_wanted(crowded), TEXT).mapInArrow(
        single, "anchor bigint, window bigint, copies bigint, _text bigint, _size int, start int"), "windows")
    place = F.xxhash64(*TEXT, "start")
    twice = windows.groupBy("anchor", "window").agg(
        F.max("copies").alias("_copies"), F.min(place).alias("_low"), F.max(place).alias("_high")
    ).where("_copies > 1 or _low < _high").select("anchor", "window")
    return windows.where("copies = 1").join(twice, ["anchor", "window"]).select(
        *TEXT, "start", (F.col("start") + 1).alias("stop"))


def _repeats_in_shards(texts: DataFrame, contents: DataFrame, symbols: Callable[[bytes], Symbols], window: int,
                       search: Callable[[list[bytes], np.ndarray, int], list[np.ndarray]], shards: int) -> DataFrame:
    """Repeated windows of contents that occur once, found by an index per shard, as spans of their text."""
    names = ["shard", "anchor", "digest", "copies", *TEXT, "first", "content"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for b in small_batches(batches, "text"):
            out: list[tuple] = []
            for row, size, wanted, text in zip(b.column("_text").to_pylist(), b.column("_size").to_pylist(),
                                               b.column("_wanted").to_pylist(), as_bytes(b.column("text")), strict=True):
                if (row, size) == last:  # copies of a text follow each other
                    continue
                last, own = (row, size), symbols(text)
                for w in wanted:
                    a, z = own.starts[w["first"]], own.stops[w["first"] + w["windows"] + window - 2]
                    out.append((w["anchor"] % shards, w["anchor"], w["digest"], w["copies"], row, size, w["first"], own.data[a:z]))
            if out:
                kinds = [pa.int64()] * 5 + [pa.int32()] * 2 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    def searched(shard: pa.Table) -> pa.Table:
        _, at = np.unique(np.stack([shard.column(c).to_numpy() for c in ("anchor", "digest")]), axis=1, return_index=True)
        shard = shard.take(at).combine_chunks()  # a text with many copies may have been read in several tasks
        copies = shard.column("copies").to_numpy()
        marks = search(shard.column("content").to_pylist(), copies, window)
        rows, starts, stops = [], [], []
        for i in np.nonzero(copies == 1)[0].tolist():
            edges = np.diff(np.concatenate(([0], marks[i].astype(np.int8), [0])))
            starts.append(np.nonzero(edges == 1)[0])
            stops.append(np.nonzero(edges == -1)[0])
            rows.append(np.full(len(starts[-1]), i))
        rows, starts, stops = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, starts, stops))
        first = shard.column("first").to_numpy()[rows]
        return pa.table({"_text": shard.column("_text").take(rows), "_size": shard.column("_size").take(rows),
                         "start": pa.array(first + starts, pa.int32()), "stop": pa.array(first + stops, pa.int32())})

    pieces = texts.join(_wanted(contents), TEXT).mapInArrow(
        read, "shard bigint, anchor bigint, digest bigint, copies bigint, _text bigint, _size int, first int, content binary")
    return pieces.groupBy("shard").applyInArrow(searched, SPAN)


def repeated_windows(docs: DataFrame, symbols: Callable[[bytes], Symbols], window: int,
                     search: Callable[[list[bytes], np.ndarray, int], list[np.ndarray]], crowd: int = CROWD) -> DataFrame:
    """`docs` (text and any other columns) with `_spans`: runs of window starts that occur elsewhere too.

    `search` gets the contents of a shard, how often each occurs, and the
    window; it returns for each content which of its windows occur twice.
    Anchors with more than `crowd` different contents are not put into one shard.
    """
    text = whole_text()
    texts = docs.withColumns({"text": text, "_text": F.xxhash64(text), "_size": F.octet_length(text)})
    anchor = 1 << max(1, window // 3).bit_length() - 1
    found = _found_segments(texts.select("text", *TEXT), symbols, window, anchor)
    found = stored(found.join(_shared_anchors(texts, symbols, window, anchor), "anchor"), "segments")
    contents = found.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in (*TEXT, "first", "windows")])
    contents = stored(contents, "contents")
    crowds = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("_kinds"))
    shards = max(1, int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)

    again = contents.where("copies > 1").select("anchor", "digest")
    spans = found.join(again, ["anchor", "digest"]).select(
        *TEXT, F.col("first").alias("start"), (F.col("first") + F.col("windows")).alias("stop"))
    mixed = contents.join(crowds.where(f"_kinds between 2 and {crowd}").select("anchor"), "anchor")
    spans = spans.unionByName(_repeats_in_shards(texts, mixed, symbols, window, search, shards))
    crowds = crowds.where(f"_kinds > {max(crowd, 1)}").select("anchor")
    if not crowds.isEmpty():
        spans = spans.unionByName(_repeats_in_crowds(
            texts.select("text", *TEXT), contents.join(crowds, "anchor"), symbols, window))
    spans = spans.groupBy(*TEXT).agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
    return texts.join(spans, TEXT, "left").drop(*TEXT)


def covered(spans: list[dict] | None, symbols: int, window: int) -> np.ndarray:
    """Which symbols of a text lie in a window that starts in one of the spans."""
    change = np.zeros(symbols + 1, np.int64)
    if spans:
        np.add.at(change, [s["start"] for s in spans], 1)
        np.add.at(change, [s["stop"] + window - 1 for s in spans], -1)
    return np.cumsum(change)[:-1] > 0
