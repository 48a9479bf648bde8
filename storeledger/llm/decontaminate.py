"""Benchmark decontamination: documents that hold a benchmark item, exactly or with small edits.

An item counts as leaked when some stretch of a document is within
`MAX_EDITS` (a fifth) of the item's length in edit distance, after lower-casing
A-Z and reading every run of white space as one space.

Comparing all stretches would be hopeless, so candidates are found by hashing
short seeds, about 22 characters from the start of a window; a hash of the whole
item would seldom survive its edits. A random walk reads each seed: each step
copies the current character and then moves on or stays, as a random table
tells for that step and character (the CGK embedding). Texts at a small edit
distance walk alike for long stretches, so they agree in most copied
characters. Keys made of a few sampled steps, repeated with fresh tables,
bring similar seeds together. Windows start at every word, and at every
character where a script has no spaces, so an item is looked for from many
places and an edit near one of them does not hide it.
Every place that shares a key with an item is then checked by its exact edit
distance.

Items are a bounded set and are read in blocks of `BLOCK_ITEMS`; each block is
compared with every document. Items of under `MIN_ITEM` bytes are too short for
windows; they are found where they stand unchanged, as whole words. NULL and
blank items are ignored. Items without an id are reported with a NULL id. NULL
and empty documents hold nothing. Repeated items match alike; an item held
twice is reported once, with its smallest distance found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.text import as_bytes, packed, small_batches, unpacked

MAX_EDITS = 0.2
MIN_ITEM = 40
BLOCK_ITEMS = 5000
REPEATS = 4                # independent walks
STEPS = 44                 # of a walk; it covers about half as many characters
SAMPLED = 14               # steps that make up a key
ROOM = 28                  # bytes that an item must still have after a window's start
PAD = bytes(STEPS + 4)

LEAKS = "array<struct<item_id:bigint,edits:int>>"


def normalised(text: bytes) -> bytes:
    return b" ".join(text.lower().split())


def _starts(codes: np.ndarray) -> np.ndarray:
    """Where windows start; one rule for items and documents.

    That is at words, at characters of three or more bytes (Chinese, Japanese and
    Thai put no spaces between words), and at each character that follows twelve
    bytes without white space.
    """
    solid = codes > 32
    unbroken = solid.copy()
    for step in (1, 2, 4, 4):  # runs of 2, 4, 8 and 12 bytes
        unbroken[step:] &= unbroken[:-step].copy()
        unbroken[:step] = False
    begins = solid[1:-3] & (~solid[:-4] | (codes[1:-3] >= 0xE0) | (unbroken[:-4] & (codes[1:-3] & 0xC0 != 0x80)))
    return np.nonzero(begins)[0] + 1


class Walks:
    """The random tables, and the keys of all windows that start at given places."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.moves = rng.integers(0, 2, (REPEATS, STEPS, 256)).astype(np.int64)
        self.sampled = [set(rng.choice(STEPS, SAMPLED, replace=False).tolist()) for _ in range(REPEATS)]

    def keys(self, codes: np.ndarray, starts: np.ndarray, repeat: int) -> np.ndarray:
        at, key = starts.copy(), np.full(len(starts), repeat + 1, np.uint64)
        for step in range(max(self.sampled[repeat]) + 1):
            seen = codes[at]
            if step in self.sampled[repeat]:
                key = key * np.uint64(0x9E3779B97F4A7C15) + seen
            at += self.moves[repeat, step][seen]
        return key ^ (key >> np.uint64(29))


def edits_within(item: bytes, text: bytes) -> int:
    """Least edit distance between `item` and any stretch of `text` (bit-parallel, one step per byte)."""
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    size = len(item)
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, size
    for c in text:
        match = masks.get(c, 0)
        cross = (((match & up) + up) ^ up) | match | down
        plus, minus = down | ~(cross | up) & full, up & cross
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
            best = min(best, score)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        diagonal = match | down
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
    return best


def _joined(before: bytes, after: bytes) -> bool:
    """Whether a word runs on from `before` to `after`; characters of three or more bytes count as words."""
    a, b = before[-4:].decode(errors="ignore")[-1:], after[:4].decode(errors="ignore")[:1]
    return a.isalnum() and b.isalnum() and max(a, b) < "\u0800"


class ShortItems:
    """Finds short items, word for word, by hashes of all stretches of their lengths."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, items: list[tuple[int, bytes]]):
        self.by_size: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for n, (_, text) in enumerate(items):
            if 0 < len(text) < MIN_ITEM:
                value = sum(c * pow(self.BASE, i, 1 << 64) for i, c in enumerate(text)) % (1 << 64)
                self.by_size[len(text)][value].append(n)

    def places(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places of `codes` and the items that probably stand there."""
        if not self.by_size:
            return
        def powers(base: int) -> np.ndarray:
            factors = np.full(len(codes), base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors, dtype=np.uint64)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * powers(self.BASE), dtype=np.uint64)))
        back = powers(pow(self.BASE, -1, 1 << 64))
        for size, known in self.by_size.items():
            hashes = (sums[size:] - sums[:-size]) * back[:len(sums) - size]
            hints = np.zeros(1 << 20, bool)
            hints[np.array(list(known), np.uint64) >> np.uint64(44)] = True
            for at in np.nonzero(hints[hashes >> np.uint64(44)])[0].tolist():
                for n in known.get(int(hashes[at]), ()):
                    yield at, n


class Searcher:
    """Looks for a block of items in texts."""

    def __init__(self, items: list[tuple[int | None, bytes]]):
        self.items, self.walks, self.short = items, Walks(), ShortItems(items)
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, text) in enumerate(self.items):
            if len(text) < MIN_ITEM:
                continue
            codes = np.frombuffer(b" " + text + PAD, np.uint8)
            starts = _starts(codes)
            starts = starts[starts - 1 <= len(text) - ROOM]
            for r in range(REPEATS):
                for key, at in zip(self.walks.keys(codes, starts, r).tolist(), starts.tolist(), strict=True):
                    self.places[key].append((n, at - 1))
        self.known = np.array(sorted(self.places), np.uint64)
        self.hints = np.zeros(1 << 20, bool)
        self.hints[self.known & np.uint64(0xFFFFF)] = True

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        """Per text: the items it holds and their edit distance."""
        found: list[dict[tuple[bool, int], int]] = [{} for _ in texts]  # items without an id go by their number
        tried: set[tuple[int, int, int]] = set()
        held: dict[tuple[int, int], list[int]] = defaultdict(list)  # where a text holds an item
        joined = b" " + b"\0".join(texts) + PAD
        begins = np.cumsum([1, *[len(t) + 1 for t in texts]])
        codes = np.frombuffer(joined, np.uint8)
        starts = _starts(codes)
        for at, n in self.short.places(codes):
            item_id, item = self.items[n]
            end = at + len(item)
            if joined[at:end] == item and not _joined(joined[max(0, at - 4):at], item) and not _joined(item, joined[end:end + 4]):
                doc = int(np.searchsorted(begins, at, "right")) - 1
                found[doc][item_id is None, n if item_id is None else item_id] = 0
        for r in range(REPEATS if self.places else 0):
            keys = self.walks.keys(codes, starts, r)
            maybe = np.nonzero(self.hints[keys & np.uint64(0xFFFFF)])[0]
            maybe = maybe[np.isin(keys[maybe], self.known)]
            docs = np.searchsorted(begins, starts[maybe], "right") - 1
            for key, at, doc in zip(keys[maybe].tolist(), starts[maybe].tolist(), docs.tolist(), strict=True):
                for n, offset in self.places[key]:
                    item_id, item = self.items[n]
                    name = (item_id is None, n if item_id is None else item_id)
                    begin = at - int(begins[doc]) - offset
                    slack = int(len(item) * MAX_EDITS)
                    if (doc, n, begin // 8) in tried or found[doc].get(name) == 0:
                        continue
                    if any(abs(begin - place) <= slack + 8 for place in held[doc, n]):
                        continue
                    tried.add((doc, n, begin // 8))
                    edits = edits_within(item, texts[doc][max(0, begin - slack - 8):max(0, begin + len(item) + slack + 8)])
                    if edits <= slack:
                        held[doc, n].append(begin)
                        found[doc][name] = min(edits, found[doc].get(name, edits))
        return [[{"item_id": None if unnamed else i, "edits": e} for (unnamed, i), e in sorted(f.items())] for f in found]


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All columns of `docs` with `leaks`: the benchmark items (item_id, edits) that each text holds."""
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").toArrow()
        block = [(i, normalised(t.encode())) for i, t in zip(*own.to_pydict().values(), strict=True)]
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(shared.value)
            for b in small_batches(batches, "text"):
                new = searcher.search([normalised(t or b"") for t in as_bytes(b.column("text"))])
                at = b.schema.get_field_index("leaks")
                old = b.column(at)
                both = [o + n for o, n in zip(old.to_pylist(), new, strict=True)]
                yield b.set_column(at, b.schema.field(at), pa.array(both, old.type))

        docs = docs.mapInArrow(searched, fields)
    return docs


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, edits."""
    return with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    clean = with_leaks(packed(docs, "text"), benchmark).where(F.size("leaks") == 0).drop("leaks")
    return unpacked(clean, docs.columns)
