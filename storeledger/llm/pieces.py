"""SentencePiece encoding and decoding with N-best segmentation.

A text is a lattice of vocabulary pieces. Forward Viterbi gives the cheapest
cost of reaching every position; that cost is an exact heuristic for an A*
search from the end backwards, which yields whole segmentations in order of
cost. Pieces cost the logarithm of their rank in the vocabulary, so common
and longer pieces win.

A piece can only start with spaces, never contain them further on, so a text
falls apart into independent units (a word with the spaces before it, or a
line break). Each distinct unit is searched once per task, and the N best
segmentations of the text are combined exactly from those of its units.

Characters without a piece are spelled as UTF-8 byte pieces, so decoding
returns every text unchanged. NULL texts count as empty; an empty text is
the single piece of the leading space. Other columns of the documents pass
through, unless they have the name of a new one; an empty table gives an empty
result.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.text import as_bytes, small_batches, whole_text

SPACE = "▁"           # how the vocabulary writes a space
BYTE_COST = 14.0           # for each byte of a character without a piece
REMEMBERED_UNITS = 200_000
SEARCHED_UNITS = 20_000    # at once
TOGETHER = 32              # longest unit that is searched along with others
_UNIT = re.compile(r" *[^ \n]+|\n| +")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")

CHANGES = "array<struct<unit:int,piece_ids:array<int>>>"
ENCODED = f"piece_ids array<int>, cost double, alternatives array<struct<cost:double,changes:{CHANGES}>>, restored boolean"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by text with id and cost, all beginnings of pieces, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    bytes_: list[int]

    def spelled(self) -> dict[int, bytes]:
        """The bytes that each piece id stands for."""
        return {i: p.encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes_)}


class Speller:
    """Turns piece ids back into UTF-8 bytes, many at a time."""

    def __init__(self, spelled: dict[int, bytes]) -> None:
        by_id = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.sizes = np.array([len(p) for p in by_id])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(by_id), np.uint8)

    def texts(self, ids: pa.ListArray) -> list[bytes]:
        """The text behind each list of ids, without the leading space that encoding adds."""
        pieces = ids.flatten().to_numpy()
        sizes = self.sizes[pieces]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        letters = self.letters[np.repeat(self.starts[pieces] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        last = ends[np.cumsum(pa.compute.list_value_length(ids).fill_null(0).to_numpy())].tolist()
        return [letters[a + 1:b] for a, b in zip([0, *last[:-1]], last, strict=True)]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Reads the pieces of a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, spelled = {}, [0] * 256
    for i in range(model.vocab_size()):
        text = model.id_to_piece(i).replace(SPACE, " ")
        if model.is_byte(i):
            spelled[int(_BYTE.fullmatch(text)[1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            if "\n" in text or " " in text.lstrip(" "):
                raise ValueError(f"piece {i} crosses a word boundary")
            pieces[text] = (i, math.log(len(pieces) + 2))
    return Vocabulary(pieces, spelled)


class Lattice:
    """All ways to cut units into pieces of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes_ = vocabulary.bytes_
        # Every beginning of a piece, with the piece itself or None: a search stops where no piece goes on.
        self.begun: dict[str, tuple[int, float] | None] = {
            p[:i]: None for p in vocabulary.pieces for i in range(1, len(p))} | vocabulary.pieces
        # The same as a table: (beginning, next character) -> longer beginning, with its piece and cost.
        number = {"": 0} | {p: i for i, p in enumerate(self.begun, 1)}
        moves = np.array([(number[p[:-1]] << 21) | ord(p[-1]) for p in self.begun], np.int64)
        order = np.argsort(moves)
        self.moves, self.onto = moves[order], order + 1
        self.ids = np.array([-1, *[p[0] if p else -1 for p in self.begun.values()]], np.int32)
        self.costs = np.array([0.0, *[p[1] if p else 0.0 for p in self.begun.values()]])

    def forward(self, unit: str) -> tuple[list[float], list[list]]:
        """Viterbi: the least cost of reaching each position, and the pieces (start, cost, id) that end there."""
        size, begun = len(unit), self.begun
        reach = [0.0] + [math.inf] * size
        into: list[list] = [[] for _ in range(size + 1)]
        for start in range(size):
            base, end = reach[start], start + 1
            piece = begun.get(unit[start:end], False)
            if not piece:
                spelled = [self.bytes_[b] for b in unit[start].encode()]
                cost = BYTE_COST * len(spelled)
                into[end].append((start, cost, spelled))
                if base + cost < reach[end]:
                    reach[end] = base + cost
            while piece is not False:
                if piece:
                    cost = piece[1]
                    into[end].append((start, cost, piece[0]))
                    if base + cost < reach[end]:
                        reach[end] = base + cost
                end += 1
                if end > size:
                    break
                piece = begun.get(unit[start:end], False)
        return reach, into

    def best(self, unit: str) -> tuple[list[int], float, float]:
        """Ids and cost of the cheapest segmentation, and how much more the next one costs.

        The next one leaves the cheapest path at some position, seen from the
        end, and goes on at least cost from there.
        """
        reach, into = self.forward(unit)
        at, more, parts = len(unit), math.inf, []
        while at:
            here, chosen = reach[at], None
            for edge in into[at]:
                extra = edge[1] + reach[edge[0]] - here
                if extra <= 0.0 and chosen is None:
                    chosen = edge
                elif extra < more:
                    more = extra
            parts.append(chosen[2])
            at = chosen[0]
        ids: list[int] = []
        for part in reversed(parts):
            if type(part) is int:
                ids.append(part)
            else:
                ids += part
        return ids, reach[-1], more

    def best_of_many(self, units: list[str]) -> list[tuple[bytes, float, float]]:
        """`best` for many units at once, ids as int32 bytes: one Viterbi over all of them, position by position."""
        if not units:
            return []
        sizes = np.array([len(u) for u in units])
        codes = np.array([u[:TOGETHER] for u in units], f"<U{TOGETHER}").view(np.uint32).reshape(-1, TOGETHER).T.astype(np.int64)
        shape = (TOGETHER + 1, len(units))
        reach, second = np.full(shape, np.inf), np.full(shape, np.inf)
        piece_of, start_of = np.zeros(shape, np.int32), np.zeros(shape, np.int32)
        reach[0] = 0.0
        alone = sizes > TOGETHER  # long units, and characters without a piece, are searched one by one
        for start in range(TOGETHER):
            rows = np.nonzero((sizes > start) & ~alone)[0]
            state = np.zeros(len(rows), np.int64)
            for end in range(start + 1, TOGETHER + 1):
                inside = sizes[rows] >= end
                rows, state = rows[inside], state[inside]
                if not len(rows):
                    break
                move = (state << 21) | codes[end - 1][rows]
                at = np.minimum(np.searchsorted(self.moves, move), len(self.moves) - 1)
                known = self.moves[at] == move
                if end == start + 1:
                    alone[rows[~known]] = True
                rows, state = rows[known], self.onto[at[known]]
                whole = self.ids[state] >= 0
                if end == start + 1:
                    alone[rows[~whole]] = True
                own, piece = rows[whole], state[whole]
                cost = self.costs[piece]
                new, old = reach[start][own] + cost, reach[end][own]
                second[end][own] = np.minimum(np.minimum(np.maximum(old, new), second[end][own]), second[start][own] + cost)
                reach[end][own] = np.minimum(old, new)
                better = new < old
                piece_of[end][own[better]] = self.ids[piece[better]]
                start_of[end][own[better]] = start
        at, each, steps = np.where(alone, 0, sizes), np.arange(len(units)), []
        while at.any():
            steps.append(np.where(at > 0, piece_of[at, each], -1))
            at = start_of[at, each] * (at > 0)
        path = np.array(steps[::-1], np.int32).reshape(len(steps), len(units)).T
        ends = np.concatenate(([0], np.cumsum((path >= 0).sum(1)))) * 4
        spelled = path[path >= 0].tobytes()
        last = np.where(alone, 0, sizes)
        cost, more = reach[last, each], second[last, each] - reach[last, each]
        out = [(spelled[a:b], c, m) for a, b, c, m in zip(
            ends[:-1].tolist(), ends[1:].tolist(), cost.tolist(), more.tolist(), strict=True)]
        for i in np.nonzero(alone)[0].tolist():
            ids, own_cost, own_more = self.best(units[i])
            out[i] = (array("i", ids).tobytes(), own_cost, own_more)
        return out

    def n_best(self, unit: str, n: int) -> list[tuple[float, list[int]]]:
        """Up to `n` cheapest segmentations as (cost, ids), by A* from the end with the forward costs as heuristic."""
        reach, into = self.forward(unit)
        out: list[tuple[float, list[int]]] = []
        queue: list = [(reach[-1], 0, len(unit), 0.0, None)]
        tie = 0
        while queue and len(out) < n:
            total, _, at, spent, path = heapq.heappop(queue)
            if not at:
                ids: list[int] = []
                while path:
                    ids += [path[0]] if type(path[0]) is int else path[0]
                    path = path[1]
                out.append((total, ids))
                continue
            for start, cost, piece in into[at]:
                tie -= 1  # of equal costs, the latest goes first: it is nearest to a whole segmentation
                heapq.heappush(queue, (round(spent + cost + reach[start], 9), tie, start, spent + cost, (piece, path)))
        return out


def _runners_up(units: list[str], best: list[tuple[bytes, float, float]], cost: float, n: int, lattice: Lattice) -> list[dict]:
    """The next best segmentations of a text: which units change, and to what.

    Only the n - 1 units with the cheapest first change can take part in them.
    """
    more = np.array([b[2] for b in best])
    near = np.arange(len(more)) if len(more) < n else np.sort(np.argpartition(more, n - 2)[:n - 1])
    plans: list[tuple[float, list]] = [(0.0, [])]
    for i in near.tolist() if n > 1 else []:
        chosen = np.frombuffer(best[i][0], np.int32).tolist()
        others = [(own, ids) for own, ids in lattice.n_best(units[i], n) if ids != chosen]
        plans += [(total + own - best[i][1], [*changes, {"unit": i, "piece_ids": ids}])
                  for total, changes in plans for own, ids in others]
        plans = sorted(plans, key=lambda p: p[0])[:n]
    return [{"cost": cost + total, "changes": changes} for total, changes in plans[1:]]


def encode(docs: DataFrame, vocabulary: Vocabulary, n: int = 3) -> DataFrame:
    """All columns of `docs` plus piece_ids, cost, up to n - 1 alternatives, and restored: whether the ids spell the text again.

    An alternative names the units of the text that it segments differently,
    by position, with their new pieces; all other units stay as they are.
    """
    docs = docs.drop("piece_ids", "cost", "alternatives", "restored").withColumn("text", whole_text())
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary.pieces, vocabulary.bytes_))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(*shared.value)
        lattice, speller = Lattice(own), Speller(own.spelled())
        known: dict[str, tuple[bytes, float, float]] = {}
        for b in small_batches(batches, "text", 1 << 20):
            joined, costs, others = [], [], []
            texts = [_UNIT.findall(" " + text) for text in b.column("text").to_pylist()]
            units = set().union(*texts)
            if len(known) + len(units) > REMEMBERED_UNITS:
                known.clear()
            new = list(units.difference(known))
            for i in range(0, len(new), SEARCHED_UNITS):
                known.update(zip(new[i:i + SEARCHED_UNITS], lattice.best_of_many(new[i:i + SEARCHED_UNITS]), strict=True))
            for words in texts:
                units = list(map(known.__getitem__, words))
                joined.append(b"".join([u[0] for u in units]))
                costs.append(sum([u[1] for u in units]))
                others.append(_runners_up(words, units, costs[-1], n, lattice))
            ends = np.cumsum([0, *[len(j) // 4 for j in joined]]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(joined), np.int32)))
            changes = pa.list_(pa.struct({"unit": pa.int32(), "piece_ids": pa.list_(pa.int32())}))
            other = pa.array(others, pa.list_(pa.struct({"cost": pa.float64(), "changes": changes})))
            same = [a == t for a, t in zip(speller.texts(ids), as_bytes(b.column("text")), strict=True)]
            yield pa.RecordBatch.from_arrays([*b.columns, ids, pa.array(costs, pa.float64()), other, pa.array(same)],
                                             [*b.schema.names, "piece_ids", "cost", "alternatives", "restored"])

    fields = ", ".join(f"`{name}` {t}" for name, t in docs.dtypes)
    return docs.mapInArrow(encoded, f"{fields}, {ENCODED}")


def decode(docs: DataFrame, vocabulary: Vocabulary, to: str = "decoded") -> DataFrame:
    """All columns of `docs` with `to`: the text that piece_ids stand for."""
    docs = docs.drop(to)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.spelled())

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(shared.value)
        for b in small_batches(batches, "piece_ids", 1 << 20):
            texts = [t.decode() for t in speller.texts(b.column("piece_ids"))]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], [*b.schema.names, to])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(decoded, f"{fields}, `{to}` string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary, n: int = 3) -> DataFrame:
    """Per document: doc_id, n_pieces, piece_ids, cost, alternatives, and whether decoding returns the text."""
    return encode(docs.select("doc_id", "text"), vocabulary, n).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "cost", "alternatives", "restored")
