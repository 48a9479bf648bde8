"""Language-model scores from a class-based bigram model.

Words are put into classes by exchange clustering: starting from a rough
assignment, each word moves to the class that makes the class bigrams most
likely, until a few sweeps have passed. A token then costs

    P(class | class before) * (count + 1) / (mass of the class),

where the mass of a class is the sum of count + 1 over its words, plus one
for every kind of unseen word it may hold, so probabilities add up to one.

The most frequent words, and the endings of all others, are exchanged first.
Every other word of the corpus, however rare, then moves to the class that its
own neighbours make most likely; its ending counts like a few more neighbours,
which steadies words seen once or twice. Only words never seen in training get
the class of their ending alone. The class bigrams are then counted anew.
Every count covers the whole training corpus. Three things leave the
cluster or are broadcast, each with a fixed size: the units exchanged first,
their bigram counts, and counts and classes of the most frequent words. Those of
all rarer words are joined to the tokens that need them.

Words are runs of characters other than ASCII white space, A-Z lower-cased.
Each text ends with one end token, so NULL and empty texts score that token
alone. Repeated rows are scored, and learned from, as often as they occur.
An empty table gives an empty result; without anything to learn from, no token
is known and every text still gets a score. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.text import as_bytes, small_batches, whole_text
from storeledger.session import staged

END = b"\n"                # no word contains white space
OTHER = b"\t"              # the unit of all rare endings
FREQUENT_WORDS = 1000      # exchanged one by one
ENDINGS = 500              # exchanged as groups of words
CLASSES = 48               # a class fits in a byte
ENDING_WEIGHT = 2.0        # occurrences of a word that its ending counts for
SWEEPS = 5
KNOWN_COUNTS = 400_000     # most frequent words whose counts every task holds
FLUSH_WORDS = 300_000


def ending(word: bytes) -> bytes:
    """The group of a rarer word: its last two bytes, or three if it ends in punctuation."""
    return OTHER + word[-3 if word[-1:] in b".,!?;:" else -2:]


class _Units(dict):
    """Number of each word's clustering unit; grows by the words met, up to a limit."""

    def __init__(self, units: list[bytes]):
        super().__init__((u, i) for i, u in enumerate(units))
        self.endings = {u: i for i, u in enumerate(units) if u[:1] == OTHER}

    def __missing__(self, word: bytes) -> int:
        unit = self.endings.get(ending(word), self.endings[OTHER])
        if len(self) < 2 * KNOWN_COUNTS:
            self[word] = unit
        return unit


def exchange(bigrams: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Class of each unit, found by moving one unit at a time to its best class."""
    n = len(bigrams)
    counts = bigrams.astype(np.float64)
    after = np.ascontiguousarray(counts.T)
    of = np.empty(n, np.int64)
    of[np.argsort(-counts.sum(1), kind="stable")] = np.arange(n) % classes
    onto = np.eye(classes)[of]
    joint = onto.T @ counts @ onto
    diagonal = np.arange(classes)

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1.0))

    for _ in range(sweeps):
        moved = 0
        for u in range(n):
            old, own = of[u], counts[u, u]
            right = np.bincount(of, counts[u], classes)
            left = np.bincount(of, after[u], classes)
            right[old] -= own
            left[old] -= own
            joint[old] -= right
            joint[:, old] -= left
            joint[old, old] -= own
            rows, cols = joint.sum(1), joint.sum(0)
            grown_rows, grown_cols = f(joint + right) - f(joint), f(joint + left[:, None]) - f(joint)
            same = joint[diagonal, diagonal]
            gain = (grown_rows.sum(1) - grown_rows[diagonal, diagonal] + grown_cols.sum(0)
                    - grown_cols[diagonal, diagonal] + f(same + right + left + own) - f(same)
                    - f(rows + right.sum() + own) + f(rows) - f(cols + left.sum() + own) + f(cols))
            new = int(np.argmax(gain))
            moved += new != old
            of[u] = new
            joint[new] += right
            joint[:, new] += left
            joint[new, new] += own
        if not moved:
            break
    return of


@dataclass(frozen=True)
class ClassModel:
    """Counts and classes of words, and log10 of P(class | class before) / mass of the class."""

    counts: DataFrame      # word, n, class: every training token's
    known: Broadcast       # the most frequent words, their counts and classes; units and their classes
    unseen: np.ndarray     # kinds of unseen words in each class
    steps: np.ndarray
    tokens: int            # training tokens
    types: int             # distinct training tokens


def _token_counts(docs: DataFrame) -> DataFrame:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for b in batches:
            for text in as_bytes(b.column("text")):
                seen.update(text.lower().split())
                seen[END] += 1
                if len(seen) > FLUSH_WORDS:
                    yield pa.RecordBatch.from_pydict({"word": list(seen.keys()), "n": list(seen.values())})
                    seen.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())],
                                         ["word", "n"])

    return docs.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _unit_bigrams(docs: DataFrame, units: list[bytes]) -> np.ndarray:
    """How often one unit follows another; every text starts and stops at the end token."""
    size = len(units)
    shared = docs.sparkSession.sparkContext.broadcast(units)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = _Units(shared.value)
        total = np.zeros(size * size, np.int64)
        for b in small_batches(batches, "text"):
            ids = [0]
            for text in as_bytes(b.column("text")):
                ids += map(number.__getitem__, text.lower().split())
                ids.append(0)
            walk = np.array(ids, np.int64)
            total += np.bincount(walk[:-1] * size + walk[1:], minlength=size * size)
        pairs = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    pairs = docs.mapInArrow(paired, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size, np.int64)
    out[pairs.column("pair").to_numpy()] = pairs.column("n").to_numpy()
    return out.reshape(size, size)


def _fit(joint: np.ndarray) -> np.ndarray:
    """How much likelier than by chance the class of a column follows that of a row, as a logarithm."""
    before, after = joint.sum(1), joint.sum(0)
    share = np.maximum(before, 1e-9) / max(before.sum(), 1.0)
    return np.log((joint + 5.0 * share[:, None]) / (after + 5.0) / share[:, None])


def _classes_by_neighbours(docs: DataFrame, frequent: int, units: list[bytes], classes: np.ndarray,
                           bigrams: np.ndarray) -> DataFrame:
    """Count and class of every word beyond the end token and the `frequent` units that follow it."""
    onto = np.eye(CLASSES)[classes]
    joint = onto.T @ bigrams @ onto
    after_fit, before_fit = _fit(joint), _fit(joint.T)
    closed = np.where(onto.any(0), 0.0, -np.inf)  # no unit is in these classes
    of_unit = (bigrams.T @ onto @ after_fit + bigrams @ onto @ before_fit) / np.maximum(bigrams.sum(1), 1)[:, None]
    shared = docs.sparkSession.sparkContext.broadcast(
        (units, classes, np.concatenate((after_fit, before_fit)), ENDING_WEIGHT * of_unit + closed))

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per word, two bytes for each place it stands in: the classes before and after it."""
        number, classes = _Units(shared.value[0]), shared.value[1].astype(np.uint8)
        for b in small_batches(batches, "text", 16 << 20):
            tokens = [END]
            for text in as_bytes(b.column("text")):
                tokens += text.lower().split()
                tokens.append(END)
            coded = pa.array(tokens, pa.binary()).dictionary_encode()
            word, unit = coded.indices.to_numpy(), np.array([number[w] for w in coded.dictionary.to_pylist()])
            at = np.nonzero(unit[word] > frequent)[0]
            at = at[np.argsort(word[at], kind="stable")]
            own = classes[unit][word]
            places = np.bincount(word[at], minlength=len(unit))
            words = np.nonzero(places)[0]
            ends = np.concatenate(([0], np.cumsum(2 * places[words]))).astype(np.int32)
            around = np.stack((own[at - 1], own[at + 1]), 1)
            yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(words)), pa.Array.from_buffers(
                pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(around)])], ["word", "around"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the places of each word, in rows sorted by word, and picks its class."""
        units, _, fits, by_ending = shared.value
        number = _Units(units)

        def best(words: list[bytes], near: np.ndarray) -> pa.RecordBatch:
            fit = near @ fits + by_ending[[number[w] for w in words]]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(near[:, :CLASSES].sum(1)),
                                               pa.array(fit.argmax(1), pa.int32())], ["word", "n", "class"])

        last, held = [], None  # the last word of a batch may go on in the next one
        for b in batches:
            if not b.num_rows:
                continue
            coded, around = b.column("word").dictionary_encode(), b.column("around")
            words = coded.dictionary.to_pylist()
            start = np.repeat(coded.indices.to_numpy().astype(np.int64) * 2 * CLASSES, pc.binary_length(around).to_numpy() // 2)
            pairs = np.frombuffer(b"".join(around.to_pylist()), np.uint8).reshape(-1, 2)
            near = np.bincount(np.concatenate((start + pairs[:, 0], start + CLASSES + pairs[:, 1])),
                               minlength=len(words) * 2 * CLASSES).reshape(-1, 2 * CLASSES)
            if last == words[:1]:
                near[0] += held[0]
            elif last:
                yield best(last, held)
            if len(words) > 1:
                yield best(words[:-1], near[:-1])
            last, held = words[-1:], near[-1:].copy()
        if last:
            yield best(last, held)

    return (docs.mapInArrow(met, "word binary, around binary").repartition("word").sortWithinPartitions("word")
            .mapInArrow(placed, "word binary, n bigint, class int"))


def train(docs: DataFrame) -> ClassModel:
    """Learns from every whole text of `docs`."""
    spark = docs.sparkSession
    docs = docs.select(F.lit(0).alias("doc_id"), whole_text().alias("text"))
    counts = staged(_token_counts(docs))
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    words = counts.where(F.col("word") != END)
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().to_pydict()
    frequent = set(top["word"])

    def grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pairs = [(ending(w), n) for w, n in zip(*b.to_pydict().values(), strict=True) if w not in frequent]
            yield pa.RecordBatch.from_arrays([pa.array([u for u, _ in pairs], pa.binary()),
                                              pa.array([n for _, n in pairs], pa.int64())], ["unit", "n"])

    groups = words.select("word", "n").mapInArrow(grouped, "unit binary, n bigint").groupBy("unit").agg(F.sum("n").alias("n"))
    ends = groups.orderBy(F.desc("n"), "unit").limit(ENDINGS).toArrow().to_pydict()
    units = [END, *top["word"], *ends["unit"], OTHER]
    bigrams = _unit_bigrams(docs, units)
    classes = exchange(bigrams, CLASSES, SWEEPS)

    ended = int(bigrams[0].sum())
    first = [(w, n, int(c)) for w, n, c in zip([END, *top["word"]], [ended, *top["n"]], classes, strict=False) if n]
    counts = staged(_classes_by_neighbours(docs, len(frequent), units, classes, bigrams)
                    .union(spark.createDataFrame(first, "word binary, n bigint, class int")))
    known = counts.orderBy(F.desc("n"), "word").limit(KNOWN_COUNTS).toArrow()
    known = spark.sparkContext.broadcast((*(known.column(c).to_pylist() for c in known.column_names), units, classes))

    # Count + 1 of all words of a class, and room for one unseen word of each ending.
    unseen = np.bincount(classes[len(frequent) + 1:], minlength=CLASSES)
    if not ended:
        unseen[classes[0]] += 1
    held = unseen.astype(np.float64)
    for c, n in counts.groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        held[c] += n
    joint = _class_bigrams(_walks(docs, counts, known))
    share = held / held.sum()
    moves = (joint + 5.0 * share) / (joint.sum(1, keepdims=True) + 5.0)
    with np.errstate(divide="ignore"):
        steps = np.where(held > 0, np.log10(moves) - np.log10(np.maximum(held, 1e-300)), 0.0)
    return ClassModel(counts, known, unseen, steps, int(tokens), int(types))


def _walks(docs: DataFrame, counts: DataFrame, known: Broadcast) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_tokens, n_known, the sum of log10(count + 1), and the class of each token.

    One pass over the texts looks up what bounded tables answer and emits the
    rarer words; a join with all counts completes the sums. `walk` has a byte
    for each token's class, to be replaced where `places` (place * CLASSES + class) says so.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, word_classes, units, classes = known.value
        place = {w: i for i, w in enumerate(words)}
        number, logs = _Units(units), np.log10(np.array(counts, np.float64) + 1.0)
        cls = np.array([*word_classes, 0], np.uint8)  # the last is for words without a place
        for b in small_batches(batches, "text"):
            names = ("row", "word", "at", "doc_id", "n_tokens", "n_known", "counts", "walk")
            out: dict[str, list] = {k: [] for k in names}
            for row, doc_id, text in zip(b.column("row").to_pylist(), b.column("doc_id").to_pylist(),
                                         as_bytes(b.column("text")), strict=True):
                tokens = text.lower().split()
                tokens.append(END)
                at = np.array([place.get(t, -1) for t in tokens], np.int64)
                rare = np.nonzero(at < 0)[0].tolist()
                walk = cls[at]
                if rare:
                    walk[rare] = [classes[number[tokens[i]]] for i in rare]
                held = at[at >= 0]
                n = len(rare)
                out["row"] += [row] * (n + 1)
                out["word"] += [b"\n%d" % row, *[tokens[i] for i in rare]]  # its own key: joins nothing, spreads well
                out["at"] += [None, *rare]
                for k, v in zip(names[3:], (doc_id, len(tokens), len(held), logs[held].sum(), walk.tobytes()), strict=True):
                    out[k] += [v, *[None] * n]
            yield pa.RecordBatch.from_arrays([pa.array(out[k], t) for k, t in zip(names, (
                pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.binary()),
                strict=True)], list(names))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       whole_text().alias("text"))
    parts = rows.mapInArrow(read, "row bigint, word binary, at bigint, doc_id bigint, n_tokens bigint, n_known bigint, "
                                  "counts double, walk binary")
    return parts.join(counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.count("n")).alias("n_known"),
        (F.max("counts") + F.coalesce(F.sum(F.log10(F.col("n") + 1)), F.lit(0.0))).alias("counts"),
        F.max("walk").alias("walk"), F.collect_list(F.col("at") * CLASSES + F.col("class")).alias("places")).drop("row")


def _moves(walks: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Per text, class before * CLASSES + class of each token; the end token also stands before the first."""
    for walk, places in zip(walks.column("walk").to_pylist(), walks.column("places").to_pylist(), strict=True):
        own = np.frombuffer(walk, np.uint8).astype(np.int64)
        if places:
            at, cls = np.divmod(places, CLASSES)
            own[at] = cls
        yield np.roll(own, 1) * CLASSES + own


def _class_bigrams(walks: DataFrame) -> np.ndarray:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for b in batches:
            for moves in _moves(b):
                total += np.bincount(moves, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    pairs = walks.select("walk", "places").mapInArrow(counted, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n"))
    out = np.zeros(CLASSES * CLASSES, np.int64)
    for pair, n in pairs.collect():
        out[pair] = n
    return out.reshape(CLASSES, CLASSES)


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_tokens, n_known, base_score (add-one unigrams) and score, in log10."""
    steps = model.steps.ravel()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            total = pa.array([steps[moves].sum() for moves in _moves(b)], pa.float64())
            yield b.select(["doc_id", "n_tokens", "n_known", "counts"]).append_column("steps", total)

    sums = _walks(docs, model.counts, model.known).mapInArrow(
        summed, "doc_id bigint, n_tokens bigint, n_known bigint, counts double, steps double")
    base = float(np.log10(model.tokens + model.types + 1))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
                       (F.col("counts") - F.col("n_tokens") * base).alias("base_score"),
                       (F.col("counts") + F.col("steps")).alias("score"))
