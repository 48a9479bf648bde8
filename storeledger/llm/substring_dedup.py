"""Substring deduplication: removes every word of a long word sequence that also starts anywhere else.

Each shard of the corpus has a compressed FM-index; backward search gives the
matching statistics of the texts streamed against it, and windows whose match
reaches the threshold are reported. See `repeats` for the sharding and
`fm_index` for the index. Words are runs of characters other than ASCII white
space, taken unchanged. Windows are judged on the input and never cross
documents. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeledger.llm.fm_index import FmIndex
from storeledger.llm.repeats import CROWD, covered, repeated_windows, word_symbols
from storeledger.llm.text import as_bytes, small_batches


def search_words(contents: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """Which windows of each content occur more than once in the shard."""
    numbers: dict[bytes, int] = {}
    symbols, ends = [], []
    for content in contents:
        symbols += [numbers.setdefault(w, len(numbers) + 1) for w in content.split(b" ")]
        ends.append(len(symbols))
        symbols.append(0)
    starts = [0, *[e + 1 for e in ends[:-1]]]
    index = FmIndex(np.array(symbols), np.array(ends))
    single = [np.arange(a + window, z + 1) for a, z, n in zip(starts, ends, copies.tolist(), strict=True) if n == 1]
    found = iter(np.split(index.counts(np.concatenate(single), window) >= window, np.cumsum([len(s) for s in single])[:-1])
                 if single else [])
    return [next(found) if n == 1 else np.ones(z - a - window + 1, bool)
            for a, z, n in zip(starts, ends, copies.tolist(), strict=True)]


def without_repeats(docs: DataFrame, words: int = 35, crowd: int = CROWD) -> DataFrame:
    """Per document: doc_id, kept (remaining words, joined by spaces), n_words, n_removed."""
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            out = []
            for doc_id, text, spans in zip(b.column("doc_id").to_pylist(), as_bytes(b.column("text")),
                                           b.column("_spans").to_pylist(), strict=True):
                own = text.split()
                gone = covered(spans, len(own), words).tolist() if spans else []
                kept = [w for w, g in zip(own, gone, strict=True) if not g] if spans else own
                out.append((doc_id, b" ".join(kept).decode(), len(own), len(own) - len(kept)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                                             ["doc_id", "kept", "n_words", "n_removed"])

    marked = repeated_windows(docs.select("doc_id", "text"), word_symbols, words, search_words, crowd)
    return marked.mapInArrow(removed, "doc_id bigint, kept string, n_words bigint, n_removed bigint")
