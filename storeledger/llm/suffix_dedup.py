"""Suffix-array deduplication: removes every byte of a long string that also starts anywhere else.

Repeated strings are found by run-length indexes over shards of the corpus;
see `repeats` for the sharding and `run_index` for the index. Strings are
judged on the input, overlaps count, and matches never cross documents. NULL
texts count as empty. Removal works on UTF-8 bytes, so what is left of a text
may start or end inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from storeledger.llm.repeats import CROWD, byte_symbols, covered, repeated_windows
from storeledger.llm.run_index import RunIndex
from storeledger.llm.text import as_bytes, small_batches


def search_bytes(contents: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """Which windows of each content occur more than once in the shard."""
    codes = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    symbols = np.cumsum(np.bincount(codes, minlength=256) > 0)[codes]  # few numbers, so that more fit a machine word
    ends = np.cumsum([len(c) + 1 for c in contents]) - 1
    symbols[ends] = 0
    found = RunIndex(symbols, ends).repeated(window)
    starts = np.concatenate(([0], ends[:-1] + 1))
    return [np.ones(z - a - window + 1, bool) if n > 1 else found[a:z - window + 1]
            for a, z, n in zip(starts.tolist(), ends.tolist(), copies.tolist(), strict=True)]


def without_repeats(docs: DataFrame, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Per document: doc_id, kept (remaining bytes), n_bytes, n_removed, n_spans (runs removed)."""
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            out = []
            for doc_id, text, spans in zip(b.column("doc_id").to_pylist(), as_bytes(b.column("text")),
                                           b.column("_spans").to_pylist(), strict=True):
                gone = covered(spans, len(text), length) if spans else np.zeros(0, bool)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                out.append((doc_id, kept, len(text), int(gone.sum()), runs))
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)],
                                             ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    marked = repeated_windows(docs.select("doc_id", "text"), byte_symbols, length, search_bytes, crowd)
    return marked.mapInArrow(removed, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
