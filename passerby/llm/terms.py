"""Term and document frequencies by language and source.

A term is a run of ASCII letters and non-ASCII characters, with only A to Z lower-cased. This allows byte-level
tokenization, so each task pre-aggregates megabytes of text at a time and emits one row per source and term instead of
one per word.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passerby.llm.arrays import flatten_bytes, run_starts

_COUNT_BATCH_BYTES = 6 << 20


def term_counts(df: DataFrame) -> DataFrame:
    """Return term frequency (``count``) and document frequency (``documents``) by ``lang``, ``term`` and ``source``.

    The input must not contain nulls. The result is partitioned by language and term, so aggregating over sources
    needs no further shuffle.
    """
    partial_counts_df = df.select("lang", "source", "text").mapInArrow(
        lambda batches: map(_count_batch_terms, _coalesce_batches(batches)),
        "lang string, term string, source string, count long, documents long",
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("count", "documents"))
    return (
        partial_counts_df.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(*agg_exprs)
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _COUNT_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the terms in one batch. Rows are sorted by source first, so one token sort groups by source and by row."""
    batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
    boundaries = (
        run_starts(batch[name].dictionary_encode().indices.to_numpy())
        for name in ("lang", "source")
    )
    source_id_by_row = (
        np.searchsorted(np.union1d(*boundaries), np.arange(len(batch)), "right") - 1
    )

    tokens, token_rows = _tokenize(batch["text"])
    tokens = tokens.dictionary_encode()
    term_row_keys = np.sort(
        tokens.indices.to_numpy().astype(np.int64) << 32 | token_rows
    )
    doc_starts = run_starts(term_row_keys)
    term_ids = term_row_keys[doc_starts] >> 32
    row_ids = term_row_keys[doc_starts] & 0xFFFFFFFF
    source_starts = run_starts(term_ids << 32 | source_id_by_row[row_ids])
    columns = {
        "lang": batch["lang"].take(row_ids[source_starts]),
        "term": tokens.dictionary.take(term_ids[source_starts]).cast(pa.string()),
        "source": batch["source"].take(row_ids[source_starts]),
        "count": np.diff(doc_starts[source_starts], append=len(term_row_keys)),
        "documents": np.diff(source_starts, append=len(doc_starts)),
    }
    return pa.record_batch(columns)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return every term occurrence and its row index."""
    data, row_offsets = flatten_bytes(pc.ascii_lower(texts))
    is_term_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_delimiter = np.append(True, ~is_term_byte)
    follows_delimiter[row_offsets] = True
    is_start = is_term_byte & follows_delimiter[:-1]
    term_bytes = data[is_term_byte]
    offsets = np.append(is_start[is_term_byte].nonzero()[0], len(term_bytes))
    tokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(term_bytes)
    )
    return tokens, np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(is_start.nonzero()[0], row_offsets)),
    )
