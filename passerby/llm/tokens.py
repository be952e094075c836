"""Tokenize documents with a ``tokenizers`` JSON file and split the ids into chunks that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from passerby.llm.arrays import run_starts, slice_batches_by_bytes

# The regex that a byte-level pre-tokenizer uses to split text into words.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# tiktoken and tokenizers may use different Unicode versions, but always agree on Latin, Greek and Cyrillic
# letters and general punctuation. tiktoken also takes quadratic time in the length of a word.
_UNCOMMON_CHAR_PATTERN = re.compile(r"[^\x00-ӿ -⁤₠-₹]")
_MAX_FAST_PATH_RUN_LENGTH = 2000


def tokenize_into_chunks(
    documents: DataFrame, tokenizer_file: str, eos_id: int, chunk_size: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the ids into chunks of ``chunk_size`` tokens.

    Only the first chunk of a document may be shorter. The output columns are ``doc_id``, ``piece``, ``start``,
    ``length`` and ``ids`` (packed little-endian uint32). Null text is treated as empty. The tokenizer file is read on
    the driver and broadcast, so the broadcast size depends only on the vocabulary.
    """
    sc = documents.sparkSession.sparkContext
    config = json.loads(Path(tokenizer_file).read_text("utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    hf_tokenizer_bc = sc.broadcast(Tokenizer.from_str(json.dumps(config)))
    tiktoken_bc = sc.broadcast(_to_tiktoken_encoding(config))
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def encode(text: str) -> np.ndarray:
        if (
            tiktoken_bc.value
            and _is_fast_path_safe(text)
            and not any(token in text for token in added_tokens)
        ):
            return tiktoken_bc.value.encode_to_numpy(text, disallowed_special=())
        return np.array(
            hf_tokenizer_bc.value.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "text", 1 << 20):
            chunks = []
            for row_idx, text in enumerate(batch["text"].to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(eos_id)).astype(
                    "<u4", copy=False
                )
                spans = pairwise(
                    [
                        0,
                        *range(
                            (len(ids) - 1) % chunk_size + 1, len(ids) + 1, chunk_size
                        ),
                    ]
                )
                chunks += [
                    (row_idx, i, start, end - start, ids[start:end].tobytes())
                    for i, (start, end) in enumerate(spans)
                ]
            row_indices, chunk_indices, starts, lengths, packed_ids = map(
                pa.array, zip(*chunks)
            )
            columns = [
                batch["doc_id"].take(row_indices),
                chunk_indices.cast(pa.int32()),
                starts,
                lengths,
                packed_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    texts_df = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _is_fast_path_safe(text: str) -> bool:
    if _UNCOMMON_CHAR_PATTERN.search(text):
        return False
    if len(text) <= _MAX_FAST_PATH_RUN_LENGTH:
        return True
    is_whitespace = np.frombuffer(text.encode(), np.uint8) <= 0x20
    return (
        np.diff(run_starts(is_whitespace), append=len(is_whitespace)).max()
        <= _MAX_FAST_PATH_RUN_LENGTH
    )


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a tokenizer config to an equivalent ``tiktoken`` encoding, which is five times as fast.

    Return None unless the tokenizer is a plain byte-level BPE whose ids follow its merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    )
    affixes = (model.get("continuing_subword_prefix"), model.get("end_of_word_suffix"))
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        model.get("type") != "BPE"
        or not is_byte_level
        or any(unsupported_options)
        or any(affixes)
    ):
        return None

    non_printable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable_bytes, 0x100)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    vocab = model["vocab"]
    if not all(token in vocab for token in tokens) or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "ranked", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
