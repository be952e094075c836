import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from passerby.llm import packing, queries
from passerby.llm.tokens import tokenize_into_chunks
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def assert_contiguous(chunks: list, capacity: int) -> None:
    spans_by_sequence = defaultdict(list)
    for chunk in chunks:
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
@settings(deadline=None, database=None)
def test_best_subset_sum_is_maximal_within_capacity(items, capacity):
    selected = packing.best_subset_sum(Counter(sorted(items, reverse=True)), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(items) + 1)
        for subset in combinations(items, size)
    )
    assert selected <= Counter(items) and sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_plan_avoids_extra_bin_opened_by_first_fit():
    assert (
        sum(num_bins for _, num_bins in packing.plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10))
        == 2
    )


@pytest.mark.parametrize("seed", range(3))
def test_plan_uses_no_more_bins_than_best_fit_decreasing(seed):
    rng, free_capacities = random.Random(seed), []
    lengths = sorted(
        (int(rng.lognormvariate(6.4, 1)) % 1024 + 1 for _ in range(1000)), reverse=True
    )
    for length in lengths:
        best_fit_index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (
                free_capacities.pop(best_fit_index)
                if best_fit_index < len(free_capacities)
                else 1024
            )
            - length,
        )
    assert sum(
        num_bins for _, num_bins in packing.plan_bins(Counter(lengths), 1024)
    ) <= len(free_capacities)


def test_plan_for_billions_of_chunks_is_compact_and_assigns_each_once():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**8, 10**9) * (1200 - length)
        for length in range(1, 1024)
    }
    plan = packing.plan_bins(counts, 1024)
    assigned_counts = Counter()
    for pattern, num_bins in plan:
        assigned_counts.update(
            {
                length: count_per_bin * num_bins
                for length, count_per_bin in pattern.items()
            }
        )
    assert (
        assigned_counts == counts
        and len(plan) < 5000
        and all(sum(pattern.elements()) <= 1024 for pattern, _ in plan)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_token_ids_match_tokenizer_output(spark, tiny_dir, name):
    rng = random.Random(0)
    alphabet = [
        *map(chr, (*range(0x500), *range(0x2000, 0x2065), *range(0x20A0, 0x20BA))),
        *" \n'sd1" * 150,
    ]
    texts = [
        None,
        "",
        "a<|endoftext|>b",
        "漢字 🙂",
        " " * 5000,
        "z" * 5000,
        generate_text(20_000, 1),
        "a" + " a" * 62,
    ]
    texts += ["".join(rng.choices(alphabet, k=300)) for _ in range(300)]
    texts += pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    tokenizer_path = queries.tokenizer_file().replace(queries.TOKENIZER_FILENAME, name)

    token_ids_by_doc = defaultdict(list)
    for chunk in sorted(
        tokenize_into_chunks(
            make_documents_df(spark, enumerate(texts)), tokenizer_path, 2, 64
        ).collect()
    ):
        assert chunk.start == len(token_ids_by_doc[chunk.doc_id]) and (
            chunk.length == 64 or chunk.piece == 0 < chunk.length < 64
        )
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert token_ids_by_doc == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }


def test_packs_skewed_lengths_duplicate_rows_and_null_ids(spark, many_partitions):
    rows = (
        [(doc_id, generate_text(doc_id % 40, doc_id)) for doc_id in range(200)]
        + [(7, "the same")] * 300
        + [(None, None)]
    )
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "length", "offset", "ids", "rank"
    )
    packed_df = packing.pack_documents(df, queries.tokenizer_file(), 2, 64)
    chunks = packed_df.collect()
    assert_contiguous(chunks, 64)
    assert sum(chunk.piece == 0 for chunk in chunks) == len(rows)
    token_ids_by_sequence = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        token_ids_by_sequence[chunk.sequence_id].startswith(chunk.ids, 4 * chunk.offset)
        for chunk in chunks
    )


def test_empty_input_returns_no_rows(spark):
    packed_df = packing.pack_documents(
        make_documents_df(spark, []), queries.tokenizer_file(), 2
    )
    assert packed_df.collect() == packing.assemble_sequences(packed_df).collect() == []


def test_sample_corpus_packs_within_one_percent_of_lower_bound(spark, sample_dir):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert_contiguous(chunks, 1024)
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / 1024)
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.01 * min_sequences

    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    encodings = Tokenizer.from_file(queries.tokenizer_file()).encode_batch(
        documents["text"], add_special_tokens=False
    )
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(documents["doc_id"], encodings)
    }
    assert all(
        chunk.ids_crc32
        == zlib.crc32(token_ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, token_ids_by_doc.values())
    )
