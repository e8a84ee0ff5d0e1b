import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_prose,
    table,
    with_conflicting_columns,
)
from wardbook.llm import queries
from wardbook.llm.packing import (
    AttentionCost,
    assign_sequences,
    balance_sequences,
    build_sequences,
    tokenize_and_chunk,
    pack_documents,
)
from wardbook.llm.vocabulary import load_tokenizer, tokenizer_path


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def validate_and_count_sequence_tokens(chunks, capacity):
    """Check that chunks are contiguous and within capacity; return token counts per sequence."""
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
    assert max(token_counts.values()) <= capacity
    return token_counts


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_document_tokens_round_trip_through_packed_sequences(spark, name):
    rng = random.Random(2)
    parts = [*"ab ZéİΣ\n'.,!1\xa0\x1f😀\u0301", "'s", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_prose(rng, 20_000)]
    packed_df = pack_documents(
        make_corpus_df(spark, texts), tokenizer_path(name), end_id=2, capacity=256
    )
    sequences = {
        s.sequence_id: unpack_token_ids(s.ids)
        for s in build_sequences(packed_df, 9, 256).collect()
    }
    chunks = sorted(packed_df.collect(), key=lambda chunk: chunk.start)

    restored = defaultdict(list)
    for chunk in chunks:
        assert chunk.start == len(restored[chunk.doc_id])
        restored[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    tokenizer = load_tokenizer(tokenizer_path(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert restored == dict(enumerate(expected))
    assert all(
        sequences[seq_id][end:] == [9] * (256 - end)
        for seq_id, end in validate_and_count_sequence_tokens(chunks, 256).items()
    )


def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(3)
    cost_fn = AttentionCost(1, 0.01)
    lengths = sorted((min(int(rng.lognormvariate(4, 1)) + 1, 512) for _ in range(800)))[
        ::-1
    ]
    sequence_ids, offsets, final_costs = balance_sequences(lengths, 512, cost_fn)
    token_counts = [0] * len(final_costs)
    costs = [0.0] * len(final_costs)
    for length, seq_id, offset in zip(lengths, sequence_ids, offsets):
        candidates = (
            i for i in range(len(token_counts)) if token_counts[i] + length <= 512
        )
        assert (seq_id, offset) == (
            min(candidates, key=costs.__getitem__),
            token_counts[seq_id],
        )
        token_counts[seq_id] += length
        costs[seq_id] += cost_fn(length)
    assert costs == final_costs
    assert sum(lengths) > 0.97 * 512 * len(costs)


def test_distributes_duplicate_rows_across_pools_deterministically(spark):
    rows = [(7, 0, 30)] * 600 + [(i, 0, 1 + i % 50) for i in range(8, 600)]
    chunks_df = table(spark, rows, "doc_id long, start long, length long")
    first_run, second_run = (
        sorted(
            assign_sequences(chunks_df.repartition(n), 100, pool_sequences=70).collect()
        )
        for n in (2, 5)
    )
    assert first_run == second_run and Counter(
        chunk[:3] for chunk in first_run
    ) == Counter(rows)
    validate_and_count_sequence_tokens(first_run, 100)
    assert (
        max(Counter(c.sequence_id % 5 for c in first_run if c.doc_id == 7).values())
        < 200
    )


def test_handles_null_ids_conflicting_columns_and_empty_input(spark):
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    docs = table(spark, [(None, None), (1, "a")], "doc_id long, text string")
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(docs, "start", "ids"), path, 2
    )
    packed = assign_sequences(
        with_conflicting_columns(chunks_df, "offset", "sequence_id")
    ).collect()
    assert {(c.doc_id, c.length, c.offset) for c in packed} == {(1, 2, 0), (None, 1, 2)}
    assert pack_documents(docs.limit(0), path, 2).collect() == []


def test_query_reports_checksums_and_token_counts_with_low_padding(spark, dataset):
    tokenizer = load_tokenizer(tokenizer_path(queries.PACKING_TOKENIZER))
    docs = queries.read(spark, dataset("sf0.01"), "documents").collect()
    token_ids = {
        d.doc_id: tokenizer.encode(d.text, add_special_tokens=False).ids + [2]
        for d in docs
    }
    chunks = queries.packed_pieces(spark, dataset("sf0.01")).collect()
    for chunk in chunks:
        expected_ids = np.array(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(token_ids[chunk.doc_id]),
        )
    token_counts = validate_and_count_sequence_tokens(chunks, 4096)
    assert (
        sum(token_counts.values())
        == sum(map(len, token_ids.values()))
        > 0.98 * 4096 * len(token_counts)
    )
