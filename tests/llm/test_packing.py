"""Test encoding against the reference tokenizer, and sequence packing for correctness and efficiency."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollmark.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from rollmark.llm.patterns import (
    best_fit_decreasing,
    fit_pattern_counts,
    exact_fit_patterns,
    plan_sequences,
)
from rollmark.llm.tokens import ID_TYPE, Encoder
from tests.comparison import assert_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_text


def reference_token_ids(tokenizer_file: str, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(tokenizer_file, name):
    rng = random.Random(1)
    path = str(Path(tokenizer_file).with_name(name))
    fragments = [
        *"    \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0é«あ.!7\U0001f600",
        "'s",
        "'",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    encoder = Encoder(path)
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    for texts in ([""], random_texts[:1500], random_texts[1500:]):
        actual = [
            np.frombuffer(ids, ID_TYPE).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == reference_token_ids(path, texts)


@pytest.mark.parametrize("seed", range(12))
def test_pattern_fit_is_optimal_and_plan_includes_every_piece(seed):
    rng, capacity = np.random.default_rng(seed), 48
    counts = rng.integers(0, [2, 40, 10**9][seed % 3], capacity + 1) * (
        rng.random(capacity + 1) < 0.9
    )
    counts[0] = 0
    patterns = exact_fit_patterns(counts)
    matrix = np.array(
        [np.bincount(pattern, minlength=capacity + 1)[1:] for pattern in patterns]
    )
    pattern_counts = fit_pattern_counts(patterns, counts)
    neg_gradient = matrix @ (counts[1:] - pattern_counts @ matrix) / counts.max()
    assert (
        pattern_counts.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient[pattern_counts > 0]).max() < 1e-6
    )

    histogram = {length: int(n) for length, n in enumerate(counts) if n}
    packed_counts = Counter()
    for pattern, n_sequences in plan_sequences(histogram, capacity).items():
        assert sum(pattern) <= capacity
        packed_counts.update(
            {length: n * n_sequences for length, n in Counter(pattern).items()}
        )
    assert packed_counts == histogram


def test_pattern_packing_improves_on_suboptimal_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 22: 600, 23: 1200, 28: 0}
    counts = np.bincount(list(histogram), list(histogram.values()), 101).astype(int)
    assert sum(plan_sequences({40: 300, 30: 600}, 100).values()) == 300
    assert (
        sum(
            best_fit_decreasing(
                np.bincount([40, 30], [300, 600], 101).astype(int)
            ).values()
        )
        == 350
    )
    assert sum(plan_sequences(histogram, 100).values()) <= sum(
        best_fit_decreasing(counts).values()
    )


def test_documents_are_split_from_the_end_and_packed_without_gaps(
    spark, tokenizer_file, many_partitions
):
    rng, capacity = random.Random(2), 64
    rows = [(doc_id, random_text(rng, rng.randrange(50))) for doc_id in range(300)]
    rows += [
        (300, " a" * (capacity - 1)),
        (301, " a" * capacity),
        *make_edge_case_rows(),
    ]
    expected = []
    for (doc_id, _), ids in zip(
        rows,
        reference_token_ids(tokenizer_file, [text for _, text in rows]),
        strict=True,
    ):
        ids, start = np.array([*ids, 2], ID_TYPE), 0
        for piece_index, piece_tokens in enumerate(
            np.split(ids, range(len(ids) % capacity or capacity, len(ids), capacity))
        ):
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
            start += len(piece_tokens)

    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), tokenizer_file, capacity),
        capacity,
    )
    pieces = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert_rows([tuple(piece)[:5] for piece in pieces], expected)
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )
    assert max(map(len, sequences.values())) == 4 * capacity and sorted(
        sequences
    ) == list(range(len(sequences)))
    assert len(sequences) < 1.01 * sum(piece.length for piece in pieces) / capacity
    assert_rows(
        pack_pieces(packed_df.repartition(3), capacity),
        [tuple(piece) for piece in pieces],
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_sequences({9: 1}, 8)
