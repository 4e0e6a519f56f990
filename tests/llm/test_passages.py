"""Test chaining and alignment against quadratic reference implementations, and passage search on known duplicates."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from rollmark.llm import chaining, passages, seeds, stretches
from rollmark.llm.chaining import (
    GAP_COST,
    Match,
    chain_matches,
    edit_distance,
    extend,
    merge_seeds,
    find_exact_matches,
)
from rollmark.llm.passages import (
    PassageSearch,
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.comparison import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
    words,
)


def reference_edit_distance(first, second) -> int:
    row = list(range(len(second) + 1))
    for i, word in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(second):
            row.append(
                min(prev_row[j] + (word != other_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def gap_cost(prev_match: Match, next_match: Match) -> float:
    gaps = (
        next_match.start - prev_match.end,
        next_match.source_start - prev_match.source_end,
    )
    return GAP_COST * sum(gaps) if min(gaps) >= 0 else float("inf")


def test_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(500):
        first, second = (rng.choices("abc", k=rng.randrange(25)) for _ in range(2))
        assert edit_distance(first, second) == reference_edit_distance(first, second)
        length, source_length, edits = extend(first, second, 0, 0, 1)
        assert edits >= reference_edit_distance(first[:length], second[:source_length])
        assert extend(first[::-1], second[::-1], len(first), len(second), -1) == (
            length,
            source_length,
            edits,
        )


def test_first_chain_has_optimal_score():
    rng = random.Random(2)
    for _ in range(200):
        matches = merge_seeds(
            (rng.randrange(200), rng.randrange(200), rng.randint(1, 15))
            for _ in range(30)
        )
        scores = []
        for match in matches:
            predecessor_scores = [
                score - gap_cost(prev_match, match)
                for prev_match, score in zip(matches, scores, strict=False)
            ]
            scores.append(match.end - match.start + max([0, *predecessor_scores]))
        chains = chain_matches(matches)
        chain_score = sum(match.end - match.start for match in chains[0]) - sum(
            gap_cost(*pair) for pair in pairwise(chains[0])
        )
        assert chain_score == pytest.approx(max(scores))
        assert sorted(match for chain in chains for match in chain) == matches


def test_detects_all_exact_fifty_word_repeats_without_false_positives(spark):
    rng = random.Random(3)
    pool = words(rng, 900)
    texts = []
    for _ in range(80):
        starts = [rng.randrange(850) for _ in range(2)]
        texts.append(
            [
                word
                for offset in starts
                for word in pool[offset : offset + rng.randrange(90)] + words(rng, 20)
            ]
        )
    actual = find_repeated_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()

    covered_positions = set()
    for passage in actual:
        text, source = (
            " ".join(texts[doc_id])
            for doc_id in (passage.doc_id, passage.source_doc_id)
        )
        tokens = text[passage.start : passage.end].split()
        source_tokens = source[passage.source_start : passage.source_end].split()
        assert (
            passage.source_doc_id < passage.doc_id
            and len(tokens) == passage.n_words >= 40
        )
        assert (
            1
            - reference_edit_distance(tokens, source_tokens)
            / max(len(tokens), len(source_tokens))
            >= passage.identity
            >= 0.8
        )
        first_pos = len(text[: passage.start].split())
        covered_positions |= {
            (passage.doc_id, pos) for pos in range(first_pos, first_pos + len(tokens))
        }

    first_seen, n_repeats = {}, 0
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - 49):
            if first_seen.setdefault(tuple(text[start : start + 50]), doc_id) < doc_id:
                n_repeats += 1
                assert (
                    sum(
                        (doc_id, pos) in covered_positions
                        for pos in range(start, start + 50)
                    )
                    >= 40
                )
    assert n_repeats > 100


def test_removes_only_exact_and_fuzzy_duplicate_passages(spark):
    rng = random.Random(4)
    passage = words(rng, 200)
    fuzzy_copy = (
        passage[:10] + apply_random_edits(rng, passage[10:-10], 8) + passage[-10:]
    )
    original = f"{random_text(rng, 40)} {' '.join(passage)} end"
    prefix = random_text(rng, 30)
    suffix = random_text(rng, 30)
    duplicate_rows = [
        (2, original),
        (2, original),
        (3, f"{prefix}\n{'  '.join(fuzzy_copy).replace('a', 'A')}\n{suffix}"),
    ]
    unchanged_rows = [
        (4, f"{' '.join(passage[:30])} {random_text(rng, 99)}"),
        (None, original),
        *make_edge_case_rows(),
    ]

    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, original), *duplicate_rows, *unchanged_rows])
    )
    expected = [
        (1, True, "", original),
        (2, True, "1", ""),
        (2, True, "1", ""),
        (3, True, "1", f"{prefix}\n\n{suffix}"),
    ]
    assert_rows(
        result_df.selectExpr(
            "doc_id",
            "shares_passage",
            "array_join(CAST(source_doc_ids AS array<string>), ',')",
            "text",
        ),
        expected + [(doc_id, False, "", text) for doc_id, text in unchanged_rows],
    )


def test_common_passage_is_paired_only_with_first_occurrence(spark):
    rng = random.Random(5)
    passage = random_text(rng, 60)
    rows = [
        (doc_id, f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}")
        for doc_id in range(300)
    ]
    rows += [(300, "again " * 3000), (301, re.sub(" ", "\n", "again " * 2000))]
    result_df = find_repeated_passages(make_documents_df(spark, rows)).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert_rows(
        result_df, [*((doc_id, 0, 60) for doc_id in range(1, 300)), (301, 300, 2000)]
    )


def test_finds_passages_with_evenly_spaced_edits(spark):
    # Synthetic passages in which every fifth, eighth or tenth word is replaced.
    rng, rows, expected = random.Random(6), [], []
    for n_words, step in [(44, 5), (54, 5), (99, 5), (60, 8), (100, 8), (59, 10)] * 4:
        passage = words(rng, n_words)
        fuzzy_copy = [
            word if pos % step else f"{word}x" for pos, word in enumerate(passage, 1)
        ]
        expected.append((len(rows) + 1, len(rows), n_words))
        rows += [
            f"{random_text(rng, 30)} {' '.join(tokens)} {random_text(rng, 30)}"
            for tokens in (passage, fuzzy_copy)
        ]
    result_df = find_repeated_passages(make_documents_df(spark, enumerate(rows)))
    assert_rows(result_df.select("doc_id", "source_doc_id", "n_words"), expected)


def test_finds_passage_partially_quoted_by_other_documents(spark):
    # A synthetic passage, excerpts below the minimum passage length, and a copy with one word replaced.
    rng, rows, expected = random.Random(8), [], []
    for order in (
        "head tail whole",
        "head tail whole head tail",
        "head tail ends ends whole ends head tail",
    ):
        passage, kinds = words(rng, 60), order.split()
        expected.append((len(rows) + len(kinds), len(rows) + kinds.index("whole"), 60))
        for kind in kinds:
            ends = passage[:20] + words(rng, 20) + passage[40:]
            rows.append(
                {
                    "head": passage[:35],
                    "tail": passage[25:],
                    "ends": ends,
                    "whole": passage,
                }[kind]
            )
        rows.append([*passage[:29], "changed", *passage[30:]])
    texts = [
        f"{random_text(rng, 30)} {' '.join(tokens)} {random_text(rng, 30)}"
        for tokens in rows
    ]
    result_df = find_repeated_passages(make_documents_df(spark, enumerate(texts)))
    assert_rows(result_df.select("doc_id", "source_doc_id", "n_words"), expected)


def test_finds_source_among_documents_sharing_the_same_seeds(spark):
    # Synthetic texts with the same opening and closing. In between, documents 2 and 4 differ only in every fourth word.
    rng = random.Random(9)
    opening = random_text(rng, 14)
    closing = random_text(rng, 14)
    bodies = [words(rng, 21) for _ in range(4)]
    bodies.append(
        [word if pos % 4 else f"{word}x" for pos, word in enumerate(bodies[2])]
    )
    result_df = find_repeated_passages(
        make_documents_df(
            spark, enumerate(f"{opening} {' '.join(body)} {closing}" for body in bodies)
        )
    )
    assert_rows(result_df.select("doc_id", "source_doc_id", "n_words"), [(4, 2, 49)])


def test_exact_matches_cover_all_matching_seed_pairs():
    rng = random.Random(7)
    for _ in range(300):
        first, second = (rng.choices("ab", k=rng.randrange(30)) for _ in range(2))
        position_pairs = product(range(len(first) - 3), range(len(second) - 3))
        seed_matches = [
            (i, j, 4)
            for i, j in position_pairs
            if first[i : i + 4] == second[j : j + 4]
        ]
        assert find_exact_matches(first, second, 4) == merge_seeds(seed_matches)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_single_word_runs_do_not_trigger_all_pairs_alignment(spark, monkeypatch):
    # Synthetic repetitive texts with the same bridge (head and tail seed pair). Documents 0 to 99 share no passage,
    # 100 duplicates 57, and the rest repeat the passage in 101.
    rows = [f"{'ha ' * 12}{f'no{i} ' * 20}{'ha ' * 12}" for i in [*range(100), 57]]
    rows += [f"{'ha ' * 50}end{i}" for i in range(100)]
    pair_counts = []
    original_align = passages._aligned

    def align_spy(texts_df, pairs_df, search):
        pair_counts.append(pairs_df.count())
        return original_align(texts_df, pairs_df, search)

    monkeypatch.setattr(passages, "_aligned", align_spy)
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(rows))
    ).filter("n_removed_chars > 0")
    assert_rows(
        result_df.select("doc_id", "text"),
        [(100, " "), *((101 + n, f" end{n}") for n in range(1, 100))],
    )
    assert sum(pair_counts) < 15 * len(rows)


def test_shared_seeds_report_first_doc_id_across_partitions(spark, monkeypatch):
    rng = random.Random(10)
    texts = {
        f"d{i:02}": rng.choices("abcdefg", [30, *[1] * 6], k=rng.randrange(90))
        for i in range(40)
    }
    postings_by_seed = {}
    for doc_id, text in texts.items():
        for pos in range(len(text) - 3):
            postings_by_seed.setdefault(tuple(text[pos : pos + 4]), []).append(
                (doc_id, pos)
            )
    monkeypatch.setattr(seeds, "TEXT_BYTES_PER_PARTITION", 1000)
    docs = spark.createDataFrame(
        [(key, " ".join(text)) for key, text in texts.items()],
        "doc_id string, text string",
    )
    assert_rows(
        seeds.find_shared_seeds(docs, 4).selectExpr(
            "inline(arrays_zip(doc_id, place, first_doc_id))"
        ),
        [
            (*posting, postings[0][0])
            for postings in postings_by_seed.values()
            if postings[0][0] != postings[-1][0]
            for posting in postings
        ],
    )


def test_density_filter_keeps_passage_seeds_and_drops_sparse_seeds():
    rng = random.Random(11)
    search = PassageSearch()
    n_passages = 0
    for _ in range(600):
        source = [f"w{i}" for i in range(rng.randrange(40, 120))]
        text = [
            token
            for word in source
            for token in rng.choices([[word], [], ["x"], [word, "x"]], [14, 1, 1, 1])[0]
        ]
        matches = find_exact_matches(text, source, 4)
        positions = np.array(
            [pos for match in matches for pos in range(match.start, match.end - 3)],
            np.int64,
        )
        for passage in search.passages(
            pa.array([" ".join(text)]), pa.array([" ".join(source)])
        )[0].as_py():
            passage_positions = positions[
                (positions >= passage["first_word"])
                & (positions + 4 <= passage["first_word"] + passage["n_words"])
            ]
            assert set(passage_positions) <= set(search.dense(positions, 40))
            n_passages += 1
    assert n_passages > 300 and not len(search.dense(np.arange(0, 900, 12), 40))


def test_lookahead_limit_does_not_prune_improving_extensions(monkeypatch):
    suffix = [f"w{i}" for i in range(40)]
    pairs = [
        (["a"] * gap + suffix, ["b"] * source_gap + suffix)
        for gap, source_gap in product(range(10), repeat=2)
    ]
    actual = [extend(*pair, 0, 0, 1) for pair in pairs]
    monkeypatch.setattr(chaining, "LOOK_AHEAD", 100)
    assert actual == [extend(*pair, 0, 0, 1) for pair in pairs]


def test_two_shared_lines_do_not_trigger_all_pairs_alignment(spark, monkeypatch):
    # Synthetic texts with the same opening and closing. In between, documents 300 and 257 differ only in every
    # fourth word.
    rng = random.Random(12)
    opening = random_text(rng, 14)
    closing = random_text(rng, 14)
    bodies = [words(rng, 21) for _ in range(300)]
    bodies.append(
        [word if pos % 4 else f"{word}x" for pos, word in enumerate(bodies[257])]
    )
    pair_counts = []
    original_align = passages._aligned

    def align_spy(texts_df, pairs_df, search):
        pair_counts.append(pairs_df.count())
        assert sum(pair_counts) < 2 * len(bodies)
        return original_align(texts_df, pairs_df, search)

    monkeypatch.setattr(passages, "_aligned", align_spy)
    result_df = find_repeated_passages(
        make_documents_df(
            spark, enumerate(f"{opening} {' '.join(body)} {closing}" for body in bodies)
        )
    )
    assert_rows(
        result_df.select("doc_id", "source_doc_id", "n_words"), [(300, 257, 49)]
    )


def test_search_coverage_matches_all_pairs_alignment(spark, monkeypatch):
    # Synthetic texts of common lines and repeated words, separated by fillers whose copies differ in every fourth word.
    rng, texts = random.Random(13), []
    lines = [*(words(rng, n) for n in (5, 14, 20, 30, 70)), ["ha"] * 15, ["ho"] * 25]
    fillers = [words(rng, n) for n in (9, 17, 17, 21, 21, 33, 41)]
    for i in range(120):
        text = list(rng.choice(lines))
        for filler in rng.choices(fillers, k=2):
            text += [
                word if pos % 4 else f"{word}{i}" for pos, word in enumerate(filler)
            ]
            text += apply_random_edits(rng, rng.choice(lines), rng.randrange(2))
        texts.append(" ".join(text))

    def get_covered_positions(doc_id, passage):
        first_pos = len(texts[doc_id][: passage["start"]].split())
        return {
            (doc_id, pos) for pos in range(first_pos, first_pos + passage["n_words"])
        }

    expected = set()
    for doc_id in range(1, len(texts)):
        alignments = PassageSearch().passages(
            pa.array([texts[doc_id]] * doc_id), pa.array(texts[:doc_id])
        )
        expected.update(
            *(
                get_covered_positions(doc_id, passage)
                for passage in alignments.flatten().to_pylist()
            )
        )
    monkeypatch.setattr(passages, "HOLDERS_PER_SHARD", 5)
    actual = find_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    assert (
        len(expected) > 3000
        and set().union(*(get_covered_positions(row.doc_id, row) for row in actual))
        == expected
    )


def test_word_hashes_match_iff_lowercased_words_match():
    spellings = [
        f"{'a' * n}{char}{'a' * m}"
        for n in range(20)
        for m in range(20)
        for char in "Abé\0\xa0"
    ]
    texts = [
        "",
        " ".join(spellings),
        " \t\r\n",
        "\x0b\x0c".join(reversed(spellings)),
        "a",
        "b",
    ]
    hashes, offsets = seeds.hash_words(pa.array(["skipped", *texts])[1:])
    tokenized_texts = [text.encode().lower().split() for text in texts]
    all_words = [word for tokens in tokenized_texts for word in tokens]
    assert np.diff(offsets).tolist() == list(map(len, tokenized_texts))
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_two_shared_lines_produce_one_bridge_per_document(spark, monkeypatch):
    # Synthetic texts with the same opening and closing. In between, documents 100 and 57 have bodies that differ only
    # in every fourth word.
    rng = random.Random(14)
    opening, closing = (
        " ".join(f"{prefix}{i}" for i in range(25)) for prefix in ("open", "close")
    )
    bodies = [words(rng, 21) for _ in range(100)]
    bodies.append(
        [word if pos % 4 else f"{word}x" for pos, word in enumerate(bodies[57])]
    )
    row_counts = []
    original_lookup = passages._with_first_holder

    def lookup_spy(bridges_df, postings_df, search):
        row_counts.extend([bridges_df.count(), postings_df.count()])
        return original_lookup(bridges_df, postings_df, search)

    monkeypatch.setattr(passages, "_with_first_holder", lookup_spy)
    texts = [
        f"{opening} a{i} {' '.join(body)} z{i} {closing}"
        for i, body in enumerate(bodies)
    ]
    result_df = find_repeated_passages(make_documents_df(spark, enumerate(texts)))
    assert_rows(result_df.select("doc_id", "source_doc_id", "n_words"), [(100, 57, 73)])
    assert row_counts == [100, 100]


def test_removes_word_adjacent_to_common_passage_if_shared_with_earlier_document(
    spark, monkeypatch
):
    # Synthetic texts that share one passage. One pair also shares the preceding word, and another the following word.
    passage = " ".join(f"w{i}" for i in range(200))
    prefix_sources, suffix_sources = {30: 7}, {35: 9}
    rows = [
        (
            f"d{n:02}",
            f"a{prefix_sources.get(n, n)} {passage} z{suffix_sources.get(n, n)}",
        )
        for n in range(40)
    ]
    monkeypatch.setattr(stretches, "SEEDS_PER_PARTITION", 3000)
    result_df = remove_repeated_passages(
        spark.createDataFrame(rows, "doc_id string, text string")
    )
    expected = {f"d{n:02}": f"a{n}  z{n}" for n in range(40)} | {
        "d00": rows[0][1],
        "d30": " z30",
        "d35": "a35 ",
    }
    assert_rows(result_df.select("doc_id", "text"), list(expected.items()))


def test_bounded_edit_distance_is_exact_up_to_limit():
    rng = random.Random(15)
    for _ in range(1000):
        first, second = (rng.choices(range(12), k=rng.randrange(12)) for _ in range(2))
        assert min(chaining._bounded_edit_distance(first, second, 5), 6) == min(
            reference_edit_distance(first, second), 6
        )


def test_repeated_phrase_is_not_looked_up_per_occurrence(spark, monkeypatch):
    # Synthetic texts: document 0 is a line, 1 is a repeated phrase, and the rest have the line followed by the phrase.
    line = " ".join(f"open{i}" for i in range(25))
    phrase = "so on " * 40
    texts = [line, phrase, *(f"a{i} {line} {phrase}z{i}" for i in range(2, 60))]
    row_counts = []
    original_with_covered = passages._with_covered

    def with_covered_spy(df, passages_df):
        row_counts.append(df.count())
        return original_with_covered(df, passages_df)

    monkeypatch.setattr(passages, "_with_covered", with_covered_spy)
    result_df = find_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).select("doc_id", "source_doc_id", "n_words")
    assert_rows(result_df, [(2, 1, 80), *((doc_id, 2, 105) for doc_id in range(3, 60))])
    assert sum(row_counts) <= 3 * len(texts)


def test_passage_ending_in_repeated_phrase_matches_source_beyond_first_occurrence(
    spark,
):
    # Synthetic texts with a shared line and a repeated phrase. In between, documents 30 and 17 differ only in every
    # fourth word.
    rng = random.Random(16)
    line = " ".join(f"open{i}" for i in range(25))
    bodies = [words(rng, 21) for _ in range(30)]
    bodies.append(
        [word if pos % 4 else f"{word}x" for pos, word in enumerate(bodies[17])]
    )
    texts = [f"{line} {' '.join(body)} {'so on ' * 40}" for body in bodies]
    result_df = find_repeated_passages(
        make_documents_df(spark, enumerate(texts))
    ).select("doc_id", "source_doc_id", "n_words")
    assert_rows(
        result_df, [*((doc_id, 0, 80) for doc_id in range(1, 30)), (30, 17, 126)]
    )


def test_merged_bridges_cover_same_lengths_without_overlap():
    rng = random.Random(17)
    search = PassageSearch()
    bridges = []
    for doc_id, head, tail in rng.choices(
        list(product("abcde", range(-4, 4), range(8))), k=1500
    ):
        min_length = rng.randrange(-20, 110)
        length_bounds = {
            "shortest": min_length,
            "longest": min_length + rng.choice([0, 0, 3, 40]),
        }
        bridges.append({"doc_id": doc_id, "head": head, "tail": tail} | length_bounds)

    def expand_length_ranges(rows):
        return {
            (row["doc_id"], row["head"], row["tail"], length)
            for row in rows
            for length in range(
                row["shortest"] - search.max_gap_edits,
                row["longest"] + search.max_gap_edits + 1,
            )
        }

    merged_bridges = search.bundled(pa.RecordBatch.from_pylist(bridges)).to_pylist()
    assert expand_length_ranges(merged_bridges) == expand_length_ranges(bridges)
    assert sum(len(expand_length_ranges([bridge])) for bridge in merged_bridges) == len(
        expand_length_ranges(bridges)
    )
