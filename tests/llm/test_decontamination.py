import math
import random
import re
from collections import Counter

import pytest

from macropanel.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    compute_window_fingerprints,
    join_within_radius,
)
from tests.llm.helpers import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic benchmark items, from the minimum matchable length to one longer than any window.
BENCHMARK_ITEMS = {
    length: generate_text(1000 + length, length)
    for length in (5, 9, 14, 23, 40, 59, 130)
}


def make_benchmark_df(spark, items):
    return make_documents_df(spark, list(items), "item_id")


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(tokens):
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def brute_force_leaks(rows, items):
    """Map (doc_id, item_id) to the highest similarity of any item-sized window, if at least 0.8."""
    item_freq = Counter(
        shingle for _, item in items for shingle in shingles(words(item))
    )
    idf = {
        shingle: math.log1p(len(items) / count) for shingle, count in item_freq.items()
    }
    leaks = {}
    for item_id, item in items:
        item_shingles, size = shingles(words(item)), len(words(item))
        for doc_id, text in rows:
            if item_shingles & shingles(tokens := words(text)):
                overlaps = (
                    shingles(tokens[i : i + size]) & item_shingles
                    for i in range(len(tokens))
                )
                max_weight = max(sum(map(idf.get, overlap)) for overlap in overlaps)
                if (
                    similarity := max_weight / sum(map(idf.get, item_shingles))
                ) >= 0.8 - 1e-9:
                    leaks[doc_id, item_id] = similarity
    return leaks


def test_window_fingerprints_match_bitwise_majority(spark):
    rng = random.Random(0)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(70)] + [-1] * 64
    hashes_df = spark.createDataFrame([[hashes], [[1, 2]], [[]]], "hashes array<long>")
    actual = compute_window_fingerprints(hashes_df, [4, 20, 64], stride=3).collect()

    def bitwise_majority(window):
        return sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in window) > len(window)
        )

    assert {(row.start, row.size): row.fingerprint % 2**64 for row in actual} == {
        (start, size): bitwise_majority(hashes[start : start + size])
        for size in (4, 20, 64)
        for start in range(0, len(hashes) - size + 1, 3)
    }


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_join_returns_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    centre = rng.getrandbits(63)
    candidates = {
        centre ^ sum(1 << b for b in rng.sample(range(63), n % 12)) for n in range(900)
    }
    windows_df = spark.createDataFrame(
        [(8, bits) for bits in candidates], "size int, fingerprint long"
    )
    index_df = spark.createDataFrame(
        [(8, centre)], "item_size int, item_fingerprint long"
    )
    actual = join_within_radius(
        windows_df, index_df, LeakSearchConfig(radius=radius)
    ).collect()
    assert {row.fingerprint for row in actual} == {
        bits for bits in candidates if (bits ^ centre).bit_count() <= radius
    }


@pytest.mark.parametrize("shortest, index_rows", [(9, 2_000_000), (5, 5000)])
def test_contiguous_leaks_match_brute_force(spark, shortest, index_rows):
    items = [
        (length, text) for length, text in BENCHMARK_ITEMS.items() if length >= shortest
    ]
    instruction = generate_text(77, 12)
    items += [(200 + i, f"{instruction} {generate_text(i, 8)}") for i in range(3)]
    texts = [instruction, generate_text(5, 500)]
    for _, item in items:
        tokens = item.split()
        texts += [
            f"{generate_text(n, n)} {item} {generate_text(n + 50, 7)}" for n in range(5)
        ]
        texts += [
            item,
            "\n".join(tokens).upper().replace(",", "!"),
            " ".join(tokens[::-1]),
        ]
        for trim in (len(tokens) // 8, len(tokens) // 2):
            texts += [
                " ".join(tokens[trim:]),
                f"{generate_text(trim, 3)} {' '.join(tokens[: -trim or None])}",
            ]
    rows = list(enumerate(texts))
    config = LeakSearchConfig(index_rows=index_rows)
    actual = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), config
    ).collect()

    expected = brute_force_leaks(rows, items)
    assert min(expected.values()) < 0.9 and not any(
        doc_id < 2 for doc_id, _ in expected
    )
    assert {(r.doc_id, r.item_id): r.similarity for r in actual} == pytest.approx(
        expected, abs=1e-3
    )
    assert [(r.first_word, r.n_words) for r in actual if r.doc_id == 5] == [
        (3, shortest)
    ]


def test_questions_leaked_without_shared_instruction_match_brute_force(spark):
    # The instruction and questions are synthetic. The instruction is either a prefix or a suffix.
    instruction = generate_text(77, 30)
    questions = [
        generate_text(300 + i, 18 + i % 30 if i > 1 else 150) for i in range(80)
    ]
    items = [
        (i, f"{instruction} {question}" if i % 2 else f"{question} {instruction}")
        for i, question in enumerate(questions)
    ]
    texts = [
        f"{generate_text(i, i % 7)} {text} {generate_text(i + 100, 9)}"
        for i, text in enumerate(questions)
    ]
    rows = list(enumerate([*texts, instruction]))
    actual = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()

    expected = brute_force_leaks(rows, items)
    assert len(actual) == len(expected) == 28
    assert {(r.doc_id, r.item_id): r.similarity for r in actual} == pytest.approx(
        expected, abs=1e-3
    )


def test_detects_very_long_item_at_any_offset(spark):
    tokens = generate_text(3, 10_004).split()
    spans = [tokens, tokens[:8004], tokens[2000:], tokens[1001:9005], tokens[:8003]]
    rows = [
        (n, f"{generate_text(n, n)} {' '.join(span)}") for n, span in enumerate(spans)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(1, " ".join(tokens))]),
    )
    assert to_sorted_tuples(leaks_df.select("doc_id", "similarity")) == [
        (0, 1.0),
        (1, 0.8),
        (2, 0.8),
        (3, 0.8),
    ]


def test_single_word_substitutions_have_high_recall_and_no_false_positives(spark):
    items = [(length, generate_text(length, length)) for length in range(30, 60, 3)]
    texts = [
        " ".join(
            [
                generate_text(i, i % 9),
                *tokens[:i],
                "changed",
                *tokens[i + 1 :],
                generate_text(i, 5),
            ]
        )
        for tokens in (text.split() for _, text in items)
        for i in range(len(tokens))
    ]
    rows = list(enumerate(texts))
    actual = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).collect()
    expected = brute_force_leaks(rows, items)
    assert {(row.doc_id, row.item_id) for row in actual} <= set(expected)
    assert len(actual) >= 0.9 * len(expected)


def test_edge_case_rows_are_flagged_and_dropped_per_row(spark, either_size):
    contaminated = [
        (9, f"{BENCHMARK_ITEMS[23]} and {BENCHMARK_ITEMS[14]}"),
        (None, BENCHMARK_ITEMS[14]),
        (30, BENCHMARK_ITEMS[40]),
    ] * 2
    contaminated.append((31, f"{generate_text(6, 30_000)} {BENCHMARK_ITEMS[14]}"))
    items = [
        (14, BENCHMARK_ITEMS[14]),
        (14, BENCHMARK_ITEMS[14]),
        (23, BENCHMARK_ITEMS[23]),
        (None, BENCHMARK_ITEMS[40]),
    ]
    benchmark_df = make_benchmark_df(spark, [*items, (1, None), (2, ""), (3, "One")])
    documents_df = make_documents_df(spark, make_edge_case_rows() + contaminated)

    duplicated = [(9, True, 2, 14, 1.0, 24, 14), (None, True, 1, 14, 1.0, 0, 14)]
    duplicated.append((30, True, 1, None, 1.0, 0, 40))
    clean = [
        (doc_id, False, 0, None, None, None, None)
        for doc_id, _ in make_edge_case_rows()
    ]
    expected = [*clean, *duplicated, *duplicated, (31, True, 1, 14, 1.0, 30_000, 14)]
    assert to_sorted_tuples(
        flag_contaminated(documents_df, benchmark_df)
    ) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        drop_contaminated(documents_df, benchmark_df)
    ) == to_sorted_tuples(make_documents_df(spark, make_edge_case_rows()))


def test_empty_inputs_produce_no_leaks(spark):
    documents_df = make_documents_df(spark, [(1, BENCHMARK_ITEMS[14])])
    benchmark_df = make_benchmark_df(spark, [(1, BENCHMARK_ITEMS[14])])
    assert drop_contaminated(documents_df, make_benchmark_df(spark, [])).count() == 1
    assert flag_contaminated(make_documents_df(spark, []), benchmark_df).isEmpty()
