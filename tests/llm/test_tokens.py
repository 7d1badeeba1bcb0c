"""Tests for the tokenizer fast path, token count cache, patched block encoding and token files."""

import os
import string
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.llm import patched_blocks, tokenizer
from macropanel.llm.arrays import (
    coded,
    quick_hashes,
    rebatch_by_text_size,
    to_utf8_buffers,
)
from macropanel.llm.token_counts import count_tokens
from macropanel.llm.token_files import read_token_files, write_token_files
from macropanel.llm.tokenizer import Tokenizer
from macropanel.runtime import configured
from tests.llm.helpers import (
    BYTE_BPE,
    PIECE_BPE,
    WORD_BPE,
    to_sorted_tuples,
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)

# Text fragments that exercise edge cases in pre-tokenization rules.
FRAGMENTS = [
    *" \n\t\r.,'<|0aJéßİΣ中\u0301\u030c\u00a0\u0085\u2003\u3000\x1c\x00",
    *("  ", "the", " Word", "'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "42", "😀"),
]
TEXTS = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
    | st.text()
    | st.none()
)


def encode_texts(encoder: Tokenizer, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(encoder.split(pa.array(texts, pa.string())), end_id=2)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_token_ids_match_reference_on_full_texts(name):
    encoder = Tokenizer.from_file(name)
    assert encoder.cuts_words

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=12))
    def check(texts):
        assert encode_texts(encoder, texts) == [
            [*reference_token_ids(name, text), 2] for text in texts
        ]

    check()


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 2000)
    encoder = Tokenizer.from_file(BYTE_BPE)
    for text in [generate_text(seed % 3, 400) for seed in range(6)]:
        assert encode_texts(encoder, [text]) == [
            [*reference_token_ids(BYTE_BPE, text), 2]
        ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_token_ids_match_reference_across_whitespace_case_and_punctuation(
    name, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_SCANNED_BYTES", 7)
    prefixes = ["", " ", "\n", " \n "]
    words = ["it", "IT", "Éclat", "weiß"]
    suffixes = ["", "'s", "'S", "''s", "<|endoftext|>", "?!", *string.punctuation]
    texts = ["".join(parts) * 2 for parts in product(prefixes, words, suffixes)]
    expected = [[*reference_token_ids(name, text), 2] for text in texts]
    assert encode_texts(Tokenizer.from_file(name), texts) == expected


def test_cached_word_is_reused_across_whitespace_case_and_punctuation():
    encoder = Tokenizer.from_file(WORD_BPE)
    encode_texts(encoder, [" harbour", "Ship", "!?"])
    encoder._engine = None
    texts = ["Harbour", "\nHARBOUR", "  harbour!?"]
    assert encode_texts(encoder, texts) == [
        [*reference_token_ids(WORD_BPE, text), 2] for text in texts
    ]


def test_chunk_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokenizer, "quick_hashes", lambda chunks: quick_hashes(chunks) % 3
    )
    encoder = Tokenizer.from_file(WORD_BPE)
    for text in [generate_text(seed % 2, 100) for seed in range(4)]:
        assert encode_texts(encoder, [text]) == [
            [*reference_token_ids(WORD_BPE, text), 2]
        ]


@given(
    st.lists(st.binary(max_size=20) | st.integers(0, 20).map(bytes)),
    st.sampled_from([2, 9000]),
)
@settings(deadline=None)
def test_dictionary_encoding_assigns_one_code_per_distinct_value(rows, repeats):
    rows = pa.array(rows * repeats + [b"\0" + row for row in rows], pa.binary())
    distinct, codes = coded(*to_utf8_buffers(rows))
    assert distinct.take(codes).equals(rows) and len(distinct) == len(rows.unique())
    assert np.array_equal(quick_hashes(distinct)[codes], quick_hashes(rows))


def test_sentencepiece_model_encodes_unsplit_texts():
    reference = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{PIECE_BPE}"
    )
    texts = [text for _, text in make_edge_case_rows()]
    expected = [[*reference.encode(text or ""), 2] for text in texts]
    assert encode_texts(Tokenizer.from_file(PIECE_BPE), texts) == expected


@given(st.lists(st.integers(0, 300), max_size=40), st.integers(1, 9))
def test_rebatching_is_independent_of_input_batch_size(lengths, input_batch_size):
    table = pa.table(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    row_counts = [
        [batch.num_rows for batch in rebatch_by_text_size(table.to_batches(size), 500)]
        for size in (input_batch_size, 100)
    ]
    assert (
        row_counts[0] == row_counts[1]
        and sum(row_counts[0]) == len(lengths)
        and 0 not in row_counts[0]
    )


def test_counts_tokens_for_edge_case_rows(spark, tmp_path, either_size):
    rows = make_edge_case_rows()
    counts = count_tokens(
        make_documents_df(spark, rows), Tokenizer.from_file(BYTE_BPE), str(tmp_path)
    )
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        [
            (i, len((text or "").encode()), len(reference_token_ids(BYTE_BPE, text)))
            for i, text in rows
        ]
    )


@pytest.mark.parametrize("others", [1, 200])
def test_each_text_is_encoded_once_even_with_duplicate_ids(
    spark, tmp_path, either_size, others
):
    rows = [(None, "no id at all"), (7, "one id"), (8, "one id")] * 20
    rows += [(100 + n, "a" + " a" * n) for n in range(others)]
    counts = count_tokens(
        make_documents_df(spark, rows), Tokenizer.from_file(BYTE_BPE), str(tmp_path)
    )
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        [(i, len(text), len(text.split())) for i, text in rows]
    )
    assert len(pq.read_table(tmp_path)) == 2 + others


def test_count_cache_appends_only_distinct_misses_and_serves_hits(spark, tmp_path):
    def run(name, *texts):
        documents = make_documents_df(spark, list(enumerate(texts)))
        counts = count_tokens(documents, Tokenizer.from_file(name), str(tmp_path))
        return [row.n_tokens for row in sorted(counts.collect())], len(
            pq.read_table(tmp_path)
        )

    assert run(BYTE_BPE, "a b c", "a b c", "d") == ([3, 3, 1], 2)
    assert run(BYTE_BPE, "a b c", "e f") == ([3, 2], 3)

    # Write deliberately wrong counts to verify that cache hits are not re-encoded.
    (cache_dir,) = tmp_path.iterdir()
    entries = pq.read_table(cache_dir)
    pq.write_table(
        entries.set_column(1, "n_tokens", pa.array([0] * 3)),
        cache_dir / "wrong.parquet",
    )
    assert run(BYTE_BPE, "a b c") == ([0], 6)

    # Each tokenizer has its own cache entries. This one ignores spacing, so both texts share one.
    assert run(WORD_BPE, "a b c", " a\n b  c ") == ([3, 3], 7)


@settings(deadline=None)
@given(
    st.integers(0, 1500),
    st.integers(0, 32),
    st.lists(st.integers(0, 2**32 - 1), max_size=40),
    st.sampled_from([1, 50, 90, 100]),
    st.randoms(use_true_random=False),
)
def test_patched_blocks_round_trip(length, bits, outliers, percentile, rng):
    values = np.random.default_rng(length).integers(
        0, 1 << bits, length, dtype=np.uint32
    )
    values = np.insert(values, [rng.randint(0, length) for _ in outliers], outliers)
    segment = patched_blocks.encode(values, percentile)
    start, stop = sorted(rng.randint(0, len(values)) for _ in range(2))
    assert patched_blocks.decode(segment).tolist() == values.tolist()
    assert (
        patched_blocks.decode(segment, start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 5000 + np.arange(512) % 8
    values[[3, 200]] = 49_000
    index = patched_blocks.read_block_index(patched_blocks.encode(values))
    assert index.tolist() == [(5000, 3, 0, 0), (5000, 3, 24, 2), (0, 0, 48, 2)]
    assert (
        patched_blocks.read_block_index(patched_blocks.encode(values, 100))["width"][0]
        == 16
    )
    with pytest.raises(ValueError):
        patched_blocks.decode(bytes(64))


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (i, generate_text(i, 300)) for i in range(60, 20, -1)
    ]
    path = str(tmp_path / "ids")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        encoder = Tokenizer.from_file(WORD_BPE)
        write_token_files(
            make_documents_df(spark, rows), path, encoder, end_id=2, segment_bytes=4000
        )
    assert len(list(Path(path).glob("*.parquet"))) > 3

    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert to_sorted_tuples(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    ) == to_sorted_tuples(
        [(i, [*reference_token_ids(WORD_BPE, text), 2]) for i, text in rows]
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in rows if i),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    rows_in_range = [row for row in actual if row.doc_id and 7 <= row.doc_id <= 33]
    assert to_sorted_tuples(
        read_token_files(spark, path, between=(7, 33))
    ) == to_sorted_tuples(rows_in_range)


def test_empty_input_produces_no_counts_or_token_ids(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    encoder = Tokenizer.from_file(WORD_BPE)
    assert count_tokens(empty_df, encoder, str(tmp_path / "cache")).isEmpty()
    write_token_files(empty_df, str(tmp_path / "ids"), encoder, end_id=2)
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()
