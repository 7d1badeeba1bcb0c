import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from macropanel.llm import packing
from macropanel.llm.arrays import lengths_to_offsets
from macropanel.llm.corpus import stored
from macropanel.llm.lexical_order import shuffle_into_shards, min_hashes
from macropanel.llm.packing import Bm25Index, pack_by_retrieval
from macropanel.llm.tokenizer import Tokenizer
from tests.llm.helpers import (
    PIECE_BPE,
    WORD_BPE,
    to_sorted_tuples,
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
)


def pack(spark, rows, name=WORD_BPE, **options):
    documents_df = make_documents_df(spark, rows)
    return pack_by_retrieval(
        documents_df, Tokenizer.from_file(name), 2, **options
    ).collect()


def group_by_sequence(chunks) -> list[list]:
    by_id = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == sum(
            previous.length for previous in by_id[chunk.sequence_id]
        )
        by_id[chunk.sequence_id].append(chunk)
    return list(by_id.values())


@pytest.mark.parametrize("shard_bytes, shards", [(1 << 20, 1), (60_000, 5)])
def test_packs_each_token_once_and_pads_only_at_end_of_shard(
    spark, shard_bytes, shards
):
    rows = make_edge_case_rows() + [(i, generate_text(i, i)) for i in range(20, 80)]
    chunks = pack(spark, rows, window=128, shard_bytes=shard_bytes)
    packed_tokens = Counter(
        (chunk.doc_id, chunk.doc_tokens, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    )
    encoded = [(i, [*reference_token_ids(WORD_BPE, text), 2]) for i, text in rows]
    assert packed_tokens == Counter(
        (i, len(ids), *entry) for i, ids in encoded for entry in enumerate(ids)
    )
    lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_by_sequence(chunks)
    ]
    assert max(lengths) == 128 and sum(length < 128 for length in lengths) <= shards
    assert to_sorted_tuples(
        pack(spark, rows[::-1], window=128, shard_bytes=shard_bytes)
    ) == to_sorted_tuples(chunks)


def test_sequences_group_documents_by_topic(spark):
    topics = [
        "star moon planet comet orbit",
        "bread salt egg flour oven",
        "ship sail sea port net",
    ]
    words = [topic.split() for topic in topics]
    rows = [(i, " ".join(np.roll(words[i % 3], i // 3)[:3])) for i in range(12)]
    sequences = group_by_sequence(pack(spark, rows, window=16))
    assert [{chunk.doc_id % 3 for chunk in sequence} for sequence in sequences] == [
        {0},
        {1},
        {2},
    ]


def test_retrieves_neighbour_sharing_only_lowest_weight_seed_term(spark):
    high_weight_text = " ".join(f"word{n}" for n in range(40))
    rows = [
        (0, f"{high_weight_text} {high_weight_text} star"),
        (1, "bread"),
        (2, high_weight_text),
        (3, "star"),
    ]
    rows += [(i, "salt") for i in range(4, 30)]
    (sequence,) = group_by_sequence(pack(spark, rows))
    assert [chunk.doc_id for chunk in sequence[:4]] == [0, 2, 3, 1]


def test_colocates_neighbours_when_shards_far_outnumber_documents_per_topic(spark):
    rng = random.Random(0)
    topics = [[f"t{topic}w{word}" for word in range(30)] for topic in range(200)]
    rows = [(i, " ".join(rng.sample(topics[i % 200], 26))) for i in range(800)]
    sequences = group_by_sequence(pack(spark, rows, window=4096, shard_bytes=4000))
    assert len({sequence[0].sequence_id >> 32 for sequence in sequences}) >= 40
    topic_counts = [
        Counter(chunk.doc_id % 200 for chunk in sequence) for sequence in sequences
    ]
    # Random assignment to 40 shards would colocate about 60 of the 800 with a same-topic document.
    assert (
        sum(count for counts in topic_counts for count in counts.values() if count > 1)
        > 600
    )


def test_min_hashes_depend_only_on_word_set():
    texts = ["red green blue", "BLUE  red\ngreen red", "one two three", "", None]
    keys = min_hashes(pa.array(texts)).tolist()
    assert keys[0] == keys[1] != keys[2] and keys[3:] == [0, 0]
    assert [min_hashes(pa.array([text], pa.string()))[0] for text in texts] == keys


def test_shards_are_ordered_and_balanced_when_half_the_texts_are_duplicates(spark):
    rows = [
        (i, generate_text(i, 10 + i % 90) if i % 2 else generate_text(0, 50))
        for i in range(2000)
    ]
    sharded = sorted(
        shuffle_into_shards(make_documents_df(spark, rows), 50_000).collect(),
        key=lambda r: r.place,
    )
    assert to_sorted_tuples([row[:2] for row in sharded]) == to_sorted_tuples(rows)
    assert all(row.stretch <= next_row.stretch for row, next_row in pairwise(sharded))
    sizes = np.bincount(
        [row.stretch for row in sharded], [len(row.text) for row in sharded]
    )
    assert len(sizes) > 10 and sizes.max() < 75_000


def test_heavily_duplicated_row_is_distributed_across_shards(spark, as_if_huge):
    duplicates_df = spark.range(600, numPartitions=30).selectExpr(
        "1 AS doc_id", "'the same line' AS text"
    )
    tokenizer = Tokenizer.from_file(WORD_BPE)
    chunks = pack_by_retrieval(
        duplicates_df, tokenizer, 2, window=8, shard_bytes=4000
    ).collect()
    assert sum(chunk.length for chunk in chunks) == 600 * 4
    assert (
        len({sequence[0].sequence_id >> 32 for sequence in group_by_sequence(chunks)})
        > 5
    )


def test_retrieves_by_token_when_word_boundaries_are_unknown(spark):
    assert (
        len(
            group_by_sequence(
                pack(spark, [(1, "one two"), (2, None), (3, "two")], PIECE_BPE)
            )
        )
        == 1
    )


def test_texts_are_shuffled_once(spark, capsys):
    documents_df = make_documents_df(spark, make_edge_case_rows())
    pack_by_retrieval(
        documents_df, Tokenizer.from_file(WORD_BPE), 2, shard_bytes=9000
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_finding_rare_terms_uses_one_python_worker_per_task(spark, capsys, monkeypatch):
    python_op_counts = {}

    def spy_stored(df, label):
        df.explain()
        python_op_counts[label] = len(
            re.findall("InArrow|EvalPython", capsys.readouterr().out)
        )
        return stored(df, label)

    monkeypatch.setattr(packing, "stored", spy_stored)
    pack(spark, [(1, "one two"), (2, "two three")], frequent_term_bytes=0)
    assert python_op_counts == {"terms": 1, "rare-terms": 1}


def test_splits_each_text_once_for_counting_and_once_for_packing(spark, tmp_path):
    log_path = tmp_path / "texts-cut"

    class SpyTokenizer(Tokenizer):
        def split(self, texts):
            with log_path.open("a") as log_file:
                log_file.write("." * len(texts))
            return Tokenizer.split(self, texts)

    documents_df = make_documents_df(
        spark, [(i, generate_text(i, 30)) for i in range(40)]
    )
    pack_by_retrieval(
        documents_df, SpyTokenizer.from_file(WORD_BPE), 2, frequent_term_bytes=0
    ).collect()
    assert len(log_path.read_text()) == 2 * 40


def test_output_is_independent_of_frequent_term_limit_and_bucket_size(
    spark, monkeypatch
):
    rows = make_edge_case_rows() + [(i, generate_text(i, i)) for i in range(20, 120)]
    expected = to_sorted_tuples(pack(spark, rows, window=512, shard_bytes=9000))
    monkeypatch.setattr(packing, "_TEXT_BYTES_PER_BUCKET", 10_000)
    for limit in (0, 30_000):
        chunks = pack(
            spark, rows, window=512, shard_bytes=9000, frequent_term_bytes=limit
        )
        assert to_sorted_tuples(chunks) == expected


def test_packs_null_and_empty_texts(spark):
    (sequence,) = group_by_sequence(pack(spark, [(1, None), (2, "")]))
    assert [(chunk.doc_id, chunk.length) for chunk in sequence] == [(1, 1), (2, 1)]


def test_counts_terms_when_document_term_product_exceeds_32_bits():
    num_docs = 70_000
    index = Bm25Index(np.append(np.arange(num_docs - 1), 7), np.arange(num_docs + 1))
    assert np.flatnonzero(index.scores(7)).tolist() == [7, num_docs - 1]


def test_empty_input_produces_no_chunks(spark):
    assert pack(spark, []) == []


def test_scores_match_bm25_formula():
    rng = np.random.default_rng(0)
    texts = [rng.integers(0, 30, size).tolist() for size in (12, 0, 40, 7, 25)]
    index = Bm25Index(
        np.array(sum(texts, [])), lengths_to_offsets([len(text) for text in texts])
    )
    mean_length = np.mean([len(text) for text in texts])

    def score_term(term, text):
        doc_freq = sum(term in other for other in texts)
        tf = text.count(term)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / mean_length))

    expected = [sum(score_term(term, text) for term in set(texts[0])) for text in texts]
    assert index.scores(0)[1:] == pytest.approx(expected[1:], rel=1e-6)


@pytest.mark.parametrize(
    "options", [{}, {"frequent_term_bytes": 0}, {"frequent_term_bytes": 900}]
)
def test_every_shard_ranks_by_global_corpus_statistics(spark, options):
    rng = random.Random(0)
    words = [first + second for first in "abcdefghijkl" for second in "mnopqrstuvwx"]
    texts = [
        rng.choices(words, range(1, 145), k=rng.randint(3, 40)) for _ in range(120)
    ]
    doc_freq = Counter(word for text in texts for word in set(text))
    mean_length = np.mean([len(text) for text in texts])

    def score_term(term, text):
        idf = math.log(1 + (len(texts) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
        tf = text.count(term)
        return idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(text) / mean_length))

    rows = list(enumerate(map(" ".join, texts)))
    sequences = group_by_sequence(pack(spark, rows, shard_bytes=3000, **options))
    assert len(sequences) > 3 and sum(map(len, sequences)) == len(rows)
    for sequence in sequences:
        seed, *neighbours = (texts[chunk.doc_id] for chunk in sequence)
        scores = [
            sum(score_term(term, text) for term in set(seed)) for text in neighbours
        ]
        assert scores == pytest.approx(sorted(scores, reverse=True), rel=1e-6)
