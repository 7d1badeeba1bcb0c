"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()

# Column names the operators use internally. Extra input columns with these names must not affect results.
CLASHING_COLUMNS = """document row node root leader first copies digest copy shard origin start words hashes
    score held_out fingerprint item size lines license host path rule verdict count""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with common stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "One"),
        (5, "Émile's ÜBER-café, naïve… 日本語 😀 <|endoftext|>  done.\n\n"),
        (6, generate_text(6, 30_000)),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (8, generate_text(7, 80)),
        (9, generate_text(9, 50)),
        (9, generate_text(10, 60)),
        (-3, generate_text(11, 40)),
        (None, generate_text(12, 40)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], id_column: str = "doc_id"
) -> DataFrame:
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


@cache
def library_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Convert rows to tuples, sorted by `repr` so the ordering is null-safe."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def brute_force_components(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum id in each row's connected component, using BFS over `has_edge(i, j)`."""
    min_id_by_node: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in min_id_by_node:
            component = [start]
            for node in component:
                component += [
                    j
                    for j in range(len(ids))
                    if has_edge(node, j) and j not in component
                ]
            min_id = min(
                (ids[node] for node in component if ids[node] is not None), default=None
            )
            min_id_by_node |= dict.fromkeys(component, min_id)
    return [min_id_by_node[node] for node in range(len(ids))]
