"""Detect benchmark contamination in documents using only built-in Spark functions.

1. *Fingerprinting.* Each item gets a window size just below the length of the shortest run of its
   words that could reach the similarity threshold, using the weights from step 3. A 64-bit SimHash
   is computed for the item's windows of that size and for strided document windows of all such
   sizes.
2. *Multi-index search* (Norouzi et al., 2012). A fingerprint consists of four 16-bit blocks. Two
   fingerprints within Hamming distance `r` differ by at most `r // 4` bits in some block, so items
   are indexed under every such variant of their blocks. Four lookups then find all fingerprints
   within the radius.
3. *Verification.* Each match aligns the item with a passage of equal length. Their similarity is
   the weighted fraction of the item's shingles that the passage contains. Shingles are weighted by
   inverse document frequency (IDF) across items, so a shared instruction does not count as a leak.

A leak that is one contiguous run of words is always detected. One with edits in the middle is
detected if some window stays within the radius, which is likely but not guaranteed. The documents
are never shuffled: the index is broadcast, in several bounded-size parts if necessary.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import literal_array
from macropanel.llm.corpus import (
    document_key,
    key_by_document,
    repartition_texts,
    stored,
    join_document_results,
)
from macropanel.operators.skew import Lookup
from macropanel.operators.windows import SplitWindow, position

_BLOCKS, _BLOCK_BITS = 4, 16
# Window sizes are multiples of the step. Long items use evenly spaced windows of the largest size.
_STEP = 4
_LARGEST_WINDOW = 64
_PLACES_IN_LONG_ITEM = 16
_SHORT_WORD_LENGTH = 3
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101
# Integer weights keep the similarity independent of summation order.
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak search settings. Each index part has at most `index_rows` rows of about 60 bytes."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    index_rows: int = 2_000_000

    def __post_init__(self):
        if self.shingle_words <= _STEP:
            raise ValueError(f"a shingle must have more than {_STEP} words")
        if not (0 < self.min_similarity <= 1 and self.radius >= 0):
            raise ValueError(
                "min_similarity must lie in (0, 1], and radius must not be negative"
            )

    @property
    def flips(self) -> list[int]:
        """XOR masks by which the closest block of two fingerprints within `radius` can differ."""
        return [
            sum(1 << bit for bit in bits)
            for count in range(self.radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), count)
        ]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Find the best passage for each document and leaked `benchmark` item (`item_id`, `text`).

    Returns `doc_id`, `item_id`, `similarity`, and the passage's `first_word` (zero-based) and
    `n_words`. Ties go to the earliest passage. Words are lowercased runs of letters and digits.
    Null or empty texts and items shorter than one shingle never match. Duplicate rows in either
    table count once, and null ids are preserved.
    """
    leaks = _find_best_matches(documents, benchmark, config)
    return leaks.select("document.doc_id", *leaks.drop("document").columns)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Flag benchmark contamination for every input row, including duplicates.

    Returns `doc_id`, `contaminated`, the number of leaked items (`n_items`), and the best
    `find_leaks` match as `item_id`, `similarity`, `first_word` and `n_words`. The match columns are
    null for clean documents. Ties go to the smallest `item_id`.
    """
    leak = F.struct("item_id", "similarity", "first_word", "n_words")
    best_match = F.min_by(leak, F.struct(-F.col("similarity"), leak)).alias("closest")
    leaks = _find_best_matches(documents, benchmark, config)
    results = leaks.groupBy("document").agg(F.count("*").alias("n_items"), best_match)
    return join_document_results(documents, results).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.*",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the rows with no `find_leaks` match, preserving all columns."""
    contaminated = stored(
        _find_best_matches(documents, benchmark, config).select("document").distinct(),
        "leaky",
    )
    return (
        Lookup(contaminated, ["document"])
        .join(key_by_document(documents), "left_anti")
        .select("row.*")
    )


def compute_window_fingerprints(
    texts: DataFrame, sizes: Sequence[int], stride: int
) -> DataFrame:
    """Compute `start`, `size` and a SimHash `fingerprint` for each sliding window over `hashes`.

    The 64 bit counters are packed into the bytes of eight longs, so one addition updates eight of
    them. Windows with the same start share counters, which accumulate one step at a time.
    """
    last_start = F.greatest(F.size("hashes") - min(sizes), F.lit(0))
    df = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
    )
    keep_cols, counters, mask = df.columns, ["0L"] * 8, f"{_LOW_BIT_OF_EACH_BYTE}L"
    for size in range(_STEP, max(sizes) + 1, _STEP):
        new_cols = {
            f"hash_{i}": f"get(hashes, start + {i})" for i in range(size - _STEP, size)
        }
        df = df.selectExpr(
            "*", *map("coalesce({}, 0L) AS {}".format, new_cols.values(), new_cols)
        )
        sums = [
            " + ".join(
                [
                    previous,
                    *(f"(shiftright({name}, {bit}) & {mask})" for name in new_cols),
                ]
            )
            for bit, previous in enumerate(counters)
        ]
        counters = [f"votes_{size}_{bit}" for bit in range(8)]
        df = df.selectExpr(*keep_cols, *map("{} AS {}".format, sums, counters))
        # With this bias, a counter reaches 64 exactly when over half of the hashes set its bit.
        bias = (63 - size // 2) * _LOW_BIT_OF_EACH_BYTE
        majority = " | ".join(
            f"shiftleft(shiftright({counter} + {bias}L, 6) & {mask}, {bit})"
            for bit, counter in enumerate(counters)
        )
        # Exploding one value splits the generated Java method. Huge methods are never JIT-compiled.
        df = df.selectExpr("*", f"explode(array({majority})) AS fingerprint_{size}")
        keep_cols = [*keep_cols, f"fingerprint_{size}"]

    fingerprints = F.posexplode(F.array(*(f"fingerprint_{size}" for size in sizes)))
    windows = df.select(
        *texts.columns, "start", fingerprints.alias("nth", "fingerprint")
    )
    sized = windows.withColumn("size", F.get(literal_array(sizes, "int"), "nth")).drop(
        "nth"
    )
    return sized.filter("start + size <= size(hashes)")


def join_within_radius(
    windows: DataFrame, index: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Join `windows` to all `index` windows of the same size within the Hamming radius.

    `index` is broadcast, so the caller must bound its size. A pair appears once per matching block.
    """
    variants = (
        index.withColumn("block", _explode_block_keys("item_size", "item_fingerprint"))
        .withColumn("flip", F.explode(literal_array(config.flips, "long")))
        .select(*index.columns, F.col("block").bitwiseXOR(F.col("flip")).alias("block"))
    )
    probes = windows.withColumn("block", _explode_block_keys("size", "fingerprint"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    return probes.join(F.broadcast(variants), "block").filter(distance <= config.radius)


def _find_best_matches(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = _prepare_benchmark_items(benchmark, config)
    weights = _compute_shingle_weights(items, config)
    index = _build_window_index(_add_window_sizes(items, weights, config), config)
    candidates = _find_candidate_passages(documents, index, config)
    shingles = _explode_distinct_shingles(F.col("words"), config.shingle_words)
    # Count the words before exploding, or Spark would copy the array into every shingle row.
    passages = candidates.withColumn("words", F.split("passage", " "))
    passages = passages.withColumn("n_words", F.size("words"))
    passage_shingles = passages.select(
        "document", "item", "first_word", "n_words", shingles
    )
    matched = Lookup(weights, ["item", "shingle"]).join(passage_shingles)
    scored = matched.groupBy(
        "document", "item", "item_id", "first_word", "n_words"
    ).agg((F.sum("weight") / F.max("item_weight")).alias("similarity"))
    passage = F.struct("similarity", "first_word", "n_words")
    sort_key = F.struct(-F.col("similarity"), "first_word", "n_words")
    return (
        scored.filter(F.col("similarity") >= config.min_similarity)
        .groupBy("document", "item", "item_id")
        .agg(F.min_by(passage, sort_key).alias("best"))
        .select("document", "item_id", "best.*")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Tokenize and deduplicate items, drop those shorter than a shingle, and add an `item` key."""
    distinct = benchmark.select("item_id", _extract_words(F.col("text"))).distinct()
    items = distinct.filter(F.size("words") >= config.shingle_words)
    return stored(items.withColumn("item", F.monotonically_increasing_id()), "items")


def _compute_min_run_lengths(
    items: DataFrame, weights: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Find the fewest consecutive `shingles` that cover `min_similarity` of each item's weight.

    A shingle repeated within a run counts each time, which can only make the run shorter.
    """
    exploded = F.posexplode(_build_shingles(F.col("words"), config.shingle_words))
    shingles = items.select("item", exploded.alias("at", "shingle"))
    shingles = Lookup(weights, ["item", "shingle"]).join(shingles)
    cumulative = shingles.selectExpr(
        "*", "sum(weight) OVER (PARTITION BY item ORDER BY at) AS reached"
    )
    min_weight = F.greatest(
        F.floor(F.col("item_weight") * config.min_similarity), F.lit(1)
    )
    # Each run start sets a target cumulative weight for its end. Sorted by that weight, each end
    # follows all starts whose target it meets, and the latest of them gives its shortest run.
    target_weight = F.col("reached") - F.col("weight") + min_weight
    start = F.struct(target_weight.alias("level"), F.lit(False).alias("is_end"))
    end = F.struct(F.col("reached").alias("level"), F.lit(True).alias("is_end"))
    bounds = cumulative.select("item", "at", F.inline(F.array(start, end)))
    last_start = F.expr(
        "max(if(is_end, NULL, at)) OVER (PARTITION BY item ORDER BY level, is_end)"
    )
    runs = bounds.withColumn("shingles", F.col("at") - last_start + 1).filter("is_end")
    return runs.groupBy("item").agg(F.min("shingles").alias("shingles"))


def _add_window_sizes(
    items: DataFrame, weights: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Add each item's window size, maximum stride and indexing period.

    Any run of words that meets the weight threshold must contain a strided window, wherever it
    starts. `_STEP` consecutive item windows are indexed per `period`, so one of them matches.
    """
    overlap = config.shingle_words - 1
    # Cap at the uniform-weight length: with weight at both ends, a leak may differ in between.
    uniform_length = F.floor((F.size("words") - overlap) * config.min_similarity)
    n_shingles = F.least("shingles", uniform_length)
    run_length = F.greatest(n_shingles, F.lit(1)) + overlap
    stride = F.least(run_length - _STEP, F.lit(_STEP))
    size = F.least(
        F.floor((run_length - stride) / _STEP) * _STEP, F.lit(_LARGEST_WINDOW)
    )
    spacing = F.floor((F.size("words") - size) / _PLACES_IN_LONG_ITEM)
    period = F.greatest(F.least(spacing, run_length - size - _STEP), F.lit(_STEP))
    sized = items.join(_compute_min_run_lengths(items, weights, config), "item").select(
        "item",
        "words",
        size.cast("int").alias("item_size"),
        stride.cast("int").alias("stride"),
        period.alias("period"),
    )
    return stored(sized, "sized-items")


def _build_window_index(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Fingerprint the item windows and assign each to an index `part`, ordered by window size."""
    sizes = sorted(items.agg(F.collect_set("item_size")).first()[0]) or [_STEP]
    hashed = items.select(
        "item", "item_size", "stride", "period", _hash_words(F.col("words"))
    )
    windows = compute_window_fingerprints(hashed, sizes, stride=1)
    entries = windows.filter(
        f"size = item_size AND start % period < {_STEP}"
    ).selectExpr(
        "item",
        "item_size",
        "stride",
        "size(hashes) AS item_words",
        "start AS item_start",
        "fingerprint AS item_fingerprint",
    )
    entries = stored(entries, "item-windows")
    by_size = SplitWindow.fitted_to(
        entries, [], F.col("item_size"), ["item", "item_start"]
    )
    part_size = max(config.index_rows // (_BLOCKS * len(config.flips)), 1)
    numbered = by_size.apply(entries, part=position())
    return stored(
        numbered.withColumn("part", F.expr(f"(part - 1) DIV {part_size}")), "index"
    )


def _find_candidate_passages(
    documents: DataFrame, index: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the distinct item-length passages aligned with an `item` by a fingerprint match."""
    texts = repartition_texts(documents).select(
        document_key(), _extract_words(F.col("text"))
    )
    texts = texts.select("*", _hash_words(F.col("words")))
    aligned_start = F.col("start") - F.col("item_start")
    first_word = F.greatest(aligned_start, F.lit(0))
    words = F.slice(
        "words", first_word + 1, aligned_start + F.col("item_words") - first_word
    )
    passage = first_word.alias("first_word"), F.array_join(words, " ").alias("passage")

    def search_part(part: int, sizes: list[int], stride: int) -> DataFrame:
        index_part = index.filter(F.col("part") == part).drop("part", "stride")
        matches = join_within_radius(
            compute_window_fingerprints(texts, sorted(sizes), stride),
            index_part,
            config,
        )
        # Materialize the matches so that only one index part is broadcast at a time.
        return stored(
            matches.select("document", "item", *passage).distinct(), "candidates"
        )

    parts = (
        index.groupBy("part").agg(F.collect_set("item_size"), F.min("stride")).collect()
    )
    part_results = (search_part(*part) for part in parts or [(0, [_STEP], _STEP)])
    return reduce(DataFrame.union, part_results).distinct()


def _compute_shingle_weights(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each item's shingles with their IDF weights and the item's total weight."""
    shingles = items.select(
        "item",
        "item_id",
        _explode_distinct_shingles(F.col("words"), config.shingle_words),
    )
    idf = F.round(_WEIGHT_SCALE * F.log1p(items.count() / F.count("*"))).cast("long")
    weights = shingles.groupBy("shingle").agg(idf.alias("weight"))
    weighted = Lookup(weights, ["shingle"]).join(shingles)
    item_weight = F.expr("sum(weight) OVER (PARTITION BY item)")
    return stored(weighted.withColumn("item_weight", item_weight), "item-shingles")


def _extract_words(text: Column) -> Column:
    lowered = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0).alias("words")


def _hash_words(words: Column) -> Column:
    """Hash each word. Short words are common, so they are hashed together with the next word."""

    def hash_word(word: Column, index: Column) -> Column:
        is_short = F.octet_length(word) <= _SHORT_WORD_LENGTH
        return F.xxhash64(word, F.when(is_short, F.get(words, index + 1)))

    return F.transform(words, hash_word).alias("hashes")


def _build_shingles(words: Column, length: int) -> Column:
    """Build the ordered array of shingles (word n-grams) from an array of words."""
    starts = F.when(
        F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1)
    )
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, length), " ")
    )


def _explode_distinct_shingles(words: Column, length: int) -> Column:
    """Explode an array of words into one row per distinct `shingle`."""
    return F.explode(F.array_distinct(_build_shingles(words, length))).alias("shingle")


def _explode_block_keys(size_col: str, fingerprint_col: str) -> Column:
    """Emit one join key per fingerprint block, packing the window size, block index and bits."""
    keys = (
        f"shiftleft({size_col} * {_BLOCKS}L + {block}, {_BLOCK_BITS})"
        f" | (shiftright({fingerprint_col}, {block * _BLOCK_BITS}) & {(1 << _BLOCK_BITS) - 1})"
        for block in range(_BLOCKS)
    )
    return F.expr(f"explode(array({', '.join(keys)}))")
