"""URL classification by explicit rules, falling back to naive Bayes over host and path words."""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import stored
from macropanel.llm.segmentation import Segmenter
from macropanel.operators.skew import Lookup

# Keywords of adult, gambling, pharma and spam sites, used as weak labels for unlabelled URLs.
BLOCK_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escorts",
    "gambling",
    "jackpot",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

WORD_COLUMNS = ("host_words", "path_words")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Every run of digits is normalized to this token.
_NUMBER_TOKEN = "0"


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    segmenter: Segmenter,
    examples: DataFrame | None = None,
    block_words: Sequence[str] = BLOCK_WORDS,
) -> DataFrame:
    """Classify each row's `url` with a `verdict` of allow or block.

    Returns `page_id`, `host`, `path`, the applied `rule` if any, `verdict`, the classifier's
    `block_probability`, and its `host_words` and `path_words` features. The longest matching rule
    takes precedence; ties go to the longer host, then to block. If no rule matches, a URL is
    blocked when its probability exceeds 0.5.

    The classifier is trained on `examples` (`url`, `blocked`). Without them it is trained on all
    pages, labelling URLs that contain any of the `block_words` as blocked, so it also learns
    co-occurring words. A null URL, or one without "://", has an empty host and path, and gets the
    prior of the blocked class as its probability. Duplicate rows are preserved.
    """
    urls = _segment_urls(pages, segmenter, "page_id")
    if examples is None:
        has_block_word = F.arrays_overlap(
            "words", F.lit(list(block_words)).cast("array<string>")
        )
        labelled = urls.withColumn("blocked", has_block_word)
    else:
        labelled = _segment_urls(examples, segmenter, "blocked")
    scored = NaiveBayes.fit(labelled, F.col("blocked")).predict(
        urls, "block_probability"
    )

    matched_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    ):
        decision = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = F.when(
            rule.fits(F.col("host"), F.col("path")), decision
        ).otherwise(matched_rule)
    predicted_verdict = F.when(F.col("block_probability") > 0.5, "block").otherwise(
        "allow"
    )
    return scored.withColumn("ruling", matched_rule).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        F.coalesce("ruling.verdict", predicted_verdict).alias("verdict"),
        "block_probability",
        *WORD_COLUMNS,
    )


def extract_visible_text(html: Column) -> Column:
    """Strip HTML tags and entities to produce input text for a `Segmenter`."""
    return F.regexp_replace(html, r"<[^<>]*+>|&#?\w++;", " ")


@dataclass(frozen=True)
class NaiveBayes:
    """A multinomial naive Bayes model: the log-`odds` of each `word`, and the prior log-odds."""

    word_odds: Lookup
    prior_odds: float

    @classmethod
    def fit(cls, df: DataFrame, label: Column) -> NaiveBayes:
        """Fit the model on the `words` of all rows whose boolean `label` is not null.

        Each word's smoothing pseudocount of one is split in proportion to class size, so an unseen
        word is neutral instead of favouring the minority class.
        """
        class_filters = (label, ~label)
        word_totals = (
            F.zeroifnull(F.sum(F.when(in_class, F.size("words"))))
            for in_class in class_filters
        )
        positive_rows, negative_rows, positive_words, negative_words = df.agg(
            *map(F.count_if, class_filters), *word_totals
        ).first()
        positive_share = (positive_words + 1) / (positive_words + negative_words + 2)
        log_odds = F.log1p(F.count_if(label) / positive_share) - F.log1p(
            F.count_if(~label) / (1 - positive_share)
        )
        words = df.withColumn("word", F.explode("words"))
        word_odds = words.groupBy("word").agg(log_odds.alias("odds"))
        prior_odds = math.log((positive_rows + 1) / (negative_rows + 1))
        return cls(Lookup(stored(word_odds, "word-odds"), ["word"]), prior_odds)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability to `df`, which needs `words` and a unique `row`."""
        matched_words = self.word_odds.join(
            df.select("row", F.explode("words").alias("word"))
        )
        row_odds = matched_words.groupBy("row").agg(F.sum("odds").alias("odds"))
        probability = 1 / (1 + F.exp(-F.zeroifnull("odds") - self.prior_odds))
        return (
            df.join(row_odds, "row", "left")
            .withColumn(output_col, probability)
            .drop("odds")
        )


def _segment_urls(
    urls: DataFrame, segmenter: Segmenter, passthrough_col: str
) -> DataFrame:
    """Return each URL's `row` id, `host` and `path`, the words of each, and all its `words`."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    row_id = F.monotonically_increasing_id().alias("row")
    parsed = stored(
        urls.select(passthrough_col, host.alias("host"), path.alias("path"), row_id),
        "urls",
    )

    parts = F.posexplode(
        F.array(_tokenize_url_part("host"), _tokenize_url_part("path"))
    ).alias("part", "names")
    tokens = parsed.select("row", parts).selectExpr(
        "row", "part", "posexplode(names) (nth, name)"
    )
    segmented_tokens = Lookup(segmenter.split(tokens), ["name"]).join(tokens)

    def collect_words(part: int) -> Column:
        part_words = F.collect_list(
            F.when(F.col("part") == part, F.struct("nth", "words"))
        )
        return F.flatten(F.sort_array(part_words)["words"]).alias(WORD_COLUMNS[part])

    words_by_row = segmented_tokens.groupBy("row").agg(
        collect_words(0), collect_words(1)
    )
    words_or_empty = {name: F.coalesce(name, F.array()) for name in WORD_COLUMNS}
    segmented_urls = stored(
        parsed.join(words_by_row, "row", "left").withColumns(words_or_empty),
        "segmented-urls",
    )
    return segmented_urls.withColumn("words", F.concat(*WORD_COLUMNS))


def _tokenize_url_part(part: str) -> Column:
    """Split a percent-encoded host or path into lowercase letter runs and number tokens."""
    decoded = F.lower(F.coalesce(F.try_url_decode(part), part))
    return F.regexp_extract_all(
        F.regexp_replace(decoded, r"\d+", _NUMBER_TOKEN), F.lit(r"\p{L}+|\d"), 0
    )
