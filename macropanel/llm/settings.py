"""Production settings shared by the named queries and the corpus pipeline."""

from macropanel.llm.url_filter import Rule

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096

# With N folds, one in N documents is held out from training.
QUALITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

MIN_QUALITY = 0.3
MIN_COSINE = 0.93
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
