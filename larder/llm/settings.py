"""Production parameters shared by the named queries and the corpus pipeline."""

from __future__ import annotations

from larder.llm.url_filter import ALLOW, BLOCK, Rule

# Vocabulary files, resolved relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
TOKEN_FILE_VOCABULARY = "byte_bpe_50k.json"

EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

NUM_SHARDS = 8

NUM_NEIGHBOURS = 10
QUERY_SAMPLE_MODULUS = 100

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
