"""Small test corpora. All texts, words, insults and languages are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.llm.corpus import SCHEMAS
from tests.rows import make_arrow_table, make_dataframe

SYLLABLES = {
    "north": ("ka", "lo", "mi", "ru", "sen", "ta", "vo", "ni"),
    "south": ("bré", "zu", "qua", "dré", "phi", "gou", "xé", "ja"),
    "east": ("да", "ло", "ми", "ру", "сен", "та", "во", "ни"),
}
INSULTS = ("grobnak", "snarfle", "dribbet", "wugwort")

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "row",
    "key",
    "digest",
    "identity",
    "count",
    "label",
    "score",
    "predicted",
    "lang_pred",
    "accepted",
    "fingerprint",
    "root",
    "keep_id",
    "group_size",
    "shard",
    "slot",
    "rank",
    "cell",
    "ids",
    "start",
    "position",
    "row_id",
    "host",
    "verdict",
    "query_id",
    "_place",
    "_range",
    "_key",
)


def generate_text(seed: int, num_words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def add_insults(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for insult in rng.sample(INSULTS, 2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Three SHORT words"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(6)),
    (8, generate_text(8, 30_000)),
    (
        9,
        "Ünï  cödé\u00a0 \u3000 e\u0301 ΣΑΣ 漢字 🏃‍♀️ \x00 it's 1,234.5!\r\n\n end.  ",
    ),
    (10, "<|endoftext|> a▁mark </s> 12345 ... !!!"),
    (-(2**63), generate_text(11)),
    (2**63 - 1, generate_text(12)),
    (None, generate_text(13)),
]


def documents(spark: SparkSession, rows=()) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows spread across several partitions."""
    return make_dataframe(spark, "doc_id bigint, text string", rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in (*CLASHING_NAMES, "a.b c")})


def write_corpus(corpus_dir: Path, **tables) -> str:
    """Write the corpus tables to `corpus_dir` and return its path; omitted tables are empty."""
    for name in ("documents", "labels", "pages"):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], tables.get(name, [])),
            corpus_dir / f"{name}.parquet",
        )
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    vectors = [dict(zip(schema.names, row)) for row in tables.get("embeddings", [])]
    pq.write_table(
        pa.Table.from_pylist(vectors, schema), corpus_dir / "embeddings.parquet"
    )
    return str(corpus_dir)


def read_stored_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
