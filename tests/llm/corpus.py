"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "one two",
    "12 34 !!!",
    "ÉCOLE école İstanbul ΟΔΟΣ \N{KELVIN SIGN}elvin",
    "no\N{NO-BREAK SPACE}break thin\N{THIN SPACE}wide\N{IDEOGRAPHIC SPACE} \x00 nul \x1c sep",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} 😀😀 中文没有空格",
    "x" * 5000,
    "la " * 700,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "words position count keys node split cut spans shard slot size added prediction root contaminated place row"


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 400
) -> list[str]:
    """Sample words from a skewed distribution in which a few words are very frequent."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"e{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def join_with_random_whitespace(rng: random.Random, words: list[str]) -> str:
    """Join words, appending a random whitespace separator to each."""
    return "".join(
        word + rng.choice([" "] * 8 + ["\n", "\t ", "\r\n"]) for word in words
    )


def create_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions. IDs are sequential from 0 unless ``ids`` is given."""
    ids = list(range(len(texts))) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. Operators must tolerate and preserve them."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS.split()})


def find_python_plan_nodes(df: DataFrame) -> list[str]:
    """Return the physical plan lines for nodes that execute Python."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        line
        for line in plan.splitlines()
        if any(marker in line for marker in ("Python", "InArrow", "InPandas"))
    ]
