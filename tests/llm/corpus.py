"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pharmalake.sources.constants import constant_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "sk ø fj or ne ha gr un vi ke".split(),
    "south": "ma ni ló pe ra to qui ña do se".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "12 345",
    "nul\x00inside and\u00a0no-break\u2003spaces\x85too",
    "😀 你好 Ünï ΟΔΟΣ J\u030c e\u0301 İ",
    "back\\slash $1 \r\n line\u2028end",
    "w" * 20_000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession,
    texts: list,
    langs: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    nulls = [None] * len(texts)
    records = zip(texts, langs or nulls, sources or nulls, strict=True)
    rows = [
        (doc_id, *values, len(values[0] or "")) for doc_id, values in enumerate(records)
    ]
    return constant_rows(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("extra")))


def with_null_id(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumn("doc_id", lit(None).cast("long"))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
