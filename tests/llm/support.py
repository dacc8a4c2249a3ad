"""Small synthetic corpora and helpers for the LLM tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "the and ing er on re st ou wh th ly".split(),
    "de": "sch ung ein keit ver ich au ß ü der ge".split(),
    "ru": "ов ст на ко ре пр ени ть ый го".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row key node group document place score predicted kept best matches spans ids tokens shard topic start "
    "sections content payload original script norm quality features kinds value"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\v\f\r"),
    (9004, "One"),
    (9005, "one  TWO"),
    (9006, "ONE\ttwo"),
    (9007, "naïve café 東京 😀 é İ ǅ x y \0 <|endoftext|> it's 12"),
    (9008, "12 34 !?"),
    (9009, generate_text(9009, 120_000)),
    (9010, "x" * 70_000),
    (9011, generate_text(9011, 80)),
    (9011, generate_text(9011, 80)),
    (9012, generate_text(9012, 60)),
    (9012, generate_text(9013, 60)),
    (None, generate_text(9014, 70)),
    (None, None),
    (-5, generate_text(9015, 55)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, lang]) rows, with extra columns to catch name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect(config={"threads": "2"}) as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
