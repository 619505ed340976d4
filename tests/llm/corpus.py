"""Test corpora and helpers. All text is synthetic, including the insults."""

from __future__ import annotations

import random
import re
import uuid
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.support import spark_conf

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
FUNCTION_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und den von zu das mit".split(),
}
INSULTS = ("blockhead", "nincompoop", "dunderpate")

# With zero open cost, no table qualifies for single-task execution, but small tables are still broadcast.
ZERO_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "0"}

# Names that collide with operator output or temporary columns, or that need special handling (quoting, case).
COLLIDING_COLUMNS = (
    "score rank count digest words size shard length host kept piece features row_key copies n_tokens "
    "_cell _salt _key _carried_0 a.b `q` TEXT"
).split()

_VOCABULARY = [
    "".join(parts)
    for parts in product("ka lo mi né pu ra si tü vo ze".split(), repeat=3)
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    words = [
        rng.choice(FUNCTION_WORDS[lang] if rng.random() < 0.4 else _VOCABULARY)
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]).capitalize() + "."
        for start in range(0, n_words, 15)
    )


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split(" ")
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and a duplicate ID.

    All non-null IDs are negative.
    """
    long_text = generate_text(random.Random(0), 60_000)
    return [
        (-1, None, "en", "web"),
        (-2, "", None, "web"),
        (-3, " \t\n\x0b\x0c\r ", "en", None),
        (-4, long_text, "en", "books"),
        (-5, "one\x00word\xa0only\U0001f600", "xx", "é"),
        (-6, "a row that comes twice", "en", "web"),
        (-6, "a row that comes twice", "en", "web"),
        (-6, "another text under the same id", "en", "web"),
        (None, "a text without an id", None, None),
        (None, None, None, None),
    ]


def write_rows(
    path: Path, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> str:
    """Write ``rows`` to a Parquet file and return its path. Omitted trailing values are written as null."""
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def stored(
    spark: SparkSession,
    folder: Path,
    rows: Iterable[tuple],
    schema: pa.Schema = DOCUMENT_SCHEMA,
) -> DataFrame:
    return spark.read.parquet(
        write_rows(folder / f"{uuid.uuid4().hex}.parquet", rows, schema)
    )


def add_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each of ``COLLIDING_COLUMNS`` with its own name as the value."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def max_rows_per_task(df: DataFrame, required_column: str) -> int:
    """Return the largest row count of any task.

    ``required_column`` is aggregated so the optimiser does not prune the steps that produce it.
    """
    with spark_conf(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return max(
            row[1]
            for row in df.groupBy(spark_partition_id())
            .agg(count("*"), F.max(required_column))
            .collect()
        )


def assert_colliding_columns_preserved(
    rows: list[dict], *overwritten_columns: str
) -> None:
    for row in rows:
        assert [name for name in COLLIDING_COLUMNS if row[name] != name] == [
            name for name in COLLIDING_COLUMNS if name in overwritten_columns
        ]
