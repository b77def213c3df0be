"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import tuples_to_df


def documents(
    spark: SparkSession, rows: Iterable[Sequence[Any]], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from `(doc_id, text[, source])` rows."""
    return tuples_to_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator generates."""
    return df.select("*", *(lit("own").alias(name) for name in (*names, "odd.`name")))


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random syllables, with almost no n-gram overlap between seeds."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vé",
        "on",
        "dri",
        "el",
        "pa",
        "nu",
    ]
    words, sentence_ended = [], True
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        word = word.capitalize() if sentence_ended else word
        sentence_ended = rng.random() < 0.1
        words.append(word + "." * sentence_ended)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(
    data_dir: str, table_name: str, *columns: str
) -> list[tuple[Any, ...]]:
    """Read the given columns of a sample table as a list of tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
