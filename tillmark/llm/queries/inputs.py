"""Corpus table readers and settings for the built-in queries."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, when

from tillmark.llm.mixing import cyclic_weights
from tillmark.llm.packing import PackingConfig
from tillmark.llm.urls import UrlRule, extract_path
from tillmark.operators.joins import salted_join
from tillmark.sources.files import fingerprint
from tillmark.sources.tables import input_path

JUNK, TOXIC, CLEAN = 0, 1, 2
# The quality filter rejects junk. Well-formed but toxic text is kept and flagged by its grade.
MIN_ACCEPTED_GRADE = TOXIC

WEIGHT_CYCLE = (5, 2, 1)
SOURCE_WEIGHTS = cyclic_weights(WEIGHT_CYCLE)
PACKING = PackingConfig(end_id=1, length=2048)
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages`, `embeddings` or `conversations` table."""
    return spark.read.parquet(input_path(data_dir, name))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels as `doc_id` and an ordinal `grade`, which is null if a required label is null."""
    toxicity_grade = when(col("toxic") == 0, CLEAN).when(col("toxic") != 0, TOXIC)
    grade = when(col("quality") == 0, JUNK).when(col("quality") != 0, toxicity_grade)
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def read_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pages to ratings on the document ID ending the URL path and return `url` and `bad`."""
    id_str = regexp_extract(extract_path(col("url")), r"/([0-9]+)(?:\.html|/)?$", 1)
    doc_id = id_str.try_cast("long").alias("doc_id")
    pages = read_table(spark, data_dir, "pages").select("url", doc_id)
    ratings_by_doc = read_ratings(spark, data_dir).groupBy("doc_id")
    outcomes = ratings_by_doc.agg((F.min("grade") < CLEAN).alias("bad"))
    return salted_join(pages.dropna(), outcomes, ["doc_id"], "inner").select(
        "url", "bad"
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the packing tokenizer's path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def compute_input_signature(spark: SparkSession, data_dir: str) -> str:
    """Return a signature for detecting changes to the document and label files or the settings."""
    file_sigs = [
        fingerprint(spark, input_path(data_dir, name))
        for name in ("documents", "labels")
    ]
    return repr(
        [*file_sigs, MIN_ACCEPTED_GRADE, WEIGHT_CYCLE, PACKING, get_tokenizer_path()]
    )
