"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the document schema. Null text is treated as empty and dropped by the
first stage. The second stage drops null IDs and keeps one row per ID. Extra columns are passed
through regardless of their names, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--stages FOLDER]
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from tillmark import build_session
from tillmark.llm.exact_dedup import drop_exact_duplicates
from tillmark.llm.mixing import apply_mix, plan_mix
from tillmark.llm.near_dedup import drop_near_duplicates
from tillmark.llm.packing import pack_documents
from tillmark.llm.quality import drop_low_quality, fit_quality_model
from tillmark.llm.queries import inputs
from tillmark.llm.stages import run_checkpointed_stages, with_memory_release
from tillmark.workspace import materialize_table


@with_memory_release
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and blank documents, using a model fitted to the labels in `sf_dir`."""
    model = fit_quality_model(docs, inputs.read_ratings(spark, sf_dir))
    return drop_low_quality(docs, model, inputs.MIN_ACCEPTED_GRADE)


@with_memory_release
def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text with whitespace runs collapsed, keeping the first document per group."""
    return drop_exact_duplicates(docs)


@with_memory_release
def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs)


@with_memory_release
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their original ID."""
    return apply_mix(docs, plan_mix(docs, inputs.SOURCE_WEIGHTS))


@with_memory_release
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and split it into pieces of 2048-token sequences."""
    return pack_documents(docs, inputs.get_tokenizer_path(), inputs.PACKING)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_fuzzy),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = inputs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def resume(spark: SparkSession, sf_dir: str, checkpoint_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage and resume from the last completed one.

    Changing the input files or settings invalidates the checkpoints. Code changes do not, so use
    a new `checkpoint_dir` after changing the code.
    """
    docs = inputs.read_table(spark, sf_dir, "documents")
    signature = inputs.compute_input_signature(spark, sf_dir)
    return run_checkpointed_stages(docs, STAGES, sf_dir, checkpoint_dir, signature)[
        "packing"
    ]


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--stages", help="folder that keeps each stage, so that a rerun resumes"
    )
    args = parser.parse_args(argv)
    spark, data_dir = build_session(), args.data
    pieces_df = (
        resume(spark, data_dir, args.stages) if args.stages else run(spark, data_dir)
    )
    pieces_df.write.parquet(args.output)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    main()
