"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm.exact_dedup import find_exact_duplicates
from tillmark.llm.licenses import scan_licenses, standard_templates
from tillmark.llm.mixing import plan_mix
from tillmark.llm.near_dedup import Similarity, near_duplicates
from tillmark.llm.neighbours import nearest_neighbours
from tillmark.llm.packing import pack_documents
from tillmark.llm.pii import find_personal_data, fit_span_model, synthetic_examples
from tillmark.llm.quality import fit_quality_model, grade_documents
from tillmark.llm.queries import inputs
from tillmark.llm.queries.digests import piece_digests, span_digests
from tillmark.llm.queries.inputs import read_table
from tillmark.llm.reputation import classify_urls


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each ID divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to host reputation."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, inputs.read_page_outcomes(spark, data_dir), inputs.URL_RULES
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample per document, with source weights cycling through 5, 2, 1."""
    return plan_mix(read_table(spark, data_dir, "documents"), inputs.SOURCE_WEIGHTS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    documents = read_table(spark, data_dir, "documents")
    return piece_digests(
        pack_documents(documents, inputs.get_tokenizer_path(), inputs.PACKING)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest document ID in its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% similarity threshold on four-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(words=4)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document using a model trained on synthetic examples."""
    model = fit_span_model(synthetic_examples(spark))
    return span_digests(
        find_personal_data(read_table(spark, data_dir, "documents"), model)
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license texts and notices in the documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"), standard_templates())


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as junk, toxic or clean using a model trained on the labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, inputs.read_ratings(spark, data_dir))
    return grade_documents(documents, model, inputs.MIN_ACCEPTED_GRADE)
