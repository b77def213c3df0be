"""Compact fingerprints of large results, for comparing runs without storing the texts again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    flatten,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillmark.llm.chat import extract_loss_text, parse_turns
from tillmark.llm.pii.generators import STRICT_GENERATORS


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted `conversations` and return counts and hashes of their turns and loss text.

    Unlike formatting, hashing requires a conversation's full text in one row. Only conversations
    that were split into segments are shuffled to reassemble it.
    """
    formatted = col("formatted")
    turns = transform(
        parse_turns(formatted),
        lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
    )
    part = struct(
        "segment",
        turns.alias("turns"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss"),
        length(formatted).alias("chars"),
    )
    unsplit = conversations.where("segment IS NULL").select(
        "conv_id", array(part).alias("parts")
    )
    grouped_segments = conversations.where("segment IS NOT NULL").groupBy("conv_id")
    all_turns = flatten("parts.turns")
    loss_text = array_join("parts.loss", "")
    return unsplit.union(grouped_segments.agg(sort_array(collect_list(part)))).select(
        "conv_id",
        size(all_turns).cast("long").alias("n_turns"),
        sha2(array_join(all_turns, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        expr(
            "aggregate(parts.chars, 0L, (total, chars) -> total + chars) AS formatted_chars"
        ),
    )


def span_digests(detections: DataFrame) -> DataFrame:
    """Return each document's strict span counts and hash, plus all its spans as a string."""

    def serialize(spans: Column) -> Column:
        parts = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return detections.select(
        "doc_id",
        *(count_spans(gen.kind).alias(f"n_{gen.kind}") for gen in STRICT_GENERATORS),
        sha2(serialize(F.filter("spans", lambda span: span["strict"])), 256).alias(
            "base_sha256"
        ),
        serialize(col("spans")).alias("spans"),
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the token IDs of packed `pieces` with a CRC32 checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )
