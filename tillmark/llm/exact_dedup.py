"""Exact deduplication using an exchange of Golomb-coded fingerprints.

1. Each input partition (a sender) sorts short fingerprints of its texts and sends each range of them
   to the partition responsible for that range (its owner). With Golomb coding this costs a few
   bytes per document.
2. Each owner responds to every sender with a bitmap of the fingerprints that others also sent.
3. Each input partition rescans its texts alongside these responses. A text with a unique
   fingerprint is unique and is never shuffled. Only duplicate candidates are shuffled, once per
   partition, for a byte-wise comparison. With very many partitions the comparison runs as a tree
   aggregation, so that no task receives every copy of a text.

This module uses RDDs because a DataFrame join with the responses would shuffle all texts, whereas
zipping RDD partitions leaves them in place. Like Spark's own fault recovery, this requires a
partition to contain the same rows each time it is computed, in any order. A checksum fails the job
if it does not.
"""

import hashlib
import itertools
import math
import pickle
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, explode, expr, lower, shiftright, when

from tillmark.limits import Limit
from tillmark.llm import golomb
from tillmark.llm.expressions import text_bytes
from tillmark.llm.frames import select_with_doc_id, filter_kept_documents
from tillmark.workspace import materialize_table

# Maximum number of partitions whose copies of a text are compared in a single task.
MAX_COPIES_PER_TASK = Limit("spark.tillmark.maxCopiesPerTask", 1000)

_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACES = re.compile(b"  +")

_FINGERPRINTS_PER_OWNER = 2_000_000
# Bytes of duplicate candidates that a task buffers before flushing.
_CANDIDATE_BYTES = 16 << 20
# A bundle id is the partition id followed by a counter of this many bits.
_BUNDLE_BITS = 36

_MESSAGES_SCHEMA = "owner int, sender int, size int, coded binary"
_INBOX_SCHEMA = "sender int, owner int, content binary"
_BUNDLES_SCHEMA = "bundle long, doc_ids array<long>, digest binary, text binary"

Message = tuple[int, int, int, bytes]
# Partition id, row count, outgoing messages, fingerprints duplicated within the partition, and
# checksum (the sum of all its fingerprints).
Outbox = tuple[int, int, list[Message], np.ndarray, int]


def find_exact_duplicates(
    documents: DataFrame, false_alarm_bits: int = 10
) -> DataFrame:
    """Group `documents` (doc_id, text) whose texts are identical after collapsing whitespace.

    For each row, returns `doc_id`, `keep_id` (the smallest id in its group), `group_size`, `kept`
    and `text_sha256`, the digest of the text with each run of ASCII whitespace collapsed to a space.
    About one in 2 ** `false_alarm_bits` unique texts is a false positive and is shuffled
    unnecessarily; this does not affect the results.

    Null text is treated as empty, and long texts are never truncated. Rows with a null id are
    dropped. Duplicate rows are each counted and returned. Other columns are ignored, and empty input
    produces empty output.
    """
    bundles_df = _group_within_partitions(
        select_with_doc_id(documents, text_bytes()), false_alarm_bits
    )
    min_id = array_min("doc_ids")
    size = F.size("doc_ids").cast("long")
    unique_df = bundles_df.where(col("text").isNull())
    unique_df = unique_df.select(
        "doc_ids", "digest", min_id.alias("keep_id"), size.alias("group_size")
    )

    candidates_df = bundles_df.where(col("text").isNotNull())
    sender = shiftright("bundle", _BUNDLE_BITS)
    [(max_sender,)] = bundles_df.agg(F.max(sender)).collect()
    partial_groups_df = candidates_df.withColumns(
        {"sender": sender, "keep_id": min_id, "group_size": size}
    )
    verified_df = candidates_df.join(
        _verify_duplicate_groups(partial_groups_df, max_sender or 0), "bundle"
    ).select(unique_df.columns)
    exploded_df = unique_df.union(verified_df).withColumn("doc_id", explode("doc_ids"))
    return exploded_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the `documents` kept by `find_exact_duplicates`, one row per id, with all columns."""
    return filter_kept_documents(documents, find_exact_duplicates(documents))


def _group_within_partitions(texts_df: DataFrame, false_alarm_bits: int) -> DataFrame:
    """Bundle ids that share a text within a partition. Only duplicate candidates retain the text."""
    spark = texts_df.sparkSession
    if not (num_rows := texts_df.count()):
        return spark.createDataFrame([], _BUNDLES_SCHEMA)
    num_owners = max(
        math.ceil(num_rows / _FINGERPRINTS_PER_OWNER),
        spark.sparkContext.defaultParallelism,
    )
    exchange = _FingerprintExchange(
        num_owners, min(num_rows << false_alarm_bits, 1 << 62) // num_owners + 1
    )
    hashed_rdd = texts_df.rdd.map(_normalise_and_hash)
    outboxes_rdd = hashed_rdd.mapPartitionsWithIndex(exchange.send).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        metadata_rdd = _exchange_fingerprints(
            spark, outboxes_rdd, num_owners
        ).mapPartitions(exchange.notices)
        bundles_rdd = hashed_rdd.zip(metadata_rdd).mapPartitionsWithIndex(
            exchange.bundle
        )
        return materialize_table(
            spark.createDataFrame(bundles_rdd, _BUNDLES_SCHEMA, verifySchema=False)
        )
    finally:
        outboxes_rdd.unpersist()


def _verify_duplicate_groups(
    partial_groups_df: DataFrame, max_sender: int
) -> DataFrame:
    """Return each bundle's minimum `keep_id` and total `group_size` over byte-identical texts.

    Runs as a tree aggregation: adjacent senders are merged first, then treated as a single sender.
    """
    fan_in = max(MAX_COPIES_PER_TASK.of(partial_groups_df), 2)
    text_window = Window.partitionBy("sender", "digest", "text")
    leader = F.min("bundle").over(text_window)
    merged_df = partial_groups_df.withColumn(
        "sender", expr(f"sender DIV {fan_in}")
    ).select(
        "bundle",
        "sender",
        "digest",
        leader.alias("leader"),
        when(col("bundle") == leader, col("text")).alias("text"),
        F.min("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
    )
    if max_sender < fan_in:
        return merged_df.select("bundle", "keep_id", "group_size")
    merged_df = materialize_table(merged_df)
    leaders_df = _verify_duplicate_groups(
        merged_df.where("bundle = leader"), max_sender // fan_in
    )
    members_df = merged_df.select("leader", "bundle")
    return members_df.join(
        leaders_df.withColumnRenamed("bundle", "leader"), "leader"
    ).drop("leader")


def _normalise_and_hash(row: Row) -> tuple[int, bytes, bytes]:
    text = _SPACES.sub(b" ", bytes(row.text).translate(_TO_SPACE))
    return row.doc_id, hashlib.sha256(text).digest(), text


def _exchange_fingerprints(
    spark: SparkSession, outboxes_rdd: RDD, num_owners: int
) -> RDD:
    """Shuffle fingerprints to their owners and route the duplicate bitmaps back to the senders.

    Each sender also receives its own outbox, with a null `owner`, to decode the bitmaps.
    """
    messages_df = spark.createDataFrame(
        outboxes_rdd.flatMap(lambda outbox: outbox[2]), _MESSAGES_SCHEMA
    )
    bitmaps_rdd = messages_df.repartitionById(num_owners, "owner").rdd.mapPartitions(
        _build_duplicate_bitmaps
    )
    sender_state_rdd = outboxes_rdd.map(
        lambda outbox: (outbox[0], None, pickle.dumps(outbox))
    )
    inbox_df = spark.createDataFrame(bitmaps_rdd, _INBOX_SCHEMA).union(
        spark.createDataFrame(sender_state_rdd, _INBOX_SCHEMA)
    )
    return inbox_df.repartitionById(outboxes_rdd.getNumPartitions(), "sender").rdd


def _build_duplicate_bitmaps(
    received: Iterable[Row],
) -> Iterator[tuple[int, int, bytes]]:
    """Yield this owner's bitmap for each sender, flagging fingerprints received more than once."""
    if not (messages := list(received)):
        return
    fingerprints = np.concatenate(
        [golomb.decode(message.coded, message.size) for message in messages]
    )
    _, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, np.cumsum([message.size for message in messages])
    )
    for message, is_duplicate in zip(messages, masks):
        yield message.sender, message.owner, np.packbits(is_duplicate).tobytes()


@dataclass(frozen=True)
class _FingerprintExchange:
    """Per-partition exchange steps. Fingerprints are split into `owners` ranges of size `span`."""

    owners: int
    span: int

    def fingerprint(self, digest: bytes) -> int:
        return int.from_bytes(digest[:12]) % (self.owners * self.span)

    def send(self, sender: int, rows: Iterable[tuple]) -> Iterator[Outbox]:
        fingerprints = np.fromiter(
            (self.fingerprint(digest) for _, digest, _ in rows), np.int64
        )
        distinct, counts = np.unique(fingerprints, return_counts=True)
        owners, range_starts = np.unique(distinct // self.span, return_index=True)
        messages = [
            (owner, sender, len(chunk), golomb.encode(chunk % self.span))
            for owner, chunk in zip(
                owners.tolist(), np.split(distinct, range_starts[1:])
            )
        ]
        yield sender, len(fingerprints), messages, distinct[counts > 1], sum(
            fingerprints.tolist()
        )

    def notices(self, inbox: Iterable[Row]) -> Iterator[tuple[set[int], int] | None]:
        """Emit (candidates, checksum), padded with None to one element per row as `zip` requires."""
        payload_by_owner = {message.owner: message.content for message in inbox}
        _, num_rows, messages, local_duplicates, checksum = pickle.loads(
            payload_by_owner[None]
        )
        candidates = set(local_duplicates.tolist())
        for owner, _, size, encoded in messages:
            is_duplicate = (
                np.unpackbits(
                    np.frombuffer(payload_by_owner[owner], np.uint8), count=size
                )
                == 1
            )
            candidates.update(
                (
                    golomb.decode(encoded, size)[is_duplicate] + owner * self.span
                ).tolist()
            )
        padded_metadata = itertools.chain(
            [(candidates, checksum)], itertools.repeat(None)
        )
        return itertools.islice(padded_metadata, num_rows)

    def bundle(self, sender: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        bundle_ids = itertools.count(sender << _BUNDLE_BITS)
        buffer: dict[tuple[bytes, bytes], list[int]] = defaultdict(list)
        candidates, checksum, buffered_bytes = set(), 0, 0

        def flush() -> Iterator[tuple]:
            while buffer:
                (digest, text), doc_ids = buffer.popitem()
                yield next(bundle_ids), doc_ids, digest, text

        for (doc_id, digest, text), metadata in rows:
            candidates, checksum = metadata or (candidates, checksum)
            fingerprint = self.fingerprint(digest)
            checksum -= fingerprint
            if fingerprint not in candidates:
                yield None, [doc_id], digest, None
                continue
            buffered_ids = buffer[digest, text]
            buffered_bytes += 64 if buffered_ids else 256 + len(text)
            buffered_ids.append(doc_id)
            if buffered_bytes > _CANDIDATE_BYTES:
                yield from flush()
                buffered_bytes = 0
        if checksum:
            raise RuntimeError(
                f"partition {sender} changed between two reads; store it first"
            )
        yield from flush()
