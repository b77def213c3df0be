"""Order-preserving packing of documents into training sequences, using dynamic programming.

The corpus is split into shards of consecutive documents using exact cumulative byte sizes. Each
shard is tokenized and then split into sequences at the positions that minimise padding and
truncation cost. Texts are shuffled once, and a task holds one shard at a time. Rows of a skewed id
that exceeds the task size are numbered up front so they can be distributed across tasks too.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillmark.llm.expressions import nested_literal, text_bytes
from tillmark.llm.frames import select_with_doc_id, with_exclusive_prefix_sums
from tillmark.llm.tokenizing import Tokens, load_encoder
from tillmark.llm.words import counts_to_offsets, concat_ranges
from tillmark.llm.workers import with_memory_cleanup
from tillmark.workspace import materialize

_PIECES_SCHEMA = (
    "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, ids binary"
)
_BYTES_PER_ROW = 64
_SHARDS_PER_TASK = 4
# Above this task count, each task takes more shards to keep the list of partition bounds small.
_MAX_TASKS = 100_000

# (copy, doc_id, text), where copy is the row's index among rows with the same id.
Document = tuple[int, int, bytes]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence settings and split penalties, with penalties measured in padding tokens.

    Splitting between documents is free, and splitting between sentences costs `sentence_penalty`.
    A sentence can also be split every `truncation_step` tokens, at a cost of `truncation_penalty`,
    so that any text fits. Sequences never span two shards of `shard_bytes`.
    """

    end_id: int
    length: int = 2048
    sentence_penalty: int = 16
    truncation_penalty: int = 96
    truncation_step: int = 32
    shard_bytes: int = 3 << 20


def pack_documents(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig
) -> DataFrame:
    """Tokenize `documents` (doc_id, text) and pack them into sequences in id order.

    `tokenizer_path` points to a `tokenizers` JSON file, which is read on the driver. Each document
    ends with `config.end_id`. Returns one row per document piece: `doc_id`, `copy`, `start` (within
    the document), `length`, `doc_tokens`, `sequence_id`, `offset` (within the sequence) and `ids`
    (little-endian uint32). Sequence ids increase monotonically, with gaps, and don't depend on the
    input partitioning.

    A null or empty text yields only the end id, and a long text spans multiple sequences. Rows with
    the same id get a 0-based `copy` number. Within a shard, later copies follow all first copies to
    keep duplicates apart. Ids may be arbitrarily skewed. Rows with a null id are dropped. Other
    columns are ignored, and empty input gives empty output.
    """
    partitioned = _partition_by_size(
        select_with_doc_id(documents, text_bytes()),
        config.shard_bytes * _SHARDS_PER_TASK,
    )
    ordered = partitioned.sortWithinPartitions("doc_id", "copy", "text")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # A broadcast value outlives a task, so storing the encoder in it preserves its word cache.
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    @with_memory_cleanup
    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = load_encoder(broadcast.value["definition"])
        next_id = 0
        for task_id, shard in _iter_shards(batches, config.shard_bytes):
            tokens = broadcast.value["encoder"]([text for *_, text in shard])
            pieces = _pack_shard(shard, tokens, config, max(next_id, task_id << 40))
            next_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    return ordered.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int, padding_id: int = 0
) -> DataFrame:
    """Concatenate `pieces` into sequences: `sequence_id`, `tokens` and `ids` padded to `length`."""
    ordered_ids = array_sort(collect_list(struct("offset", "ids")))["ids"]
    ids = aggregate(ordered_ids, lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, 4 * length, lit(padding_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), padded.alias("ids")
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select the minimum-cost splits from ascending `positions`, including the first and last.

    A sequence costs its padding up to `length` plus the penalty of its end position. Total padding
    is `length` per sequence minus the fixed token count, so the optimal cost at a position is
    `length` plus its penalty plus the minimum cost within the previous `length` tokens. A monotonic
    queue tracks this sliding-window minimum, so the search runs in linear time.
    """
    min_queue = deque([(0, positions[0], 0)])
    predecessors = [0] * len(positions)
    for index in range(1, len(positions)):
        position = positions[index]
        while min_queue[0][1] < position - length:
            min_queue.popleft()
        min_cost, _, predecessors[index] = min_queue[0]
        cost = min_cost + length + penalties[index]
        while min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, position, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _partition_by_size(texts: DataFrame, task_bytes: int) -> DataFrame:
    """Range-partition `texts` by id, with one partition of about `task_bytes` per `task`.

    `copy` is null unless the rows of an id are split across multiple tasks.
    """
    row_size = F.length("text") + _BYTES_PER_ROW
    sizes = texts.groupBy("doc_id").agg(
        F.sum(row_size).alias("size"), F.count("*").alias("rows")
    )
    sizes = materialize(sizes)
    [(total_bytes,)] = sizes.agg(coalesce(F.sum("size"), lit(0))).collect()
    task_bytes = max(task_bytes, math.ceil(total_bytes / _MAX_TASKS))
    offsets = with_exclusive_prefix_sums(sizes, ["doc_id"], before=col("size"))
    tasks_ended = expr(f"(before + size) DIV {task_bytes} - before DIV {task_bytes}")
    boundaries = offsets.withColumn("tasks_ended", tasks_ended).where("tasks_ended > 0")
    boundary_rows = sorted(boundaries.collect())

    upper_bounds = [row.doc_id for row in boundary_rows for _ in range(row.tasks_ended)]
    task_id = _count_below(upper_bounds, col("doc_id"))
    assigned = texts.withColumns({"copy": lit(None).cast("long"), "task": task_id})
    if skewed_rows := [
        row for row in boundary_rows if row.rows > 1 and row.size > task_bytes
    ]:
        skewed_ids = texts.sparkSession.createDataFrame(skewed_rows, boundaries.schema)
        non_skewed = assigned.join(F.broadcast(skewed_ids), "doc_id", "anti")
        assigned = non_skewed.unionByName(
            _split_skewed_ids(texts, skewed_ids, row_size, task_bytes)
        )
    return assigned.repartitionById(len(upper_bounds) + 1, "task")


def _split_skewed_ids(
    texts: DataFrame, skewed_ids: DataFrame, row_size: Column, task_bytes: int
) -> DataFrame:
    """Assign `copy` and `task` to the rows of `skewed_ids`. There are fewer such ids than tasks."""
    offsets = with_exclusive_prefix_sums(
        skewed_ids, ["doc_id"], first_row=col("rows"), first_byte=col("size")
    )
    skewed_texts = texts.join(F.broadcast(offsets), "doc_id")
    numbered = with_exclusive_prefix_sums(
        skewed_texts, ["doc_id", xxhash64("text")], row=lit(1), byte=row_size
    )
    task_expr = f"int((before + byte - first_byte) DIV {task_bytes}) AS task"
    return numbered.selectExpr("doc_id", "text", "row - first_row AS copy", task_expr)


def _count_below(sorted_values: list[int], value: Column) -> Column:
    """Count the `sorted_values` that are less than `value`, using binary search."""
    numbers = nested_literal(sorted_values, "array<long>")
    steps = [1 << power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        is_below = try_element_at(numbers, count + step) < value
        return when(is_below, count + step).otherwise(count)

    return aggregate(nested_literal(steps, "array<int>"), lit(0), advance)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, list[Document]]]:
    """Yield (task id, documents in packing order) for each shard of about `shard_bytes`."""
    shard, size, copy, previous_id = [], 0, 0, None
    for batch in batches:
        rows = zip(
            batch["doc_id"].to_pylist(), batch["copy"].to_pylist(), batch["text"]
        )
        for doc_id, assigned_copy, text in rows:
            if not shard:
                task_id = batch["task"][0].as_py()
            copy = copy + 1 if doc_id == previous_id else 0
            previous_id = doc_id
            shard.append(
                (copy if assigned_copy is None else assigned_copy, doc_id, text.as_py())
            )
            size += len(shard[-1][2]) + _BYTES_PER_ROW
            if size >= shard_bytes:
                yield task_id, sorted(shard)
                shard, size = [], 0
    if shard:
        yield task_id, sorted(shard)


def _find_candidate_splits(
    tokens: Tokens, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return a shard's candidate split positions (after inserting end ids) and their penalties."""
    doc_bounds = counts_to_offsets(tokens.counts + 1)
    text_bounds = counts_to_offsets(tokens.counts)
    interior_ends = tokens.sentence_ends[~np.isin(tokens.sentence_ends, text_bounds)]
    sentence_bounds = interior_ends + np.searchsorted(text_bounds, interior_ends) - 1
    natural_splits = np.sort(np.concatenate([doc_bounds, sentence_bounds]))
    step = min(config.truncation_step, config.length)
    truncation_counts = np.maximum(np.diff(natural_splits) - 1, 0) // step
    truncation_splits = np.repeat(
        natural_splits[:-1], truncation_counts
    ) + step * concat_ranges(1, truncation_counts)

    split_groups = [doc_bounds, sentence_bounds, truncation_splits]
    penalties = [0, config.sentence_penalty, config.truncation_penalty]
    positions, first_indices = np.unique(
        np.concatenate(split_groups), return_index=True
    )
    return (
        positions.tolist(),
        np.repeat(penalties, [len(group) for group in split_groups])[
            first_indices
        ].tolist(),
    )


def _pack_shard(
    shard: list[Document], tokens: Tokens, config: PackingConfig, first_sequence_id: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.ids, np.cumsum(tokens.counts), config.end_id).astype("<u4")
    doc_bounds = counts_to_offsets(tokens.counts + 1)
    splits = np.array(
        find_optimal_splits(*_find_candidate_splits(tokens, config), config.length)
    )
    bounds = np.union1d(doc_bounds, splits)
    doc_indices = np.searchsorted(doc_bounds, bounds[:-1], "right") - 1
    sequence_indices = np.searchsorted(splits, bounds[:-1], "right") - 1
    copies, doc_ids, _ = zip(*shard)
    buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": np.array(doc_ids)[doc_indices],
            "copy": np.array(copies)[doc_indices],
            "start": bounds[:-1] - doc_bounds[doc_indices],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": bounds[:-1] - splits[sequence_indices],
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )
