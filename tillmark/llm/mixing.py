"""Mix sources to target weights using systematic sampling.

Every document in a source has the same expected number of copies. A single random offset is added
to the source's cumulative sum of these values, and each document is sampled once per integer that
its interval crosses. Documents are sorted by size, so the sample is stratified by size and the
sampled word count differs from a source's target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tillmark.llm.expressions import nested_literal
from tillmark.llm.frames import (
    select_with_doc_id,
    join_on_doc_id,
    quoted_columns,
    unique_column_name,
    with_exclusive_prefix_sums,
)
from tillmark.operators.joins import lookup_join
from tillmark.workspace import materialize

# Maps a source's name and zero-based index to its weight. Sources are indexed in code point order,
# with null last.
Weights = Callable[[Column, Column], Column]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Look up weights by source name. Unlisted and null sources get `default_weight`."""
    return lambda source, _: coalesce(
        try_element_at(nested_literal(dict(weights), "map<string,double>"), source),
        lit(default_weight),
    )


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign `weights` round-robin to the sources in name order."""
    return lambda _, source_idx: nested_literal(list(weights), "array<double>")[
        (source_idx % len(weights)).cast("int")
    ]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row in `documents` (doc_id, text, source) to sample.

    A total of `budget` times the corpus word count is allocated to sources by `weights`. Each
    target is capped at `max_copies` times the source's word count, and the excess is redistributed
    to the other sources by weight. Returns, for each row, `doc_id`, `size` (word count),
    `source_size`, `target`, `taken` (words across all copies), `copies` and `source`. The result is
    deterministic for the given rows and `seed`.

    Null text counts as zero words, and a null source is treated as its own source. Sources with no
    words or a non-positive weight are not sampled. Rows with a null id are dropped, and duplicate
    rows are sampled separately. Other columns are ignored, and empty input gives empty output.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        select_with_doc_id(documents, "source", word_count.alias("size"))
    )
    source_order = asc_nulls_last("source")

    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    sources = with_exclusive_prefix_sums(
        source_totals, [source_order], place=lit(1), first_row=col("n")
    )
    weight = greatest(weights(col("source"), col("place")).cast("double"), lit(0.0))
    sources = _with_targets(
        materialize(sources.withColumn("weight", weight)), budget, max_copies
    )

    sort_keys = [source_order, "size", xxhash64("doc_id", lit(seed)), "doc_id"]
    ranked_docs = lookup_join(
        with_exclusive_prefix_sums(doc_sizes, sort_keys, row=lit(1)),
        sources,
        ["source"],
    )
    sample_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sample_rate = least(sample_rate, lit(float(max_copies)))
    offset = shiftrightunsigned(xxhash64("source", lit(seed)), 11) / 2.0**53
    row_idx = col("row") - col("first_row")
    # The integer part of the rate is always sampled. Accumulate only the fractional part so that
    # floating-point error can never add one copy too many.
    extra_copies = floor((row_idx + 1) * (sample_rate % 1) + offset) - floor(
        row_idx * (sample_rate % 1) + offset
    )
    copies = floor(sample_rate) + least(extra_copies, lit(1))
    return ranked_docs.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count from `plan_mix`, preserving all columns.

    Copies keep the original id. Input rows that share an id each use the rounded mean copy count
    for that id. Rows with a null id are dropped.
    """
    copies_col = unique_column_name(documents, "copies")
    copy_counts = plan.groupBy("doc_id").agg(
        F.round(avg("copies")).cast("int").alias(copies_col)
    )
    sampled_docs = join_on_doc_id(
        documents, copy_counts.where(col(copies_col) > 0), "inner"
    )
    replicated_docs = sampled_docs.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    )
    return replicated_docs.select(*quoted_columns(documents))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add a `target` word count by water-filling: sources below their cap absorb the excess."""
    weight = col("weight")
    cap = (col("source_size") * max_copies).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        [(total_words, capped_words, uncapped_weight)] = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).collect()
        next_estimate = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = next_estimate
