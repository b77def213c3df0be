"""Size limits at which operators switch strategy. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """An integer threshold that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session of `df`, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum measured size of the broadcast side of a join.
MAX_BROADCAST_BYTES = Limit("spark.tillmark.maxBroadcastBytes", 64 * 1024 * 1024)

# Maximum size, in 64-bit words, of a Bloom filter broadcast in place of a join side.
MAX_FILTER_WORDS = Limit("spark.tillmark.maxFilterWords", 8_000_000)

# Maximum rows of a per-group summary to inline in the query plan instead of materializing.
MAX_SUMMARY_ROWS = Limit("spark.tillmark.maxSummaryRows", 100_000)

# Approximate maximum number of groups a task holds in memory in a high-cardinality aggregation.
MAX_GROUPS_PER_TASK = Limit("spark.tillmark.maxGroupsPerTask", 500_000)

# Maximum rows a single task sorts to find the row at a given rank.
MAX_SORT_ROWS = Limit("spark.tillmark.maxSortRows", 100_000)
