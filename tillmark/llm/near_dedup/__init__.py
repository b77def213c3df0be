"""Near-duplicate detection with MinHash and an LSH forest."""

from tillmark.llm.near_dedup.forest import Forest
from tillmark.llm.near_dedup.linking import drop_near_duplicates, near_duplicates
from tillmark.llm.near_dedup.shingles import Similarity

__all__ = ["Forest", "Similarity", "drop_near_duplicates", "near_duplicates"]
