"""Size thresholds at which operators switch execution strategy. Each can be set in the Spark session config.

Thresholds only affect how a result is computed, never the result itself.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Joins skip skew detection for inputs below this size, which cannot contain a key worth salting.
SKEW_CHECK_BYTES = Limit("spark.minespark.skewCheckBytes", 64 << 20)
# Maximum rows per key assigned to a single task.
HOT_KEY_ROWS = Limit("spark.minespark.hotKeyRows", 1_000_000)
# Maximum size of a history or basket whose pairs are generated locally; larger groups are split into tiles.
SHORT_GROUP_ROWS = Limit("spark.minespark.shortGroupRows", 1024)
# Number of list entries, such as those of histories, unpacked per block.
BLOCK_ENTRIES = Limit("spark.minespark.blockEntries", 250_000)
# Number of business pairs aggregated, joined or written per task.
TASK_PAIRS = Limit("spark.minespark.taskPairs", 3_000_000)
# Maximum size of the business ids to broadcast, so that stored pairs are dictionary-encoded for the shuffle.
BROADCAST_ID_BYTES = Limit("spark.minespark.broadcastIdBytes", 128 << 20)
# Maximum frequent items and candidate itemsets that two-pass mining may broadcast.
BROADCAST_ITEMS = Limit("spark.minespark.broadcastItems", 4096)
BROADCAST_ITEMSETS = Limit("spark.minespark.broadcastItemsets", 1_000_000)
# Size of the item bitmaps per chunk of baskets.
CHUNK_BYTES = Limit("spark.minespark.chunkBytes", 32 << 20)
# Maximum normal-equation sums collected to the driver over a whole fit to solve and broadcast the business factors.
BROADCAST_FACTOR_SUMS = Limit("spark.minespark.broadcastFactorSums", 3_000_000)
# Number of ratings per block when a factorisation exceeds BROADCAST_FACTOR_SUMS.
BLOCK_RATINGS = Limit("spark.minespark.blockRatings", 2_000_000)
# Size of each hash bucket in a stored table; a lookup reads only the buckets containing its keys.
BUCKET_BYTES = Limit("spark.minespark.bucketBytes", 64 << 20)
# Number of tokens per block of document vectors.
BLOCK_TOKENS = Limit("spark.minespark.blockTokens", 2_000_000)
# Maximum non-zero centroid coordinates that document k-means may broadcast.
BROADCAST_COORDINATES = Limit("spark.minespark.broadcastCoordinates", 4_000_000)
# Number of word rows counted or weighted per task.
TASK_WORDS = Limit("spark.minespark.taskWords", 1_000_000)
