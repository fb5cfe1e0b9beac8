"""Find members with similar sets of groups using min-max hashing (Ji et al., ICDM 2013).

Under a random permutation of the groups, two members have the same first and last group with a probability of about
their Jaccard similarity squared. Exact similarity is computed only for pairs that collide under some permutation.
A collision requires two shared groups, so pairs that share only one very large group never become candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, greatest, least, xxhash64

from minespark.operators.cooccurrence import (
    Groups,
    find_shared_groups,
    pairs_within_groups,
)
from minespark.sources.scratch import materialize

# Gives a false negative rate of about 1% at a Jaccard similarity of 0.3, and far lower for more similar pairs.
NUM_PERMUTATIONS = 64


def overlapping_members(
    df: DataFrame,
    group: str,
    member: str,
    min_groups: int,
    min_jaccard: float,
    num_hashes: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Return (<member>_a, <member>_b, shared, overlap) for similar members in at least ``min_groups`` groups.

    ``df`` must hold materialized, distinct (group, member) rows. There are no false positives, but a few pairs
    may be missed.
    """
    hashed = df.select(member, xxhash64(group).alias("_group"))
    hash_sql = ", ".join(
        f"xxhash64(min(xxhash64({n}, _group)), max(xxhash64({n}, _group)))"
        for n in range(num_hashes)
    )
    signatures = hashed.groupBy(member).agg(
        count("*").alias("size"), expr(f"array({hash_sql})").alias("ends")
    )
    buckets = signatures.filter(col("size") >= min_groups).select(
        member, "size", explode("ends").alias("bucket")
    )
    by_bucket = Groups.of(materialize(buckets, "buckets"), ["bucket"], member)

    size_filter = (
        least("size_a", "size_b") / greatest("size_a", "size_b") >= min_jaccard
    )
    candidates = materialize(
        pairs_within_groups(by_bucket).filter(size_filter).drop("bucket").distinct(),
        "candidates",
    )
    shared_groups = find_shared_groups(
        candidates, Groups.unmeasured(df.select(group, member), [group], member)
    )
    counts = (
        shared_groups.groupBy(*by_bucket.pair)
        .agg(count("*").alias("shared"))
        .join(candidates, by_bucket.pair)
    )
    jaccard = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return counts.filter(jaccard >= min_jaccard).select(
        *by_bucket.pair, "shared", jaccard.alias("overlap")
    )
