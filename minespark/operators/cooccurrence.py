"""Co-occurrence of members within groups, such as businesses in a user's history or items in a basket.

Generating all pairs is quadratic in the group size. Short groups, up to ``limits.SHORT_GROUP_ROWS`` members, have
a bounded cost per row and are self-joined directly. Long groups are only probed for known candidate pairs; when
every pair is required, they are split into tiles that are distributed across the cluster.

In the results, every column except the group keys appears twice, with the suffixes ``_a`` and ``_b``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

from minespark import limits
from minespark.operators.skew import fan_out_join, skew_join, skew_join_all
from minespark.sources.scratch import materialize

# Members per tile of a long group.
TILE_ROWS = 128
# Size, in 64-bit words, of the Bloom filter that holds each member's candidate partners.
FILTER_WORDS = 16


@dataclass(frozen=True)
class Groups:
    """One row per group and member. ``_tiles`` is the group's tile count, which is 1 for short groups."""

    rows: DataFrame
    keys: list[str]
    member: str
    has_long: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], member_col: str) -> "Groups":
        """Compute each group's tile count. ``df`` is read several times and should be materialized."""
        max_short_rows = limits.SHORT_GROUP_ROWS.of(df)
        num_tiles = (
            ceil(col("count") / min(max_short_rows, TILE_ROWS))
            .cast("int")
            .alias("_tiles")
        )
        long_groups = df.groupBy(*keys).count().filter(col("count") > max_short_rows)
        long_groups = materialize(long_groups.select(*keys, num_tiles), "long-groups")
        if long_groups.isEmpty():
            return cls.unmeasured(df, keys, member_col)
        with_tile_counts = materialize(
            skew_join(df, long_groups, keys, "left").fillna(1, "_tiles"), "groups"
        )
        return cls(with_tile_counts, list(keys), member_col, has_long=True)

    @classmethod
    def unmeasured(
        cls, df: DataFrame, keys: Sequence[str], member_col: str
    ) -> "Groups":
        """Build groups without computing their sizes. Use when they are known to be short or will only be probed."""
        return cls(
            df.withColumn("_tiles", lit(1)), list(keys), member_col, has_long=False
        )

    @property
    def pair(self) -> list[str]:
        return [f"{self.member}_a", f"{self.member}_b"]

    @property
    def short(self) -> "Groups":
        return replace(self, rows=self.rows.filter("_tiles = 1"), has_long=False)

    @property
    def long(self) -> "Groups":
        return replace(self, rows=self.rows.filter("_tiles > 1"))

    def side(self, suffix: str, **extra_cols: Column) -> DataFrame:
        """Return one side of a self-join, with ``suffix`` on the non-key columns and ``extra_cols`` added."""
        value_cols = [
            name for name in self.rows.columns if name not in (*self.keys, "_tiles")
        ]
        renamed = (col(name).alias(f"{name}_{suffix}") for name in value_cols)
        return self.rows.select(
            *self.keys,
            *renamed,
            *(value.alias(name) for name, value in extra_cols.items()),
        )

    def own_tile(self) -> Column:
        return pmod(F.hash(self.member), col("_tiles"))


def pairs_within_groups(groups: Groups) -> DataFrame:
    """Return one row per group and pair of its members, with the smaller member first."""
    left = groups.side("a", _row=groups.own_tile(), _column=_explode_tiles())
    right = groups.side("b", _row=_explode_tiles(), _column=groups.own_tile())
    a, b = map(col, groups.pair)
    joined = fan_out_join(left, right, [*groups.keys, "_row", "_column"])
    return joined.filter(a < b).drop("_row", "_column")


def join_group_members(df: DataFrame, groups: Groups) -> DataFrame:
    """Join each row of ``df`` to every member (side ``_b``) of its group, salting long groups by tile."""
    fan_out = limits.SHORT_GROUP_ROWS.of(df)
    if not groups.has_long:
        return fan_out_join(df, groups.side("b"), groups.keys, fan_out)
    tile_counts = groups.long.rows.select(*groups.keys, "_tiles").distinct()
    left = skew_join(df, tile_counts, groups.keys, "left").fillna(1, "_tiles")
    left = materialize(
        left.select(*df.columns, _explode_tiles().alias("_tile")), "tile-requests"
    )
    return fan_out_join(
        left,
        groups.side("b", _tile=groups.own_tile()),
        [*groups.keys, "_tile"],
        fan_out,
    ).drop("_tile")


def find_shared_groups(
    pairs: DataFrame, groups: Groups, rarer_below: int | None = None
) -> DataFrame:
    """Return one row per input pair and group that contains both members.

    Each pair is joined to the groups of its less frequent member, which are then probed for the other member,
    so pairing with a hot key adds no cost. ``rarer_below`` skips pairs whose less frequent member is in at
    least that many groups.
    """
    a, b = groups.pair
    member_counts = groups.rows.groupBy(groups.member).count()
    counts_by_side = {name: member_counts.toDF(name, f"_{name}") for name in (a, b)}
    with_counts = skew_join_all(pairs.select(a, b), counts_by_side)
    if rarer_below is not None:
        with_counts = with_counts.filter(least(f"_{a}", f"_{b}") < rarer_below)
    flagged = with_counts.select(a, b, (col(f"_{b}") < col(f"_{a}")).alias("_turned"))
    candidates = fan_out_join(
        groups.side("a"), swap_sides(flagged, col("_turned")), a, fan=TILE_ROWS
    )
    return swap_sides(
        candidates.join(groups.side("b"), [*groups.keys, b]), col("_turned")
    ).drop("_turned")


def find_candidate_groups(pairs: DataFrame, groups: Groups) -> DataFrame:
    """Return the rows of ``find_shared_groups`` for ``pairs``, plus incomplete results for false-positive pairs.

    ``pairs`` may contain duplicates. In a short group, scanning the members is cheaper than probing for each
    requested pair. Each left member carries a small Bloom filter of its requested partners, so the join emits
    few false positives. The caller aggregates by pair before filtering to the requested pairs, so a hot pair
    is never joined row by row.
    """
    a, b = groups.pair

    def get_bit_position(member_col: str) -> dict[str, Column]:
        bit_mask = expr(f"shiftleft(1L, hash({member_col}) & 63)")
        return {
            "_word": pmod(shiftright(F.hash(member_col), 6), lit(FILTER_WORDS)),
            "_bit": bit_mask,
        }

    words_sql = ", ".join(
        f"bit_or(if(_word = {word}, _bit, 0L))" for word in range(FILTER_WORDS)
    )
    filters = (
        pairs.withColumns(get_bit_position(b))
        .groupBy(a)
        .agg(expr(f"array({words_sql})").alias("_filter"))
    )
    left = skew_join(groups.short.side("a"), filters, a)
    right = groups.short.side("b", **get_bit_position(groups.member))
    candidates = fan_out_join(left, right, groups.keys)
    candidates = candidates.filter("(_filter[_word] & _bit) != 0").drop(
        "_filter", "_word", "_bit"
    )
    if not groups.has_long:
        return candidates
    return candidates.unionByName(
        find_shared_groups(pairs.select(*groups.pair).distinct(), groups.long)
    )


def frequent_pairs(groups: Groups, min_support: int) -> DataFrame:
    """Return the pairs that occur in at least ``min_support`` groups, smaller member first, with their ``support``."""

    def count_support(occurrences: DataFrame) -> DataFrame:
        return occurrences.groupBy(*groups.pair).agg(count("*").alias("support"))

    counts = count_support(pairs_within_groups(groups.short))
    if groups.has_long:
        # A pair can reach min_support from long groups alone only if both of its members do. Any other
        # frequent pair also occurs in a short group, so it is already a candidate and can be probed for.
        counts = materialize(counts, "pair-counts")
        long = groups.long
        frequent = (
            long.rows.groupBy(long.member).count().filter(col("count") >= min_support)
        )
        long_pairs = pairs_within_groups(
            replace(long, rows=skew_join(long.rows, frequent, long.member, "left_semi"))
        )
        probed_pairs = find_shared_groups(counts, long, rarer_below=min_support)
        partial_counts = counts.unionByName(count_support(long_pairs)).unionByName(
            count_support(probed_pairs)
        )
        counts = partial_counts.groupBy(*groups.pair).agg(
            F.sum("support").alias("support")
        )
    return counts.filter(col("support") >= min_support)


def swap_sides(pairs: DataFrame, condition: Column) -> DataFrame:
    """Swap the ``_a`` and ``_b`` columns in the rows that match ``condition``."""
    base_names = [
        name.removesuffix("_a") for name in pairs.columns if name.endswith("_a")
    ]
    return pairs.withColumns(
        {
            f"{base}_{side}": when(condition, col(f"{base}_{other_side}")).otherwise(
                col(f"{base}_{side}")
            )
            for base in base_names
            for side, other_side in ("ab", "ba")
        }
    )


def _explode_tiles() -> Column:
    return explode(sequence(lit(0), col("_tiles") - 1))
