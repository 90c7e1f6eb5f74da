"""Filters and joins for the labeled, unlabeled and engaged user cohorts."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bool_or, broadcast, col, expr, lit

from wordprint.operators.unions import stack
from wordprint.settings import DEFAULTS
from wordprint.sizing import broadcast_if_small, max_broadcast_rows, is_broadcastable
from wordprint.sources.scratch import materialize

# The Bloom filter's false positive rate is 1% at the target load and about 50% at the maximum.
BLOOM_USERS_PER_SLOT = 4
BLOOM_MAX_USERS_PER_SLOT = 32


def labeled_rows(
    user_tags: DataFrame, unlabeled_tag: int = DEFAULTS.unlabeled_tag
) -> DataFrame:
    """Return rows whose tag is neither null nor ``unlabeled_tag``. Duplicates are preserved."""
    return user_tags.filter(col("tag_id") != unlabeled_tag)


def unlabeled_rows(
    user_tags: DataFrame, unlabeled_tag: int = DEFAULTS.unlabeled_tag
) -> DataFrame:
    """Return rows that mark a user as unlabeled, regardless of the user's other tags."""
    return user_tags.filter(col("tag_id") == unlabeled_tag)


def active_rows(
    user_degrees: DataFrame,
    min_retweets: int = DEFAULTS.min_retweets,
    min_likes: int = DEFAULTS.min_likes,
) -> DataFrame:
    """Return rows that meet both activity thresholds, without aggregating per user."""
    return user_degrees.filter(
        (col("retweet_out_degree") >= min_retweets)
        & (col("like_out_degree") >= min_likes)
    )


def member_rows(
    user_memberships: DataFrame,
    thresholds: Mapping[int, float] = DEFAULTS.membership_cuts,
) -> DataFrame:
    """Return memberships strictly above the threshold for their tag."""
    conditions = (
        (col("tag_id") == tag) & (col("membership") > threshold)
        for tag, threshold in thresholds.items()
    )
    return user_memberships.filter(reduce(or_, conditions, lit(False)))


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``user_id`` values of any table."""
    return df.select("user_id").filter(col("user_id").isNotNull()).distinct()


def semi_join_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose user is in ``users``. Duplicates in ``users`` do not duplicate rows."""
    return df.join(_user_lookup(users), "user_id", "left_semi")


def shuffle_semi_join_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Sort-merge variant of ``semi_join_users``, for tables with few rows per user.

    Such a table is barely larger than the id list, so broadcasting the ids has no benefit.
    """
    return df.join(distinct_users(users).hint("merge"), "user_id", "left_semi")


def anti_join_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Drop rows whose user is in ``users``."""
    return df.join(_user_lookup(users), "user_id", "left_anti")


def summarize_cohort(
    df: DataFrame, cohort: DataFrame | None, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a per-user aggregation to the users in ``cohort``, or to all users if it is None.

    A broadcastable cohort filters the raw rows directly. A larger one is applied as a Bloom
    prefilter and joined after the aggregation, when high-volume users can no longer skew the join.
    """
    if cohort is None:
        return summarize(df)
    users = _prepare_user_ids(cohort)
    if is_broadcastable(users):
        return summarize(df.join(broadcast(users), "user_id", "left_semi"))
    return summarize(bloom_prefilter(df, users)).join(users, "user_id", "left_semi")


def bloom_prefilter(df: DataFrame, users: DataFrame) -> DataFrame:
    """Drop most rows whose user is not in the materialized ``users``, without shuffling ``df``.

    Uses a blocked Bloom filter (Putze et al., 2007), so there are no false negatives. Each user
    sets three bits in a 64-bit slot. The filter is capped at the broadcast limit, and is skipped
    if it would be too saturated to be selective at that size.
    """
    n_users = users.count()
    n_slots = min(n_users // BLOOM_USERS_PER_SLOT + 1, max_broadcast_rows(row_bytes=16))
    if n_slots < 1 or n_users > BLOOM_MAX_USERS_PER_SLOT * n_slots:
        return df
    hash_expr = "xxhash64(user_id)"
    slot = expr(f"pmod(shiftright({hash_expr}, 18), {n_slots})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int({hash_expr} >> {offset} & 63))" for offset in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        users.groupBy(slot.alias("slot")).agg(bit_or(bitmask).alias("bits"))
    )
    might_contain = (col("slot") == slot) & (col("bits").bitwiseAND(bitmask) == bitmask)
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def user_flags(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per user in any of the tables, with a boolean membership column per table."""
    unioned = stack(
        "source", {name: df.select("user_id") for name, df in tables.items()}
    )
    flags = (bool_or(col("source") == name).alias(name) for name in tables)
    return unioned.filter(col("user_id").isNotNull()).groupBy("user_id").agg(*flags)


def _user_lookup(users: DataFrame) -> DataFrame:
    """Return deduplicated ids, so that the broadcast size scales with users rather than rows."""
    ids = users.select("user_id")
    return (
        broadcast(distinct_users(ids))
        if is_broadcastable(ids)
        else broadcast_if_small(_prepare_user_ids(ids))
    )


def _prepare_user_ids(users: DataFrame) -> DataFrame:
    """Select user ids. If they look too large to broadcast, deduplicate and materialize to get their size."""
    ids = users.select("user_id")
    return ids if is_broadcastable(ids) else materialize(distinct_users(ids))
