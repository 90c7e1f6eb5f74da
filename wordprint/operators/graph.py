"""Similarity graph that links users who share a keyword.

A word with ``f`` users produces ``f * (f - 1) / 2`` pairs, so one popular word or one cluster of
duplicate accounts can dominate the cost. ``UserGraph`` supports graph queries without enumerating
the pairs for such words. Those pairs are generated, once each, only when edges are exported.
"""

from dataclasses import dataclass, replace
from decimal import Decimal
from math import ceil, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wordprint.functions.expressions import jaccard_distance, jaccard_similarity
from wordprint.operators.cohorts import distinct_users
from wordprint.operators.pairs import symmetrize_pairs, matches_in_tiles, tiled_join
from wordprint.operators.totals import flag_words, users_per_word
from wordprint.sizing import prepare_lookup_table, compute_num_tasks
from wordprint.sources.scratch import materialize
from wordprint.sources.tables import create_small_df

# A word is common if its user count exceeds both this number and this fraction of all users.
COMMON_WORD_USERS = 512
COMMON_WORD_FRACTION = 0.02
# Ordered matches per tile. Bounds task memory, as a task counts and may sort all pairs in its tile.
MATCHES_PER_TILE = 2_000_000
# Map tasks sort the rows they replicate to tiles, so limit each to this many tiles' worth of rows.
TILES_PER_MAP_TASK = 16

NEIGHBOUR_TOTAL_COLUMNS = ("degree", "weight_sum", "sim_sum")
_EDGE_COLUMNS = ("src", "dst", "weight", "sim")
_GROUP_EDGE_COLUMNS = ("group_weight", "group_sim")
_EDGE_SCHEMA = "src long, dst long, weight long, sim double"


def word_sets(word_totals: DataFrame) -> DataFrame:
    """Materialize ``(user_id, word, n_words)``: each user's words and the size of their word set.

    The input must be filtered by a keyword list, which bounds each user's window partition.
    """
    n_words = count("*").over(Window.partitionBy("user_id")).alias("n_words")
    return materialize(word_totals.select("user_id", "word", n_words))


def set_sizes(word_sets: DataFrame) -> DataFrame:
    return word_sets.select("user_id", "n_words").distinct()


def with_word_user_counts(word_sets: DataFrame) -> DataFrame:
    """Add each word's user count as ``n_users``."""
    return word_sets.join(prepare_lookup_table(users_per_word(word_sets)), "word")


def filter_shared_words(word_sets: DataFrame) -> DataFrame:
    return with_word_user_counts(word_sets).filter("n_users > 1")


def join_on_word(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two word set tables into ``(src, n_src, dst, n_dst)``, with one row per shared word.

    Any additional column ``x`` is returned as ``x_src`` and ``x_dst``.
    """
    return tiled_join(
        _alias_as_endpoint(left, "src"), _alias_as_endpoint(right, "dst"), "word"
    ).drop("word")


def count_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches to one row per pair, with ``weight`` (shared word count) and ``sim``."""
    pairs = matches.groupBy(*matches.columns).agg(count("*").alias("weight"))
    return pairs.withColumn("sim", _similarity("weight"))


class WordUsage(NamedTuple):
    """Word usage statistics.

    Attributes:
        words: ``(word, n_users)``.
        most_users: User count of the most popular word.
        n_users: Number of users with at least one word.
        n_matches: Number of ordered user pairs, counted once per shared word.
    """

    words: DataFrame
    most_users: int
    n_users: int
    n_matches: float


def compute_word_usage(word_sets: DataFrame) -> WordUsage:
    # 1 / n_words sums to 1 for each user, which gives the user count without a shuffle by user.
    word_stats = word_sets.groupBy("word").agg(
        expr("count(*) n_users"), expr("sum(1 / n_words) parts")
    )
    max_users, n_users, n_matches = word_stats.selectExpr(
        "max(n_users)", "round(sum(parts))", "sum(n_users * (n_users - 1D))"
    ).first()
    return WordUsage(
        word_stats.drop("parts"), max_users or 0, int(n_users or 0), n_matches or 0.0
    )


@dataclass(frozen=True)
class UserGraph:
    """Exact user graph, represented as group-level links plus user-level overrides.

    Users with the same common words and the same word set size form a *group*. Members of a group
    are interchangeable with respect to common words, so one link between two groups represents all
    pairs of their members. Only pairs that share a rare word are listed individually, and they
    override the group-level values.

    Attributes:
        links: ``src < dst`` for users who share a rare word, with their true ``weight`` and
            ``sim``, and the ``group_weight`` and ``group_sim`` (or 0) that these override.
        members: ``(user_id, group)`` for the users who have a common word.
        group_links: ``(src, dst, weight, sim, is_loop)`` for groups ``src <= dst`` that share a
            word. Filtering on ``is_loop`` selects self-loops without computing the other links.
        common_edges: ``(src, dst, weight, sim)`` for users who share only common words. The groups
            imply these edges, so they are computed only for export and never materialized.
        n_groups: The number of groups. If no word is common, the last three tables are empty,
            and the optimizer prunes the parts of a plan that use them.
    """

    links: DataFrame
    members: DataFrame
    group_links: DataFrame
    common_edges: DataFrame
    n_groups: int

    def stored(self) -> "UserGraph":
        """Materialize the links to avoid recomputing a graph that is read several times."""
        group_links = (
            materialize(self.group_links) if self.n_groups else self.group_links
        )
        return replace(self, links=materialize(self.links), group_links=group_links)

    def at_least(self, min_sim: float) -> "UserGraph":
        """Keep the edges with a similarity of at least ``min_sim``."""
        meets_threshold = col("sim") >= min_sim
        group_meets_threshold = col("group_sim") >= min_sim
        # If the group link falls below the threshold, there is nothing left to override.
        links = self.links.filter(meets_threshold)
        for name in _GROUP_EDGE_COLUMNS:
            links = links.withColumn(
                name, when(group_meets_threshold, col(name)).otherwise(0)
            )
        return replace(
            self,
            links=links,
            group_links=self.group_links.filter(meets_threshold),
            common_edges=self.common_edges.filter(meets_threshold),
        )

    def edges(self) -> DataFrame:
        """Return ``(src, dst, weight, sim)`` for every edge, without shuffling the edges."""
        rare_edges = self.links.drop(*_GROUP_EDGE_COLUMNS)
        return rare_edges.union(self.common_edges) if self.n_groups else rare_edges

    def skeleton(self) -> DataFrame:
        """Return a reduced set of ``(src, dst)`` edges with the same connected components."""
        linked_groups = (
            symmetrize_pairs(self.group_links)
            .select(col("src").alias("group"))
            .distinct()
        )
        # A group id is the id of one of its members, so that member serves as the group's hub.
        linked_members = self.members.join(
            prepare_lookup_table(linked_groups), "group", "left_semi"
        )
        return (
            self.links.select("src", "dst")
            .union(self.group_links.select("src", "dst"))
            .union(linked_members.select("group", "user_id"))
            .filter("src <> dst")
        )

    def false_loops(self) -> DataFrame:
        """Return the ``(user_id, weight, sim)`` self-pairs to subtract from group-level sums.

        A group's self-loop also pairs each member with themselves, which is not a real edge.
        """
        self_loops = self.group_links.filter("is_loop").selectExpr(
            "src AS group", "weight", "sim"
        )
        return self.members.join(self_loops, "group").drop("group")

    def neighbour_totals(self, labels: DataFrame | None = None) -> DataFrame:
        """Return ``degree``, ``weight_sum`` and ``sim_sum`` for each user with an edge.

        If ``labels`` (a table of ``user_id`` and label columns) is given, return one row per user
        and label instead, aggregated over the neighbours that have that label.
        """
        label_cols = (
            []
            if labels is None
            else [name for name in labels.columns if name != "user_id"]
        )
        link_deltas = symmetrize_pairs(self.links).selectExpr(
            "src",
            "dst AS user_id",
            "bigint(group_weight = 0) AS degree",
            "weight - group_weight AS weight_sum",
            "sim - group_sim AS sim_sum",
        )
        self_loop_deltas = self.false_loops().selectExpr(
            "user_id AS src", "user_id", "-1L", "-weight", "-sim"
        )
        deltas = link_deltas.union(self_loop_deltas)
        neighbours = self.members
        if labels is not None:
            deltas = deltas.join(labels, "user_id")
            neighbours = neighbours.join(labels, "user_id")

        group_sizes = neighbours.groupBy(col("group").alias("dst"), *label_cols).count()
        group_totals = (
            symmetrize_pairs(self.group_links)
            .join(prepare_lookup_table(group_sizes), "dst")
            .groupBy(col("src").alias("group"), *label_cols)
            .agg(
                expr("sum(count) AS degree"),
                expr("sum(count * weight) AS weight_sum"),
                expr("sum(count * sim) AS sim_sum"),
            )
        )
        return (
            deltas.select(
                col("src").alias("user_id"), *label_cols, *NEIGHBOUR_TOTAL_COLUMNS
            )
            .unionByName(
                self.members.join(prepare_lookup_table(group_totals), "group").drop(
                    "group"
                )
            )
            .groupBy("user_id", *label_cols)
            .agg(*(F.sum(name).alias(name) for name in NEIGHBOUR_TOTAL_COLUMNS))
            .filter("degree > 0")
        )

    def similarity_counts(self) -> DataFrame:
        """Return the ``(sim, n_edges)`` histogram. The keyword list bounds its number of rows."""
        link_deltas = self.links.selectExpr(
            "stack(2, sim, 1L, group_sim, -1L) AS (sim, n_edges)"
        )
        group_sizes = prepare_lookup_table(self.members.groupBy("group").count())
        group_edge_counts = (
            self.group_links.join(group_sizes.toDF("src", "n_src"), "src")
            .join(group_sizes.toDF("dst", "n_dst"), "dst")
            .selectExpr(
                "sim", "if(src = dst, n_src * (n_src - 1) DIV 2, n_src * n_dst)"
            )
        )
        return (
            link_deltas.union(group_edge_counts)
            .filter("sim > 0")
            .groupBy("sim")
            .agg(F.sum("n_edges").alias("n_edges"))
            .filter("n_edges > 0")
        )

    def pruned(self, keep_fraction: float) -> "UserGraph":
        """Keep the top ``keep_fraction`` of edges by similarity, including ties at the threshold."""
        threshold = self.cut(keep_fraction)
        return self if threshold is None else self.at_least(threshold)

    def cut(self, keep_fraction: float, n_edges: int | None = None) -> float | None:
        """Return the exact similarity at 0-based descending rank ``floor(keep_fraction * n_edges)``.

        ``n_edges`` defaults to this graph's edge count. Returns None if there is no edge at that
        rank. The value is read from the histogram, so the edges are never sorted.
        """
        running_window = Window.orderBy(desc("sim"))
        total_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total_edges = (
            F.sum("n_edges").over(total_window) if n_edges is None else lit(n_edges)
        )
        rank = floor(total_edges * lit(Decimal(str(keep_fraction))))
        (threshold,) = (
            self.similarity_counts()
            .select(
                "sim", (F.sum("n_edges").over(running_window) > rank).alias("reached")
            )
            .agg(F.max(when(col("reached"), col("sim"))))
            .first()
        )
        return threshold


def build_user_graph(
    word_sets: DataFrame,
    common_users: int = COMMON_WORD_USERS,
    common_share: float = COMMON_WORD_FRACTION,
    across: DataFrame | None = None,
    usage: WordUsage | None = None,
    with_sizes: bool = False,
) -> UserGraph:
    """Build the user graph from the output of ``word_sets``.

    ``common_users`` and ``common_share`` only affect performance, never the resulting edges.
    With ``across``, links are limited to pairs with exactly one user in that table, which is enough
    to find each side's neighbours on the other side. Pass ``usage`` to avoid recomputing it.
    ``with_sizes`` adds both users' word set sizes to the edges, as ``n_src`` and ``n_dst``.
    """
    spark = word_sets.sparkSession
    usage = usage or compute_word_usage(word_sets)
    drop_cols = () if with_sizes else ("n_src", "n_dst")
    common_threshold = max(common_users, common_share * usage.n_users)
    if usage.most_users <= common_threshold:
        return UserGraph(
            links=_rare_word_links(word_sets, usage.n_matches, lit(0), across).drop(
                *drop_cols
            ),
            members=create_small_df(spark, "user_id long, group long"),
            group_links=create_small_df(spark, f"{_EDGE_SCHEMA}, is_loop boolean"),
            common_edges=create_small_df(spark, _EDGE_SCHEMA),
            n_groups=0,
        )

    word_sets = flag_words(
        word_sets,
        materialize(usage.words.filter(col("n_users") > common_threshold)),
        "is_common",
    )
    members = materialize(_group_members(word_sets.filter("is_common")))
    groups = members.filter("user_id = group")
    rare_sets = (
        word_sets.filter("NOT is_common")
        .drop("is_common")
        .join(members.select("user_id", "common"), "user_id", "left")
    )
    n_shared_common = array_size(array_intersect("first.common", "second.common"))
    rare_words = usage.words.filter(col("n_users") <= common_threshold)
    (n_rare_matches,) = rare_words.selectExpr(
        "nvl(sum(n_users * (n_users - 1D)), 0)"
    ).first()
    links = _rare_word_links(
        rare_sets, n_rare_matches, coalesce(n_shared_common, lit(0)), across
    )
    common_edges = _common_word_edges(
        members, rare_sets, usage.n_matches - n_rare_matches, across
    )
    return UserGraph(
        links=links.drop(*drop_cols),
        members=members.select("user_id", "group"),
        group_links=_group_links(groups),
        common_edges=common_edges.drop(*drop_cols),
        n_groups=groups.count(),
    )


def similarity_edges(word_sets: DataFrame) -> DataFrame:
    """Return every edge ``src < dst`` with its weight, set sizes, similarity and distance."""
    return (
        build_user_graph(word_sets, with_sizes=True)
        .edges()
        .select("src", "dst", "weight", "n_src", "n_dst", "sim")
        .withColumn("dis", jaccard_distance(col("sim")))
    )


def _alias_as_endpoint(word_sets: DataFrame, endpoint: str) -> DataFrame:
    aliases = {"word": "word", "user_id": endpoint, "n_words": f"n_{endpoint}"}
    return word_sets.toDF(
        *(aliases.get(name, f"{name}_{endpoint}") for name in word_sets.columns)
    )


def _group_members(common_sets: DataFrame) -> DataFrame:
    """Return ``(user_id, n_words, common, group)``, where ``group`` is the smallest member id."""
    users = common_sets.groupBy("user_id", "n_words").agg(
        sort_array(collect_list("word")).alias("common")
    )
    groups = users.groupBy("n_words", "common").agg(F.min("user_id").alias("group"))
    return users.join(prepare_lookup_table(groups), ["n_words", "common"])


def _group_links(groups: DataFrame) -> DataFrame:
    """Link groups with the same tiled join as users, since there can be nearly as many groups."""
    word_sets = groups.select("user_id", "n_words", explode("common").alias("word"))
    inter_group_links = _rare_word_links(
        word_sets, compute_word_usage(word_sets).n_matches, lit(0), None
    )
    weight = array_size("common").cast("long")
    set_size = col("n_words")
    sim = jaccard_similarity(weight, set_size, set_size)
    self_loops = groups.select("user_id", "group", weight, sim, lit(True))
    return inter_group_links.select(*_EDGE_COLUMNS, lit(False).alias("is_loop")).union(
        self_loops
    )


def _common_word_edges(
    members: DataFrame, rare_sets: DataFrame, n_matches: float, across: DataFrame | None
) -> DataFrame:
    """Return edges between users who share only common words.

    Each user's rare words are included in the tiles to avoid an anti-join against the links.
    """
    rare_word_lists = rare_sets.groupBy("user_id").agg(
        collect_list("word").alias("rare")
    )
    word_sets = members.join(rare_word_lists, "user_id", "left").select(
        "user_id", "n_words", "rare", explode("common").alias("word")
    )
    matches = _tile_matches(word_sets, n_matches, across)
    common_only_matches = matches.filter(
        "arrays_overlap(first.rare, second.rare) IS NOT TRUE"
    )
    return _count_tile_matches(common_only_matches, lit(0)).drop(*_GROUP_EDGE_COLUMNS)


def _tile_matches(
    word_sets: DataFrame, n_matches: float, across: DataFrame | None
) -> DataFrame:
    """Return ``(tile, first, second)`` for each pair of users, with one row per shared word.

    Users are hashed into blocks, and each tile holds the words of two blocks. All matches for a
    pair are therefore in one task, which can count and further aggregate them without a shuffle.
    """
    n_tasks = compute_num_tasks(word_sets.sparkSession, n_matches, MATCHES_PER_TILE)
    n_blocks = ceil(sqrt(2 * n_tasks - 1))
    user_block = pmod(xxhash64("user_id"), n_blocks)
    other_block = col("other")
    user_struct = struct(
        *(name for name in word_sets.columns if name != "word"), "is_second"
    )
    if across is None:
        is_first = user_block <= other_block
        is_second = user_block >= other_block
        low = least(user_block, other_block)
        high = greatest(user_block, other_block)
        tile = high * (high + 1) / 2 + low
        n_tiles = n_blocks * (n_blocks + 1) // 2
    else:
        word_sets = word_sets.join(
            distinct_users(across).withColumn("side", lit(1)), "user_id", "left"
        )
        is_first = isnull("side")
        is_second = isnotnull("side")
        tile = when(is_first, user_block * n_blocks + other_block).otherwise(
            other_block * n_blocks + user_block
        )
        n_tiles = n_blocks**2
    if n_tiles > TILES_PER_MAP_TASK:
        # Spark sizes tasks by their input and does not account for replicating each row per block.
        word_sets = word_sets.repartition(
            compute_num_tasks(word_sets.sparkSession, n_tiles, TILES_PER_MAP_TASK),
            "user_id",
        )
    tile_entries = (
        word_sets.withColumn("other", explode(sequence(lit(0), lit(n_blocks - 1))))
        .withColumns({"tile": tile.cast("int"), "is_second": is_second})
        .withColumns(
            {
                "first": when(is_first, user_struct),
                "second": when(is_second, user_struct),
            }
        )
    )
    matches = matches_in_tiles(tile_entries, n_tiles)
    return matches.filter("NOT first.is_second OR first.user_id < second.user_id")


def _rare_word_links(
    rare_sets: DataFrame,
    n_matches: float,
    group_weight: Column,
    across: DataFrame | None,
) -> DataFrame:
    return _count_tile_matches(
        _tile_matches(rare_sets, n_matches, across), group_weight
    )


def _count_tile_matches(matches: DataFrame, group_weight: Column) -> DataFrame:
    endpoint_cols = ("first.user_id", "second.user_id")
    is_ordered = "first.user_id < second.user_id"
    return (
        matches.groupBy(
            "tile",
            least(*endpoint_cols).alias("src"),
            greatest(*endpoint_cols).alias("dst"),
            expr(f"if({is_ordered}, first.n_words, second.n_words)").alias("n_src"),
            expr(f"if({is_ordered}, second.n_words, first.n_words)").alias("n_dst"),
            group_weight.cast("long").alias("group_weight"),
        )
        .count()
        .withColumn("weight", col("count") + col("group_weight"))
        .select(
            "src",
            "dst",
            "weight",
            _similarity("weight").alias("sim"),
            "group_weight",
            _similarity("group_weight").alias("group_sim"),
            "n_src",
            "n_dst",
        )
    )


def _similarity(weight_col: str) -> Column:
    return jaccard_similarity(col(weight_col), col("n_src"), col("n_dst"))
