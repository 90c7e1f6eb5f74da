"""Neighbourhood operators: nearest neighbours, tag voting, label propagation and tag cohesion.

``user_tags`` always holds distinct ``(user_id, tag_id)`` rows with valid tags only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr

from wordprint.operators.cohorts import anti_join_users, semi_join_users, distinct_users
from wordprint.operators.graph import UserGraph
from wordprint.operators.labels import fit_tags, build_label_vectors, explode_per_class
from wordprint.operators.pairs import symmetrize_pairs
from wordprint.operators.ranking import top_k
from wordprint.operators.tiles import Vectors
from wordprint.operators.walks import graph_walk
from wordprint.sizing import broadcast_if_small, prepare_lookup_table
from wordprint.sources.scratch import materialize, delete_materialized
from wordprint.sources.tables import create_small_df


def top_k_neighbours(pairs: DataFrame, k: int, of: str = "user_id") -> DataFrame:
    """Keep the ``k`` most similar neighbours per ``of`` key, breaking ties by smallest id."""
    return top_k(pairs, [of], [desc("sim"), "neighbour_id"], k)


def nearest_neighbours(
    graph: UserGraph, k: int, candidates: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, position, neighbour_id, weight, sim)`` for each user's exact top ``k``.

    If ``candidates`` is given, only those users can be neighbours. A group's members are equally
    similar to any user who shares no rare word with them, so only the smallest ids of each group
    need to be considered.
    """
    direct_pairs = symmetrize_pairs(graph.links).selectExpr(
        "src AS user_id", "dst AS neighbour_id", "weight", "sim"
    )
    eligible_members = graph.members.selectExpr(
        "group AS dst", "user_id AS neighbour_id"
    )
    if candidates is not None:
        candidate_ids = prepare_lookup_table(
            candidates.select(col("user_id").alias("neighbour_id"))
        )
        direct_pairs = direct_pairs.join(candidate_ids, "neighbour_id", "left_semi")
        eligible_members = eligible_members.join(
            candidate_ids, "neighbour_id", "left_semi"
        )
    nearest = top_k_neighbours(direct_pairs, k)

    if graph.n_groups:
        # Keep k + 1 members, because one may be a self-match that is filtered out later.
        representatives = materialize(
            top_k(eligible_members, ["dst"], ["neighbour_id"], k + 1)
        )
        group_pairs = symmetrize_pairs(graph.group_links).selectExpr(
            "src group", "dst", "weight", "sim"
        )
        # Prune groups by their first member: the top neighbours all come from the top groups.
        first_members = group_pairs.join(
            broadcast_if_small(representatives.filter("position = 1")), "dst"
        )
        nearest_groups = top_k_neighbours(first_members, k + 1, of="group").drop(
            "neighbour_id", "position"
        )
        group_neighbours = nearest_groups.join(
            broadcast_if_small(representatives), "dst"
        )
        group_neighbours = top_k_neighbours(group_neighbours, k + 1, of="group")
        member_pairs = graph.members.join(
            prepare_lookup_table(group_neighbours), "group"
        )
        nearest = top_k_neighbours(
            nearest.unionByName(
                member_pairs.filter("user_id <> neighbour_id").drop("group", "dst")
            )
            .groupBy("user_id", "neighbour_id")
            .agg(F.max("weight").alias("weight"), F.max("sim").alias("sim")),
            k,
        )
    return nearest.select("user_id", "position", "neighbour_id", "weight", "sim")


def vote_tags(graph: UserGraph, user_tags: DataFrame, n_voters: int) -> DataFrame:
    """Score untagged users' tags by a similarity-weighted vote of the nearest tagged neighbours."""
    tagged_users = distinct_users(user_tags)
    voters = anti_join_users(
        nearest_neighbours(graph, n_voters, tagged_users), tagged_users
    ).withColumn("all_sim", F.sum("sim").over(Window.partitionBy("user_id")))
    return (
        voters.join(
            user_tags.withColumnRenamed("user_id", "neighbour_id"), "neighbour_id"
        )
        .groupBy("user_id", "tag_id")
        .agg(
            count("*").cast("int").alias("n_votes"),
            (F.sum("sim") / F.max("all_sim")).alias("vote_share"),
        )
    )


def propagate_tags(sets: DataFrame, user_tags: DataFrame, n_steps: int) -> DataFrame:
    """Return the untagged users' positive ``(user_id, tag_id, score)`` after ``n_steps``.

    Tagged users hold 1 for their tags throughout. At each step all others, who start at 0, take
    the similarity-weighted mean of their neighbours (Zhu and Ghahramani, 2002).
    """
    tagged_users = distinct_users(user_tags)
    walk = graph_walk(sets, "sim", fixed=tagged_users)
    user_tags = semi_join_users(user_tags, walk.users)
    tags = fit_tags(user_tags)
    if not tags:
        return create_small_df(
            user_tags.sparkSession, "user_id long, tag_id long, score double"
        )
    label_cols = (col("labels")[index].alias(f"x{index}") for index in range(len(tags)))
    labels = build_label_vectors(user_tags, tags).select("user_id", *label_cols)
    initial = current = Vectors.from_rows(labels, walk.n_users).stored()
    for _ in range(n_steps):
        previous = current
        current = walk.step(current, plus=[initial])
        if previous is not initial:
            delete_materialized(previous.blocks)
    untagged_rows = anti_join_users(current.to_rows(), tagged_users)
    scores = untagged_rows.select(
        "user_id", array(*untagged_rows.columns[1:]).alias("scores")
    )
    return (
        explode_per_class(scores, tags, score="scores")
        .filter("score > 0")
        .drop("tag_index")
    )


def compute_tag_cohesion(graph: UserGraph, user_tags: DataFrame) -> DataFrame:
    """Count the internal and boundary edges of each tag's users. Expects a materialized graph."""
    same_tag_totals = graph.neighbour_totals(user_tags).selectExpr(
        "user_id", "tag_id", "degree AS inside", "sim_sum AS inside_sim"
    )
    # Internal edges are counted at both endpoints, so their total is halved.
    return (
        graph.neighbour_totals()
        .join(user_tags, "user_id")
        .join(same_tag_totals, ["user_id", "tag_id"], "left")
        .fillna({"inside": 0})
        .groupBy("tag_id")
        .agg(
            expr("count(*) AS n_users"),
            expr("sum(inside) DIV 2 AS inside_edges"),
            expr("sum(degree - inside) AS boundary_edges"),
            expr("sum(degree - inside) / sum(degree) AS leaving_share"),
            expr("try_divide(sum(inside_sim), sum(inside)) AS mean_inside_sim"),
        )
    )
