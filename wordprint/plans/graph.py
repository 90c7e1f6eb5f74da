"""Jobs on the graph that links engaged users who share a keyword."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide

from wordprint.operators import estimates, neighbours
from wordprint.operators.graph import (
    NEIGHBOUR_TOTAL_COLUMNS,
    set_sizes,
    similarity_edges,
    build_user_graph,
    word_sets,
    compute_word_usage,
)
from wordprint.operators.neighbour_search import search_neighbours
from wordprint.operators.pruning import pruned_graph
from wordprint.operators.similar_sets import look_alikes
from wordprint.operators.totals import filter_by_keywords, users_per_word
from wordprint.operators.walks import normalized_adjacency
from wordprint.plans.definitions import edges_sql, with_shared_ctes
from wordprint.plans.inputs import Inputs
from wordprint.session import run_concurrently
from wordprint.settings import DEFAULTS, Settings
from wordprint.sources.csv_files import build_edge_list_schema
from wordprint.sources.outputs import Run, job_run
from wordprint.sources.scratch import materialize

# The sparser graph ignores words with more than this many users and this share of all users.
RARE_WORD_USERS = 10
RARE_WORD_PERCENT = 2
PROPAGATION_STEPS = 10
# Look-alike accounts have at least this similarity, and enough keywords for it to mean something.
LOOK_ALIKE_MIN_SIM = 0.7
LOOK_ALIKE_MIN_WORDS = 5
KEEP_PERCENTS = (5, 10, 20, 50)


def save_edges(run: Run, inputs: Inputs) -> DataFrame:
    """Write the graph's edges as a Parquet table, and return it as read back."""
    return run.table("edges", lambda: similarity_edges(inputs.engaged_sets))


def user_word_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the engaged users' keywords without their counts, which is all that the graph uses."""
    inputs = Inputs(spark, data_dir, settings)
    return inputs.cells(inputs.keywords, inputs.engaged).select("user_id", "word")


USER_WORD_SETS_SQL = with_shared_ctes("FROM word_sets")


def user_word_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each engaged user's keywords."""
    sets = user_word_sets(spark, data_dir, settings)
    return sets.groupBy("user_id").agg(count("*").alias("n_words"))


USER_WORD_COUNTS_SQL = with_shared_ctes(
    "SELECT user_id, count(*) AS n_words FROM word_sets GROUP BY user_id"
)


def keyword_pair_load(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how many pairs of users each keyword links, before paying for the graph."""
    usage = users_per_word(user_word_sets(spark, data_dir, settings))
    load = materialize(
        usage.withColumn("n_pairs", expr("n_users * (n_users - 1) DIV 2"))
    )
    (total,) = load.agg(F.sum(col("n_pairs").cast("double"))).first()
    return load.withColumn("pair_share", try_divide("n_pairs", lit(total or 0.0)))


KEYWORD_PAIR_LOAD_SQL = with_shared_ctes("""
    SELECT *, n_pairs / nullif(sum(n_pairs) OVER (), 0) AS pair_share
    FROM (SELECT word, count(*) AS n_users, n_users * (n_users - 1) // 2 AS n_pairs
          FROM word_sets GROUP BY word)
""")


def similarity_graph(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every edge with its shared keywords, both users' keywords, similarity and distance."""
    return similarity_edges(Inputs(spark, data_dir, settings).engaged_sets)


SIMILARITY_GRAPH_SQL = with_shared_ctes("SELECT *, 1 - sim AS dis FROM edges")


def shared_word_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every edge with just its number of shared keywords."""
    return Inputs(spark, data_dir, settings).graph.edges().drop("sim")


SHARED_WORD_COUNTS_SQL = with_shared_ctes("SELECT src, dst, weight FROM edges")


def similarity_graph_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the graph as a table, and export CSV edge lists by weight, similarity and distance."""
    with job_run(spark, "graph", data_dir, settings) as run:
        edges = save_edges(run, Inputs(spark, data_dir, settings))
        exports = (
            partial(
                run.stage,
                f"edges_by_{measure}",
                partial(build_edge_list_schema(measure).write, edges),
            )
            for measure in ("weight", "sim", "dis")
        )
        run_concurrently(spark, exports)
    return edges


def graph_vertices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Give each engaged user's keywords, edges, and summed edge weight and similarity."""
    inputs = Inputs(spark, data_dir, settings)
    users = set_sizes(inputs.engaged_sets)
    totals = inputs.graph.neighbour_totals()
    return users.join(totals, "user_id", "left").fillna(
        0, list(NEIGHBOUR_TOTAL_COLUMNS)
    )


GRAPH_VERTICES_SQL = with_shared_ctes("""
    SELECT user_id, n_words, count(sim) AS degree, coalesce(sum(weight), 0)::BIGINT AS weight_sum,
           coalesce(sum(sim), 0) AS sim_sum
    FROM (SELECT user_id, count(*) AS n_words FROM word_sets GROUP BY user_id)
    LEFT JOIN neighbours USING (user_id) GROUP BY ALL
""")


def graph_adjacency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Give the graph as a symmetric sparse matrix, also normalized by both users' degrees."""
    return normalized_adjacency(Inputs(spark, data_dir, settings).engaged_sets)


GRAPH_ADJACENCY_SQL = with_shared_ctes("""
    SELECT user_id AS src, neighbour_id AS dst, sim,
           1 / sqrt(count(*) OVER (PARTITION BY user_id)
                    * count(*) OVER (PARTITION BY neighbour_id)) AS normalized
    FROM neighbours
""")


def prune_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the most similar ``keep_fraction`` of the edges, ties included, and read them back.

    Of a large graph little more is stored than is kept, and of a small one no pair at all.
    """

    def write(path: str) -> None:
        sets = Inputs(spark, data_dir, settings).engaged_sets
        graph = pruned_graph(sets, settings.keep_fraction, settings.seed)
        build_edge_list_schema("sim").write(graph.edges(), path)

    with job_run(spark, "pruned_graph", data_dir, settings) as run:
        return build_edge_list_schema("sim").read(spark, run.stage("edges", write))


PRUNED_EDGES_SQL = with_shared_ctes("FROM pruned_edges")


def rare_keyword_graph(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a sparser graph from only those keywords that are rare enough to tell users apart."""
    sets = Inputs(spark, data_dir, settings).engaged_sets
    usage = compute_word_usage(sets)
    limit = max(RARE_WORD_USERS, usage.n_users * RARE_WORD_PERCENT // 100)
    rare_sets = word_sets(
        filter_by_keywords(sets, usage.words.filter(col("n_users") <= limit))
    )
    return build_user_graph(rare_sets).edges()


RARE_SETS_SQL = """(
    FROM word_sets QUALIFY count(*) OVER (PARTITION BY word)
        <= greatest(10, 0.02 * count(DISTINCT user_id) OVER ()))"""
RARE_KEYWORD_GRAPH_SQL = with_shared_ctes(
    f"SELECT src, dst, weight, sim FROM ({edges_sql(RARE_SETS_SQL)})"
)


def nearest_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each engaged user's most similar engaged users."""
    graph = Inputs(spark, data_dir, settings).graph
    return neighbours.nearest_neighbours(graph, settings.n_neighbours)


NEAREST_USERS_SQL = with_shared_ctes("""
    SELECT user_id, (row_number() OVER nearest_first)::INT AS position, neighbour_id, weight, sim
    FROM neighbours WINDOW nearest_first AS (PARTITION BY user_id ORDER BY sim DESC, neighbour_id)
    QUALIFY position <= 10
""")


def neighbour_tag_vote(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest tags for untagged engaged users by a vote of their most similar tagged neighbours."""
    inputs = Inputs(spark, data_dir, settings)
    graph = build_user_graph(inputs.engaged_sets, across=inputs.real_tags)
    return neighbours.vote_tags(graph, inputs.real_tags, settings.n_neighbours)


NEIGHBOUR_TAG_VOTE_SQL = with_shared_ctes("""
    WITH voters AS (
        FROM neighbours WHERE user_id NOT IN (FROM labeled) AND neighbour_id IN (FROM labeled)
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sim DESC, neighbour_id) <= 10),
    shares AS (SELECT *, sim / sum(sim) OVER (PARTITION BY user_id) AS share FROM voters)
    SELECT shares.user_id, tag_id, count(*)::INT AS n_votes, sum(share) AS vote_share
    FROM shares JOIN real_tags ON real_tags.user_id = neighbour_id GROUP BY ALL
""")


def tag_propagation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Spread hand-given tags along the graph, so that they also reach users several links away."""
    inputs = Inputs(spark, data_dir, settings)
    return neighbours.propagate_tags(
        inputs.engaged_sets, inputs.real_tags, PROPAGATION_STEPS
    )


TAG_PROPAGATION_SQL = with_shared_ctes("""
    WITH RECURSIVE shares AS (
        SELECT *, sim / sum(sim) OVER (PARTITION BY user_id) AS share
        FROM neighbours ANTI JOIN labeled USING (user_id)),
    arrivals AS (
        SELECT 0 AS step, user_id, tag_id, 1::DOUBLE AS amount FROM real_tags
        UNION ALL
        SELECT step + 1, shares.user_id, tag_id, sum(share * amount)
        FROM arrivals JOIN shares ON neighbour_id = arrivals.user_id WHERE step < 10 GROUP BY ALL)
    SELECT user_id, tag_id, sum(amount) AS score FROM arrivals WHERE step > 0 GROUP BY ALL
""")


def tag_cohesion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how far each tag's users keep to themselves in the graph."""
    inputs = Inputs(spark, data_dir, settings)
    return neighbours.compute_tag_cohesion(inputs.graph.stored(), inputs.real_tags)


TAG_COHESION_SQL = with_shared_ctes("""
    SELECT own.tag_id, count(DISTINCT own.user_id) AS n_users,
           count(other.tag_id) // 2 AS inside_edges,
           count(*) - count(other.tag_id) AS boundary_edges,
           boundary_edges / (2 * inside_edges + boundary_edges) AS leaving_share,
           avg(sim) FILTER (other.tag_id IS NOT NULL) AS mean_inside_sim
    FROM neighbours JOIN real_tags own USING (user_id)
    LEFT JOIN real_tags other ON other.user_id = neighbour_id AND other.tag_id = own.tag_id
    GROUP BY own.tag_id
""")


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find look-alike accounts among all users, whose full graph would be too large to build."""
    inputs = Inputs(spark, data_dir, settings)
    sets = word_sets(inputs.cells(inputs.keywords))
    return look_alikes(sets, LOOK_ALIKE_MIN_SIM, LOOK_ALIKE_MIN_WORDS, settings.seed)


def approx_nearest_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List nearly the most similar users of each engaged user, to a recall that is measured."""
    sets = Inputs(spark, data_dir, settings).engaged_sets
    return search_neighbours(
        sets, settings.n_neighbours, settings.neighbour_recall, settings.seed
    )


def approx_prune_cut(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the similarity cuts that keep several shares of the edges, before pruning."""
    sets = Inputs(spark, data_dir, settings).engaged_sets
    return estimates.estimate_cuts(sets, KEEP_PERCENTS, settings.seed)


def approx_graph_degrees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each engaged user's edges, and so the graph's size, without building it."""
    return estimates.estimate_degrees(Inputs(spark, data_dir, settings).engaged_sets)
