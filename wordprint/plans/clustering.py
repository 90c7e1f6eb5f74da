"""Jobs that divide the user graph into groups, and describe those groups.

The spectral jobs fail if fewer users have an edge than there are clusters to form.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    to_json,
)

from wordprint.functions.expressions import is_predicted
from wordprint.operators.agreement import carry_numbers, compare_clusterings
from wordprint.operators.cohorts import semi_join_users
from wordprint.operators.communities import contracted_graphs, louvain, louvain_levels
from wordprint.operators.components import connected_components
from wordprint.operators.density import dbscan
from wordprint.operators.graph import word_sets
from wordprint.operators.keywords import (
    cluster_sizes,
    assign_nearest_clusters,
    top_cluster_words,
)
from wordprint.operators.labels import explode_per_class
from wordprint.operators.pruning import pruned_graph
from wordprint.operators.ranking import renumber_groups
from wordprint.operators.spectral import leading_eigenvectors, spectral_clusters
from wordprint.operators.totals import keyword_totals, filter_by_min_count
from wordprint.operators.unions import stack
from wordprint.operators.walks import RandomWalk, graph_walk, build_keyword_walk
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.inputs import Inputs, pinned_run
from wordprint.session import run_concurrently
from wordprint.settings import DEFAULTS, Settings
from wordprint.sizing import prepare_lookup_table
from wordprint.sources.csv_files import CLUSTERS_CSV
from wordprint.sources.outputs import Run, job_run
from wordprint.sources.scratch import materialize
from wordprint.sources.tables import create_small_df

# Eigenvalues beyond the number of clusters, so that a gap after the last cluster can be seen.
EXTRA_EIGENVALUES = 2
TOP_WORDS_PER_CLUSTER = 5
AGREEMENT_SEEDS = 2
# On each level of the hierarchy, no single move may be left that gains more modularity than this.
MAX_MOVE_GAIN = 1e-4


def save_clusters(run: Run, inputs: Inputs) -> DataFrame:
    """Write the spectral clusters as a table and as CSV; return ``(user_id, degree, cluster)``."""

    def compute() -> DataFrame:
        degrees = inputs.walk.users.select("user_id", "degree")
        return degrees.join(
            _run_spectral_clustering(inputs.walk, inputs.settings), "user_id"
        )

    clusters = run.table("cluster_table", compute)
    unnamed = clusters.withColumn("concept", lit(None).cast("string"))
    run.stage("clusters", partial(CLUSTERS_CSV.write, unnamed))
    return clusters


def cluster_engaged_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Link the engaged users who share a keyword, and save the spectral clusters of that graph."""
    with pinned_run(spark, "clustering", data_dir, settings) as (run, inputs):
        return save_clusters(run, inputs.with_keyword_file(run))


def track_clusters_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the users before ``batch_start`` and now, to show who stayed, moved, joined or left.

    The new clusters take over the old numbers such that as many users as possible keep theirs.
    """

    def old_clusters() -> DataFrame:
        is_old = col("counted_at") < lit(settings.batch_start).cast("timestamp_ntz")
        rows = inputs.word_counts.filter(is_old | isnull("counted_at"))
        totals = keyword_totals(rows, inputs.keywords, inputs.engaged)
        sets = word_sets(filter_by_min_count(totals, settings.min_count))
        return _run_spectral_clustering(graph_walk(sets, settings.affinity), settings)

    def new_clusters() -> DataFrame:
        fresh = materialize(_run_spectral_clustering(inputs.walk, settings))
        return carry_numbers(old, fresh, settings.n_clusters)

    with pinned_run(spark, "tracked_clusters", data_dir, settings) as (run, inputs):
        old = run.table("old_clusters", old_clusters)
        new = run.table("new_clusters", new_clusters)
    presence = "if(old_cluster IS NULL, 'new', if(new_cluster IS NULL, 'old', 'both')) AS presence"
    return (
        old.toDF("user_id", "old_cluster")
        .join(new.toDF("user_id", "new_cluster"), "user_id", "full")
        .selectExpr("user_id", presence, "old_cluster", "new_cluster")
    )


def similarity_weighted_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Form spectral clusters in which an edge binds as strongly as its users are similar."""
    walk = graph_walk(Inputs(spark, data_dir, settings).engaged_sets, "sim")
    return walk.users.select("user_id", "strength").join(
        _run_spectral_clustering(walk, settings), "user_id"
    )


def shared_keyword_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Form spectral clusters in which an edge weighs its number of shared keywords.

    This weighting needs no edge to be listed, so the cost is linear in the users. It is the one to
    choose once a graph has grown too large for the other spectral jobs.
    """
    walk = build_keyword_walk(Inputs(spark, data_dir, settings).engaged_sets)
    return walk.users.select("user_id", "strength").join(
        _run_spectral_clustering(walk, settings), "user_id"
    )


def spectral_eigenvalues(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Give the graph's leading eigenvalues; a gap after the n-th speaks for n clusters."""
    walk = Inputs(spark, data_dir, settings).walk
    k = min(walk.n_users, settings.n_clusters + EXTRA_EIGENVALUES)
    values = leading_eigenvectors(walk, k, settings.seed).eigenvalues if k else []
    return create_small_df(
        spark, "position int, eigenvalue double", enumerate(values, start=1)
    )


def spectral_embedding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Give each linked user the coordinates that spectral clustering works on, for reuse."""
    walk = Inputs(spark, data_dir, settings).walk
    spectrum = leading_eigenvectors(walk, settings.n_clusters, settings.seed)
    coordinates = posexplode(array(*spectrum.embedding.columns[1:]))
    rows = spectrum.embedding.select(
        "user_id", coordinates.alias("dimension", "coordinate")
    )
    eigenvalue = lit(spectrum.eigenvalues)[col("dimension")]
    return rows.select(
        "user_id", "dimension", eigenvalue.alias("eigenvalue"), "coordinate"
    )


def cluster_concepts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the spectral clusters with a name for each: the keywords that most of its members use.

    The CSV file holds the name as a JSON list, since a keyword may contain any separator.
    """
    inputs = Inputs(spark, data_dir, settings)

    def compute() -> DataFrame:
        clusters = materialize(_run_spectral_clustering(inputs.walk, settings))
        concepts = prepare_lookup_table(
            top_cluster_words(inputs.engaged_sets, clusters, TOP_WORDS_PER_CLUSTER)
        )
        return clusters.join(concepts, "cluster").select("user_id", *concepts.columns)

    with job_run(spark, "cluster_concepts", data_dir, settings) as run:
        named = run.table("cluster_table", compute)
        as_text = named.withColumn("concept", to_json("concept"))
        run.stage("clusters", partial(CLUSTERS_CSV.write, as_text))
    return named


def assign_users_to_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster the engaged users, then give a cluster to everyone who shares a keyword with them."""
    inputs = Inputs(spark, data_dir, settings)
    cells = materialize(inputs.cells(inputs.keywords))
    sets = word_sets(semi_join_users(cells, inputs.engaged))
    clusters = materialize(
        _run_spectral_clustering(graph_walk(sets, settings.affinity), settings)
    )
    origins = {
        "clustered": clusters,
        "assigned": assign_nearest_clusters(cells, clusters),
    }
    return stack("origin", origins).select("user_id", "origin", "cluster")


def cluster_tag_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Describe each spectral cluster by the tags of its members.

    A row counts the members who have a tag from one ``source``: 'given' by hand, 'predicted' by the
    saved model, or as a 'camp' whose membership cut they pass. ``lift`` sets their ``share`` of the
    cluster against the same share among all clustered users.
    """
    inputs = Inputs(spark, data_dir, settings)
    clusters = materialize(_run_spectral_clustering(inputs.walk, settings))
    scores = explode_per_class(
        inputs.model_scores(clusters), inputs.model.tags, score="scores"
    )
    sources = {
        "given": inputs.labeled,
        "predicted": scores.filter(
            is_predicted(col("score"), settings.label_threshold)
        ),
        "camp": inputs.member_rows,
    }
    in_all_clusters = expr("sum(n_users) OVER (PARTITION BY source, tag_id)")
    return (
        stack(
            "source",
            {name: rows.select("user_id", "tag_id") for name, rows in sources.items()},
        )
        .distinct()
        .join(clusters, "user_id")
        .groupBy("cluster", "source", "tag_id")
        .agg(count("*").alias("n_users"))
        .join(cluster_sizes(clusters), "cluster")
        .select("cluster", "cluster_size", "source", "tag_id", "n_users")
        .withColumn("share", col("n_users") / col("cluster_size"))
        .withColumn("lift", col("share") * inputs.walk.n_users / in_all_clusters)
    )


def louvain_communities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the engaged users into as many communities as give a high modularity."""
    sets = Inputs(spark, data_dir, settings).engaged_sets
    return louvain(sets, settings.seed, settings.louvain_starts)


def louvain_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Give each user's community at every level, from single users up; save each level's graph."""
    inputs = Inputs(spark, data_dir, settings)

    def compute() -> DataFrame:
        levels = louvain_levels(
            sets, settings.seed, settings.louvain_starts, MAX_MOVE_GAIN
        )
        users = materialize(levels.users)
        columns = users.columns[2:]
        for column in columns:
            users = renumber_groups(users, column)
        lists = {
            "communities": array(*columns),
            "modularities": lit(levels.modularities),
        }
        return users.withColumns(lists).drop(*columns)

    with job_run(spark, "communities", data_dir, settings) as run:
        sets = run.table("word_sets", lambda: inputs.engaged_sets)
        users = run.table("levels", compute)
        run.table("graphs", partial(contracted_graphs, sets, users))
    return users


def dbscan_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find dense groups of engaged users with nearly the same keywords; the others are noise."""
    sets = Inputs(spark, data_dir, settings).engaged_sets
    return dbscan(sets, settings.eps, settings.min_samples)


DBSCAN_CLUSTERS_SQL = with_shared_ctes("""
    WITH RECURSIVE close AS (
        SELECT user_id, neighbour_id FROM neighbours WHERE 1 - sim <= 0.5
        UNION SELECT user_id, user_id FROM neighbours),
    core AS (SELECT user_id FROM close GROUP BY user_id HAVING count(*) >= 10),
    reached AS (
        SELECT user_id, user_id AS origin FROM core
        UNION SELECT neighbour_id, origin FROM reached JOIN core USING (user_id)
        JOIN close USING (user_id)),
    origins AS (
        SELECT user_id, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number
        FROM reached GROUP BY user_id)
    SELECT user_id, if(user_id IN (FROM core), 'core', if(number >= 0, 'border', 'noise')) AS role,
           coalesce(number, -1)::INT AS cluster
    FROM (SELECT DISTINCT user_id FROM neighbours) LEFT JOIN origins USING (user_id)
""")


def pruned_graph_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the groups of users that hold together when only the most similar edges are kept."""
    sets = Inputs(spark, data_dir, settings).engaged_sets
    graph = pruned_graph(sets, settings.keep_fraction, settings.seed)
    users = connected_components(graph.skeleton())
    sizes = prepare_lookup_table(
        users.groupBy("component").agg(count("*").alias("component_size"))
    )
    return users.join(sizes, "component").select(
        "user_id", "component", "component_size"
    )


PRUNED_GRAPH_COMPONENTS_SQL = with_shared_ctes("""
    WITH RECURSIVE kept AS (
        SELECT src, dst FROM pruned_edges UNION ALL SELECT dst, src FROM pruned_edges),
    reached AS (
        SELECT src AS user_id, src AS origin FROM kept GROUP BY src HAVING src < min(dst)
        UNION SELECT dst, origin FROM reached JOIN kept ON src = user_id AND dst > origin)
    SELECT user_id, min(origin) AS component,
           count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY user_id
""")


def cluster_method_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show which groups recur across spectral, Louvain and density clustering, and across seeds.

    Returns a row per cluster and other clustering; see ``agreement.compare_clusterings``.
    """
    inputs = Inputs(spark, data_dir, settings)
    sets = inputs.engaged_sets

    def communities(seed: int) -> DataFrame:
        users = louvain(sets, seed, settings.louvain_starts)
        return users.withColumnRenamed("community", "cluster")

    methods = {"density": partial(dbscan, sets, settings.eps, settings.min_samples)}
    for seed in range(settings.seed, settings.seed + AGREEMENT_SEEDS):
        methods[f"louvain_seed_{seed}"] = partial(communities, seed)
        methods[f"spectral_seed_{seed}"] = partial(
            spectral_clusters, inputs.walk, settings.n_clusters, settings.n_init, seed
        )
    return compare_clusterings(
        dict(zip(methods, run_concurrently(spark, methods.values())))
    )


def _run_spectral_clustering(walk: RandomWalk, settings: Settings) -> DataFrame:
    return spectral_clusters(walk, settings.n_clusters, settings.n_init, settings.seed)
