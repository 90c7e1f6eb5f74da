"""Prune the user graph to its most similar fraction of edges, computing the links only once.

The exact similarity cutoff is known only after all pairs have been computed, and most of them are
then discarded. So a sample is first used to estimate a conservative lower bound on the cutoff
(after Floyd and Rivest, 1975). A single full pass materializes the links at or above that bound and
only counts the rest. The cutoff is then computed from the materialized links, which also verifies
that the bound was low enough.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, pmod

from wordprint.functions.expressions import seeded_hash
from wordprint.operators.graph import UserGraph, build_user_graph, compute_word_usage
from wordprint.sources.scratch import delete_materialized

log = logging.getLogger(__name__)

# The lower bound is the cutoff for a sample of about SAMPLE_USERS users, with SAMPLING_MARGIN added
# to the keep fraction. Both affect how much is materialized, never the result.
SAMPLE_USERS = 5_000
SAMPLING_MARGIN = 0.05


def pruned_graph(
    sets: DataFrame, keep_fraction: float, seed: int, sample_users: int = SAMPLE_USERS
) -> UserGraph:
    """Return ``build_user_graph(sets).pruned(keep_fraction)``, materializing a large graph's links.

    If the graph is too small to sample, its links are recomputed on every read instead.
    """
    usage = compute_word_usage(sets)
    graph = build_user_graph(sets, usage=usage)
    n_buckets = usage.n_users // sample_users
    if n_buckets <= 1:
        return graph.pruned(keep_fraction)
    sample = sets.filter(pmod(seeded_hash(seed, "user_id"), n_buckets) == 0)
    lower_bound = build_user_graph(sample).cut(keep_fraction + SAMPLING_MARGIN)
    return prune_with_lower_bound(graph, keep_fraction, lower_bound or 0.0)


def prune_with_lower_bound(
    graph: UserGraph, keep_fraction: float, lower_bound: float
) -> UserGraph:
    """Prune exactly, materializing no links below ``lower_bound``; retry with 0 if too high."""
    if not lower_bound:
        return graph.stored().pruned(keep_fraction)

    # Observe the count in the write stage, where retried tasks are not double-counted.
    ungrouped_metrics = Observation()
    links = graph.links.observe(
        ungrouped_metrics, count_if(col("group_weight") == 0).alias("n_edges")
    )
    filtered_graph = replace(graph, links=links).at_least(lower_bound).stored()
    group_edge_counts = replace(
        graph, links=filtered_graph.links.limit(0)
    ).similarity_counts()
    (n_group_edges,) = group_edge_counts.selectExpr("nvl(sum(n_edges), 0)").first()
    cutoff = filtered_graph.cut(
        keep_fraction, n_group_edges + ungrouped_metrics.get.get("n_edges", 0)
    )
    if cutoff is not None:
        return filtered_graph.at_least(cutoff)

    log.warning(
        "The cut lies below the estimated floor of %g; matching all pairs again",
        lower_bound,
    )
    delete_materialized(filtered_graph.links)
    return prune_with_lower_bound(graph, keep_fraction, 0.0)
