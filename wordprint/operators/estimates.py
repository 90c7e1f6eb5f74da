"""Approximate user graph statistics whose cost does not grow with the number of edges.

Each function takes the materialized ``(user_id, word, n_words)`` from ``graph.word_sets``.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    struct,
)

from wordprint.functions.expressions import seeded_hash
from wordprint.operators.graph import compute_word_usage
from wordprint.operators.pairs import tiled_join
from wordprint.operators.similar_sets import measure_pairs, word_lists
from wordprint.sizing import broadcast_if_small, prepare_lookup_table
from wordprint.sources.scratch import materialize

# Sketches of 2^11 registers have a standard error of 2.3%, and thousands fit in one broadcast.
SKETCH_BITS = 11
# Word matches sampled to estimate similarity percentiles; the standard error is about 0.1 points.
SAMPLED_MATCHES = 300_000


def estimate_degrees(word_sets: DataFrame) -> DataFrame:
    """Estimate each user's degree from the union of their words' HyperLogLog sketches."""
    sketches = word_sets.groupBy("word").agg(
        hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )
    n_neighbours = hll_sketch_estimate(hll_union_agg("sketch")) - 1
    # Repartition by user before the join so that the broadcast sketches are never shuffled.
    return (
        word_sets.repartition("user_id")
        .join(broadcast_if_small(materialize(sketches)), "word")
        .groupBy("user_id", "n_words")
        .agg(greatest(n_neighbours, lit(0)).alias("degree_estimate"))
    )


def estimate_cuts(
    word_sets: DataFrame,
    keep_percents: Sequence[int],
    seed: int,
    n_matches: int = SAMPLED_MATCHES,
) -> DataFrame:
    """Estimate ``(keep_pct, cut)``: the similarity threshold that keeps each percentage of edges.

    Each word's users are hashed into enough buckets to yield about ``n_matches`` same-bucket pairs
    in total. An edge can be sampled once per shared word, so each sample counts as ``1 / weight``.
    """
    n_buckets = max(1, ceil(compute_word_usage(word_sets).n_matches / 2 / n_matches))
    bucket = pmod(seeded_hash(seed, "word", "user_id"), lit(n_buckets))
    bucketed = word_sets.select(struct("word", bucket.alias("number")), "user_id")
    sampled_pairs = tiled_join(
        bucketed.toDF("hand", "src"), bucketed.toDF("hand", "dst"), "hand"
    )
    histogram = (
        measure_pairs(
            sampled_pairs.filter("src < dst").drop("hand"),
            prepare_lookup_table(word_lists(word_sets)),
        )
        .groupBy("sim")
        .agg(F.sum(1 / col("weight")).alias("edges"))
    )
    # The keyword list bounds the number of distinct similarity values that this window sorts.
    running_window = Window.partitionBy("keep_pct").orderBy(desc("sim"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_pct = (
        100 * F.sum("edges").over(running_window) / F.sum("edges").over(total_window)
    )
    return (
        histogram.withColumn("keep_pct", explode(lit(list(keep_percents))))
        .withColumn("kept_pct", cumulative_pct)
        .filter("kept_pct >= keep_pct")
        .groupBy("keep_pct")
        .agg(F.max("sim").alias("cut"))
    )
