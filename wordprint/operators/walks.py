"""Random walk steps for iterative graph algorithms: averaging over each user's neighbours."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, monotonically_increasing_id

from wordprint.operators.cohorts import distinct_users
from wordprint.operators.set_matrix import SetMatrix, hash_word_sets
from wordprint.operators.tiles import TiledMatrix, Vectors, sum_vectors
from wordprint.operators.totals import users_per_word
from wordprint.session import run_concurrently
from wordprint.sources.scratch import materialize_and_count, delete_materialized

AFFINITIES = ("binary", "sim", "dis")


@dataclass(frozen=True)
class RandomWalk:
    """A graph's transition matrix ``D^-1 A``, as one matrix plus a product of sparse factors.

    Neither stores the edges, so storage grows only with the size of the users' word sets.

    Attributes:
        users: ``(user_id, strength)`` and any other aggregates, for each user with an edge.
        n_users: The number of rows in ``users``.
        direct: The full matrix, or a diagonal matrix that cancels the factor product's diagonal.
        factors: Matrices that, applied in order, map from users to words and back to users.
    """

    users: DataFrame
    n_users: int
    direct: SetMatrix | TiledMatrix
    factors: Sequence[TiledMatrix] = ()

    def step(self, vectors: Vectors, plus: Sequence[Vectors] = ()) -> Vectors:
        """Compute each user's weighted neighbour mean, add ``plus``, and materialize the result."""
        terms = [self.direct.terms(vectors), *plus]
        intermediate = vectors
        if self.factors:
            for factor in self.factors[:-1]:
                intermediate = sum_vectors(
                    [factor.terms(intermediate)], intermediate.n_ids
                )
            terms.append(self.factors[-1].terms(intermediate))
        return sum_vectors(terms, max(self.n_users, intermediate.n_ids)).stored()


def linked_users(word_sets: DataFrame, affinity: str) -> tuple[DataFrame, int]:
    """Materialize and count ``(user_id, words, degree, strength)`` for users with a nonzero edge."""
    if affinity not in AFFINITIES:
        raise ValueError(f"The affinity must be one of {', '.join(AFFINITIES)}")
    hashed_sets, n_sets = materialize_and_count(hash_word_sets(word_sets))
    totals = sum_vectors(
        [SetMatrix.from_lists(hashed_sets, n_sets, affinity).total_terms()], n_sets
    )
    totals = totals.to_rows().selectExpr(
        "user_id", "bigint(x0) AS degree", "x1 AS strength"
    )
    users_and_count = materialize_and_count(
        hashed_sets.join(totals.filter("degree > 0"), "user_id")
    )
    delete_materialized(hashed_sets)
    return users_and_count


def graph_walk(
    word_sets: DataFrame, affinity: str, fixed: DataFrame | None = None
) -> RandomWalk:
    """Build the random walk on the user graph, with edge weights of 1 ('binary'), 'sim' or 'dis'.

    Users in ``fixed`` propagate their values to neighbours, but receive zeros from each step.
    """
    users, n_users = linked_users(word_sets, affinity)
    scaled = users.withColumn("scale", 1 / col("strength"))
    if fixed is not None:
        scaled = scaled.join(
            distinct_users(fixed).withColumn("zero", lit(0.0)), "user_id", "left"
        )
        scaled = scaled.withColumn("scale", coalesce("zero", "scale"))
    return RandomWalk(
        users, n_users, SetMatrix.from_lists(scaled, n_users, affinity).stored()
    )


def normalized_adjacency(word_sets: DataFrame) -> DataFrame:
    """Return ``(src, dst, sim, normalized)``; the last is ``1 / sqrt(deg(src) * deg(dst))``."""
    users, n_users = linked_users(word_sets, "binary")
    matrix = SetMatrix.from_lists(
        users.withColumn("scale", F.pow("degree", -0.5)), n_users, "sim"
    )
    return matrix.entries().toDF("src", "dst", "sim", "normalized")


def build_keyword_walk(word_sets: DataFrame) -> RandomWalk:
    """Build the random walk on the graph whose edges are weighted by shared word count.

    The adjacency matrix is the user-word matrix times its transpose, minus the diagonal. Each step
    applies those factors, so its cost scales with the word sets rather than the number of edges.
    """
    words = users_per_word(word_sets).filter("n_users > 1")
    words, n_words = materialize_and_count(
        words.withColumn("id", monotonically_increasing_id())
    )
    shared_words = word_sets.join(words, "word")
    users, n_users = materialize_and_count(
        shared_words.groupBy("user_id").agg(
            F.sum(col("n_users") - 1).alias("strength"), count("*").alias("n_shared")
        )
    )
    diagonal = users.selectExpr(
        "user_id AS src", "user_id AS dst", "-n_shared AS value"
    )
    word_user_entries = shared_words.selectExpr(
        "id AS src", "user_id AS dst", "1D AS value"
    )
    matrix_specs = [
        (_normalize_rows(users, diagonal), n_users, n_users),
        (word_user_entries, n_words, n_users),
        (
            _normalize_rows(users, word_user_entries.toDF("dst", "src", "value")),
            n_users,
            n_words,
        ),
    ]
    builders = (partial(TiledMatrix.from_entries, *spec) for spec in matrix_specs)
    direct, *factors = run_concurrently(users.sparkSession, builders)
    return RandomWalk(users, n_users, direct, factors)


def _normalize_rows(users: DataFrame, entries: DataFrame) -> DataFrame:
    strengths = users.select(col("user_id").alias("src"), "strength")
    return entries.join(strengths, "src").selectExpr(
        "src", "dst", "value / strength AS value"
    )
