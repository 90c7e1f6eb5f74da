"""Training data preparation: features, labels, train/test splits and the CSV extract."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from wordprint.functions.expressions import one_hot
from wordprint.operators import features
from wordprint.operators.cohorts import semi_join_users, shuffle_semi_join_users
from wordprint.operators.labels import (
    fit_tags,
    index_tags,
    build_label_vectors,
    collect_tag_lists,
    tag_overlap,
)
from wordprint.operators.sampling import TEST, TRAIN, with_split
from wordprint.operators.totals import users_per_word
from wordprint.plans.definitions import with_shared_ctes
from wordprint.plans.inputs import Inputs, pinned_run
from wordprint.settings import DEFAULTS, Settings
from wordprint.sources.csv_files import TAG_MAP_CSV, USER_TAGS_CSV, VOCABULARY_CSV
from wordprint.sources.models import write_tag_map, write_vocabulary
from wordprint.sources.outputs import Run, job_run
from wordprint.sources.scratch import materialize
from wordprint.sources.tables import create_small_df
from wordprint.sources.wide_matrix import read_feature_matrix, write_feature_matrix

_ENCODING_SCHEMA = "words array<string>, tags array<long>"


@dataclass(frozen=True)
class Examples:
    """Rows of ``(user_id, indices, counts, labels)`` with the vocabulary and tags that encode them.

    An example is a user with at least one keyword and one manually assigned tag. Only these
    users' words and tags are included.
    """

    rows: DataFrame
    words: list[str]
    tags: list[int]

    @classmethod
    def from_sources(cls, inputs: Inputs) -> "Examples":
        return cls.from_cells(materialize(inputs.training_cells), inputs.labeled)

    @classmethod
    def from_cells(cls, cells: DataFrame, tag_rows: DataFrame) -> "Examples":
        """Build the examples from the labeled users' materialized keyword counts."""
        words = features.fit_words(cells)
        tags = _fit_classes(tag_rows, cells)
        return cls.coded(
            features.build_feature_vectors(cells, words), words, tag_rows, tags
        )

    @classmethod
    def from_extract(
        cls, spark: SparkSession, matrix_path: str, tags_path: str
    ) -> "Examples":
        """Read the examples from an extract's feature matrix and tag CSV files."""
        vectors, words = read_feature_matrix(spark, matrix_path)
        vectors = materialize(vectors)
        tag_rows = USER_TAGS_CSV.read(spark, tags_path)
        return cls.coded(vectors, words, tag_rows, _fit_classes(tag_rows, vectors))

    @classmethod
    def coded(
        cls, vectors: DataFrame, words: list[str], tag_rows: DataFrame, tags: list[int]
    ) -> "Examples":
        """Join feature vectors to label vectors encoded with the given list of classes."""
        labels = build_label_vectors(tag_rows, tags).select("user_id", "labels")
        # Force a sort-merge join: vectors compress so well on disk that Spark would otherwise
        # broadcast the whole matrix.
        return cls(vectors.join(labels.hint("merge"), "user_id"), words, tags)

    @classmethod
    def of_run(cls, run: Run, build_examples: Callable[[], "Examples"]) -> "Examples":
        """Checkpoint the examples, vocabulary and tags as one run stage, and read them back.

        A restarted run therefore resumes with its original examples, even if the source data has
        since changed.
        """

        def write_examples(path: str) -> None:
            examples = build_examples()
            examples.rows.write.parquet(f"{path}/rows")
            encoding = create_small_df(
                run.spark, _ENCODING_SCHEMA, [(examples.words, examples.tags)]
            )
            encoding.write.parquet(f"{path}/coding")

        path = run.stage("examples", write_examples)
        (encoding,) = (
            run.spark.read.schema(_ENCODING_SCHEMA).parquet(f"{path}/coding").collect()
        )
        return cls(run.spark.read.parquet(f"{path}/rows"), *encoding)

    def split(self, train_fraction: float, seed: int) -> "Examples":
        """Add a ``split`` column that assigns ``train_fraction`` of the rows to training."""
        return replace(self, rows=with_split(self.rows, train_fraction, seed))

    def stored(self) -> "Examples":
        return replace(self, rows=materialize(self.rows))


def save_extract(run: Run, inputs: Inputs) -> tuple[str, str]:
    """Write the labeled users' wide feature matrix and tag rows, and return both paths."""
    inputs = inputs.with_keyword_file(run)

    def write_matrix(path: str) -> None:
        write_feature_matrix(
            *_training_vectors(inputs), path, inputs.settings.matrix_compression
        )

    return run.stage("matrix", write_matrix), _save_tag_rows(run, inputs)


def training_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labeled users' keyword totals, i.e. the training matrix in long format."""
    return Inputs(spark, data_dir, settings).training_cells


TRAINING_FEATURES_SQL = with_shared_ctes("FROM training_cells")


def training_extract_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the two CSV inputs for training: the wide feature matrix and the tag rows.

    Returns the non-zero entries of the saved matrix.
    """
    with pinned_run(spark, "extract", data_dir, settings) as (run, inputs):
        matrix_path, _ = save_extract(run, inputs)
    return features.explode_vectors(*read_feature_matrix(spark, matrix_path))


def export_tag_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export only the manually assigned tags to CSV after relabeling, and read them back."""
    with job_run(spark, "tag_export", data_dir, settings) as run:
        return USER_TAGS_CSV.read(
            spark, _save_tag_rows(run, Inputs(spark, data_dir, settings))
        )


def fit_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the labeled users' keyword vocabulary, and return each word's index and user count."""
    word_usage = materialize(
        users_per_word(Inputs(spark, data_dir, settings).training_cells)
    )
    words = features.fit_words(word_usage)
    with job_run(spark, "vocabulary", data_dir, settings) as run:
        path = run.stage("words", lambda path: write_vocabulary(spark, words, path))
    saved_words = features.fit_words(VOCABULARY_CSV.read(spark, path))
    return features.index_words(word_usage, saved_words).select(
        "word", "feature_index", "n_users"
    )


VOCABULARY_SQL = with_shared_ctes("FROM vocabulary")


def feature_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each labeled user's keyword counts as a sparse vector over the fitted vocabulary."""
    vectors, _ = _training_vectors(Inputs(spark, data_dir, settings))
    return vectors


FEATURE_VECTORS_SQL = with_shared_ctes("FROM training_vectors")


def feature_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dense training matrix sorted by user ID, for models that need explicit zeros."""
    vectors, words = _training_vectors(Inputs(spark, data_dir, settings))
    return features.to_dense_vectors(vectors.orderBy("user_id"), len(words))


FEATURE_PIVOT_SQL = with_shared_ctes("""
    SELECT user_id, [coalesce(counts[list_position(indices, i)], 0) FOR i IN range(width)] AS counts
    FROM training_vectors, (SELECT count(*) AS width FROM vocabulary)
""")


def tags_with_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the training tag rows: manually assigned tags of users with at least one keyword."""
    return Inputs(spark, data_dir, settings).example_tag_rows


TAGS_WITH_FEATURES_SQL = with_shared_ctes("FROM example_tag_rows")


def distinct_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct tags that a newly trained model would use as classes."""
    return (
        Inputs(spark, data_dir, settings).example_tag_rows.select("tag_id").distinct()
    )


DISTINCT_TAGS_SQL = with_shared_ctes("SELECT tag_id FROM tag_map")


def fit_tag_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save the tag-to-index mapping, and return it with the number of examples per class."""
    by_tag = Inputs(spark, data_dir, settings).example_tag_rows.groupBy("tag_id")
    class_sizes = materialize(by_tag.agg(count_distinct("user_id").alias("n_users")))
    with job_run(spark, "tag_map", data_dir, settings) as run:
        path = run.stage(
            "tags", lambda path: write_tag_map(spark, fit_tags(class_sizes), path)
        )
    return TAG_MAP_CSV.read(spark, path).join(class_sizes, "tag_id")


TAG_MAP_SQL = with_shared_ctes("FROM tag_map")


def indexed_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the class index to each training tag row."""
    tag_rows = materialize(Inputs(spark, data_dir, settings).example_tag_rows)
    return index_tags(tag_rows, fit_tags(tag_rows))


INDEXED_TAGS_SQL = with_shared_ctes(
    "SELECT user_id, tag_id, tag_index FROM example_tag_rows JOIN tag_map USING (tag_id)"
)


def one_hot_tags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """One-hot encode each training tag row, for single-label classifiers."""
    tag_rows = materialize(Inputs(spark, data_dir, settings).example_tag_rows)
    tags = fit_tags(tag_rows)
    one_hot_col = one_hot(col("tag_index"), len(tags))
    return index_tags(tag_rows, tags).select(
        "user_id", "tag_id", one_hot_col.alias("one_hot")
    )


ONE_HOT_TAGS_SQL = with_shared_ctes("""
    SELECT user_id, tag_id, [(i = tag_index)::INT FOR i IN range(n_classes)] AS one_hot
    FROM example_tag_rows JOIN tag_map USING (tag_id), (SELECT count(*) AS n_classes FROM tag_map)
""")


def multi_hot_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each example's tag row counts per class and its multi-hot label vector."""
    tag_rows = materialize(Inputs(spark, data_dir, settings).example_tag_rows)
    return build_label_vectors(tag_rows, fit_tags(tag_rows))


MULTI_HOT_LABELS_SQL = with_shared_ctes("FROM label_vectors")


def training_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each example's sparse feature vector and label vector."""
    examples = Examples.from_sources(Inputs(spark, data_dir, settings))
    n_features = lit(len(examples.words)).alias("n_features")
    return examples.rows.select("user_id", n_features, "indices", "counts", "labels")


TRAINING_EXAMPLES_SQL = with_shared_ctes("""
    SELECT user_id, (SELECT count(*) FROM vocabulary)::INT AS n_features, indices, counts, labels
    FROM training_vectors JOIN label_vectors USING (user_id)
""")


def train_test_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a seeded, exact-size sample of the examples to 'train' and the rest to 'test'."""
    users = collect_tag_lists(Inputs(spark, data_dir, settings).example_tag_rows)
    return _trial_split(users, settings).select("user_id", "split", "tag_ids")


TRAIN_TEST_SPLIT_SQL = with_shared_ctes("SELECT user_id, split, tag_ids FROM splits")


def train_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sparse feature vectors of a trial's training set."""
    vectors = _trial_split(feature_vectors(spark, data_dir, settings), settings)
    return vectors.filter(col("split") == TRAIN).drop("split")


TRAIN_SPLIT_SQL = with_shared_ctes(
    "FROM training_vectors SEMI JOIN (FROM splits WHERE split = 'train') USING (user_id)"
)


def holdout_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sparse feature vectors of a trial's holdout set."""
    vectors = _trial_split(feature_vectors(spark, data_dir, settings), settings)
    return vectors.filter(col("split") == TEST).drop("split")


HOLDOUT_SPLIT_SQL = with_shared_ctes(
    "FROM training_vectors ANTI JOIN (FROM splits WHERE split = 'train') USING (user_id)"
)


def split_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each example's label vector with its train/test assignment for a trial."""
    labels = multi_hot_labels(spark, data_dir, settings).drop("tag_rows")
    return _trial_split(labels, settings)


SPLIT_LABELS_SQL = with_shared_ctes(
    "SELECT user_id, labels, split FROM label_vectors JOIN splits USING (user_id)"
)


def tag_cooccurrence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how often each pair of tags is assigned to the same user."""
    return tag_overlap(Inputs(spark, data_dir, settings).labeled)


TAG_COOCCURRENCE_SQL = with_shared_ctes("""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY tag_id) AS n FROM real_tags)
    SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
           count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.tag_id < b.tag_id
    GROUP BY a.tag_id, b.tag_id, a.n, b.n
""")


def _fit_classes(tag_rows: DataFrame, users: DataFrame) -> list[int]:
    return fit_tags(shuffle_semi_join_users(tag_rows.distinct(), users))


def _training_vectors(inputs: Inputs) -> tuple[DataFrame, list[str]]:
    keyword_counts = materialize(inputs.training_cells)
    words = features.fit_words(keyword_counts)
    return features.build_feature_vectors(keyword_counts, words), words


def _save_tag_rows(run: Run, inputs: Inputs) -> str:
    return run.stage("tag_rows", lambda path: USER_TAGS_CSV.write(inputs.labeled, path))


def _trial_split(users: DataFrame, settings: Settings) -> DataFrame:
    return with_split(users, settings.trial_fraction, settings.seed)
