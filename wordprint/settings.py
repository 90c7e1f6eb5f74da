"""Job configuration options and their defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field

SOURCE_TABLES = (
    "user_word_raw",
    "user_tags",
    "user_degrees",
    "user_memberships",
    "curated_keywords",
)
# Settings that affect the weights of a trained model.
TRAINING_SETTINGS = (
    "min_count",
    "hidden_layers",
    "epochs",
    "batch_size",
    "learning_rate",
    "n_shards",
    "rounds_per_epoch",
    "probe_examples",
    "seed",
)


@dataclass(frozen=True)
class Settings:
    """Settings shared by all jobs; each job reads only the ones it needs."""

    # Output directory. If unset, outputs last only as long as the Spark application.
    output_dir: str | None = None
    # Saved model directory. If unset, the model tables are read from the source data directory.
    model_dir: str | None = None
    # A CSV keyword list with the header "Words", used instead of the curated_keywords table.
    keywords_csv: str | None = None
    # An existing extract to train from: the wide matrix and the tag rows. Set both or neither.
    matrix_csv: str | None = None
    tags_csv: str | None = None
    # A wide matrix to score, with any word columns in any order.
    input_matrix: str | None = None
    # Source overrides for batch jobs, keyed by table name: a Parquet path or Spark JDBC options.
    # JDBC options may contain credentials, so they are excluded from the repr.
    table_paths: Mapping[str, str] = field(default_factory=dict)
    databases: Mapping[str, Mapping[str, str]] = field(default_factory=dict, repr=False)
    # Whether to push the per-user, per-word sum down to the database to transfer fewer rows. The
    # database must compare words by code point. Jobs that need count timestamps fail if this is set.
    sum_in_database: bool = False
    # Where to publish results for external consumers, one folder per job. Defaults to output_dir.
    publish_dir: str | None = None
    # Compression codec for the wide matrix, such as "gzip". Its many zeros compress very well.
    matrix_compression: str = "none"
    # Whether to resume a job's last run if it was interrupted and had the same settings.
    resume: bool = True

    # The tag that marks a user as not yet labeled.
    unlabeled_tag: int = 10120000
    # Minimum message count for a word to be attributed to a user (inclusive).
    min_count: int = 5
    # Thresholds for an engaged user: activity (inclusive) and group membership by tag (exclusive).
    min_retweets: int = 3
    min_likes: int = 5
    membership_cuts: Mapping[int, float] = field(
        default_factory=lambda: {7000000: 0.2, 8000000: 0.3}
    )

    # Classifier architecture and training hyperparameters.
    hidden_layers: tuple[int, ...] = (16, 12)
    epochs: int = 5
    batch_size: int = 64
    learning_rate: float = 0.001
    # Fraction of the examples used to train a released model.
    train_fraction: float = 1.0
    # Fraction used for training in evaluation jobs; the rest is the holdout set.
    trial_fraction: float = 0.8
    # Minimum score for a tag to be predicted (inclusive).
    label_threshold: float = 0.4
    # Number of parallel training tasks. The default depends on the example count and cluster size;
    # a fixed value makes the weights reproducible on any cluster.
    n_shards: int | None = None
    # Shard merges per epoch. Defaults to half the square root of the epoch's batch count. More
    # rounds approximate single-machine training more closely, but each costs a Spark job.
    rounds_per_epoch: int | None = None
    # Each merge is checked for overshooting on a seeded sample of at most this many examples.
    probe_examples: int = 2048

    # Spectral clustering: the edge weighting ("binary", "sim" or "dis"), the number of clusters,
    # and the number of k-means initializations.
    affinity: str = "binary"
    n_clusters: int = 10
    n_init: int = 100
    # Number of concurrent Louvain initializations; the best result is kept.
    louvain_starts: int = 4
    # Fraction of edges kept by pruning, highest similarity first.
    keep_fraction: float = 0.2
    # Density clustering: the neighbourhood radius, and the users needed in it for a core point.
    eps: float = 0.5
    min_samples: int = 10
    # Number of nearest neighbours per user, for both neighbour lists and voting.
    n_neighbours: int = 10
    # Fraction of the true nearest neighbours' total similarity that approximate search must reach.
    neighbour_recall: float = 0.93

    # The incremental batch for the merge jobs: a Parquet path of word counts or, if unset, the
    # source table's rows on or after the start date.
    batch_path: str | None = None
    batch_start: str = "2025-06-01"
    # Batches are identified by content. Set an ID to distinguish two batches with identical rows.
    batch_id: str | None = None
    # Number of micro-batches in which a stream processes its file backlog. More are used if a
    # micro-batch would otherwise exceed max_batch_files.
    stream_batches: int = 3
    max_batch_files: int = 1000
    # Whether a stream replays all of its input into new tables when its word list, cohort, model
    # or minimum count has changed. Otherwise it fails with an error.
    replay_streams: bool = False

    seed: int = 0

    def __post_init__(self) -> None:
        if bool(self.matrix_csv) != bool(self.tags_csv):
            raise ValueError("matrix_csv and tags_csv must be set together")
        if unknown_tables := {*self.table_paths, *self.databases} - {*SOURCE_TABLES}:
            raise ValueError(
                f"table_paths or databases names unknown tables: {sorted(unknown_tables)}"
            )
        for name in (
            "train_fraction",
            "trial_fraction",
            "keep_fraction",
            "neighbour_recall",
        ):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
        for name in (
            "min_count",
            "epochs",
            "batch_size",
            "n_shards",
            "rounds_per_epoch",
            "probe_examples",
            "n_clusters",
            "n_init",
            "min_samples",
            "n_neighbours",
            "louvain_starts",
            "stream_batches",
            "max_batch_files",
        ):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @classmethod
    def from_values(cls, values: Mapping) -> "Settings":
        """Build settings from parsed JSON, restoring the tuples and integer keys that JSON lacks."""
        values = dict(values)
        if "hidden_layers" in values:
            values["hidden_layers"] = tuple(values["hidden_layers"])
        if "membership_cuts" in values:
            thresholds = values["membership_cuts"]
            values["membership_cuts"] = {
                int(tag): float(threshold) for tag, threshold in thresholds.items()
            }
        return cls(**values)


DEFAULTS = Settings()
