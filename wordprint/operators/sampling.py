"""Seeded splits of exact size, which ``sample`` and ``randomSplit`` do not guarantee.

Users are ordered by a hash of the seed and their id, so a split is independent of the input's row
order and partitioning. Each function expects one row per user.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, md5, when

from wordprint.operators.ranking import add_row_numbers

TRAIN = "train"
TEST = "test"


def with_split(users: DataFrame, train_fraction: float, seed: int) -> DataFrame:
    """Add ``split``: 'train' for exactly ``round(train_fraction * n)`` users, else 'test'."""
    if train_fraction == 1:
        return users.withColumn("split", lit(TRAIN))
    numbered, n_users = _number_users_randomly(users, seed)
    split = when(col("number") < round(train_fraction * n_users), TRAIN).otherwise(TEST)
    return numbered.withColumn("split", split).drop("number")


def with_folds(users: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a zero-based ``fold`` column such that fold sizes differ by at most one."""
    numbered, _ = _number_users_randomly(users, seed)
    return numbered.withColumn("fold", (col("number") % n_folds).cast("int")).drop(
        "number"
    )


def _number_users_randomly(users: DataFrame, seed: int) -> tuple[DataFrame, int]:
    sort_key = md5(concat(lit(f"{seed}:"), col("user_id").cast("string")))
    numbered, n_users = add_row_numbers(
        users.withColumn("lot", sort_key), ["lot", "user_id"]
    )
    return numbered.drop("lot"), n_users
