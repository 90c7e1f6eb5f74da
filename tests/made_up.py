"""Source tables for tests. All users, words and weights are synthetic."""

from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from wordprint.sources.tables import get_table_path

UNLABELED_TAG = 10120000
COMMUNITY_IDS = (7000000, 8000000)
TOPIC_TAGS = (7000000, 8000000, 9400000, 10010000)
# The saved model omits one of TOPIC_TAGS and includes one tag that no user has.
MODEL_TAGS = (7000000, 8000000, 10010000, 10990000)

# Words that break naive CSV handling, comparison or sorting.
EDGE_CASE_WORDS = (
    *(
        "",
        " ",
        "null",
        "NA",
        "007",
        "userid",
        "#tag",
        "a,b",
        'say "hi"',
        '"',
        "back\\",
        "a.b`c",
    ),
    *(
        "two\nlines",
        "dos\r\nline",
        "tab\tbed",
        "Word",
        "word",
        "word ",
        " word",
        "x.0,y",
    ),
    *("café", "café", "Жук", "жук", "ｚ", "\U0001f33e"),
)

_ID_TYPE = pa.int64()
TABLE_SCHEMAS = {
    "user_word_raw": {
        "user_id": _ID_TYPE,
        "word": pa.string(),
        "message_count": pa.int64(),
        "counted_at": pa.timestamp("us"),
    },
    "user_tags": {"user_id": _ID_TYPE, "tag_id": _ID_TYPE},
    "user_degrees": {
        "user_id": _ID_TYPE,
        "retweet_out_degree": _ID_TYPE,
        "like_out_degree": _ID_TYPE,
    },
    "user_memberships": {
        "user_id": _ID_TYPE,
        "tag_id": _ID_TYPE,
        "membership": pa.float64(),
    },
    "curated_keywords": {"word": pa.string()},
    "model_keywords": {"word": pa.string()},
    "model_tags": {"tag_index": _ID_TYPE, "tag_id": _ID_TYPE},
    "model_weights": {
        "layer": _ID_TYPE,
        "unit": _ID_TYPE,
        "activation": pa.string(),
        "bias": pa.float64(),
        "weights": pa.list_(pa.float64()),
    },
}


def write_file(path: Path, table_name: str, rows) -> str:
    schema = pa.schema(TABLE_SCHEMAS[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def write_tables(data_dir: Path, **rows) -> str:
    """Write all source tables. Omitted tables are written empty; pass ``None`` to skip a table."""
    for table_name in TABLE_SCHEMAS:
        if rows.get(table_name, ()) is not None:
            write_file(
                Path(get_table_path(data_dir, table_name)),
                table_name,
                rows.get(table_name, ()),
            )
    return str(data_dir)


def make_model_rows(words) -> dict[str, list]:
    """Return unordered table rows for a randomly initialized model over the given words."""
    rng = Random(1)
    weights = [
        (
            layer,
            unit,
            "sigmoid" if layer == 3 else "relu",
            rng.gauss(0, 0.3),
            [rng.gauss(0, 0.3) for _ in range(n_inputs)],
        )
        for layer, (n_inputs, n_units) in enumerate(
            pairwise([len(words), 6, 5, 4]), start=1
        )
        for unit in range(n_units)
    ]
    return {
        "model_keywords": list(zip(words)),
        "model_tags": list(enumerate(MODEL_TAGS))[::-1],
        "model_weights": weights[::-1],
    }


def make_engaged_user_rows(user_ids) -> dict[str, list]:
    return {
        "user_degrees": [(user_id, 3, 5) for user_id in user_ids],
        "user_memberships": [(user_id, COMMUNITY_IDS[0], 0.5) for user_id in user_ids],
    }


def make_edge_case_rows() -> dict[str, list]:
    """Return a small dataset with nulls, duplicates, corrections, extreme IDs, near-duplicate users and an outlier user."""
    rng = Random(7)
    curated_words = [*EDGE_CASE_WORDS, *(f"w{i}" for i in range(94))]
    uncurated_words = [
        "UserID",
        "WORD",
        "w1 ",
        "x" * 5000,
        *(f"u{i}" for i in range(8)),
    ]
    extreme_ids = [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1]
    user_ids = extreme_ids + [rng.getrandbits(62) for _ in range(134)]
    near_duplicate_ids = user_ids[-14:]
    outlier_id = user_ids[10]

    def make_count_row(user_id, word, message_count):
        return (
            user_id,
            word,
            message_count,
            datetime(2025, 5, 27) + timedelta(hours=rng.randrange(170)),
        )

    counts, tags = [], []
    for index, user_id in enumerate(user_ids):
        topic = index % len(TOPIC_TAGS)
        if user_id in near_duplicate_ids:
            counts += [
                make_count_row(user_id, word, 5)
                for word in curated_words[10 : 16 + index % 3]
            ]
        elif index % 29 != 28:
            words = [
                *curated_words[topic::4],
                curated_words[-1],
                curated_words[-1],
                *uncurated_words[topic::4] * 2,
            ]
            for word in rng.choices(words, k=rng.randint(1, 14)):
                counts += [
                    make_count_row(user_id, word, rng.randint(-4, 9)) for _ in range(2)
                ]
        candidate_tags = [TOPIC_TAGS[topic], rng.choice(TOPIC_TAGS), UNLABELED_TAG]
        tags += [
            (user_id, tag)
            for tag in rng.choice(
                [
                    candidate_tags[:1],
                    candidate_tags[:2],
                    candidate_tags[2:],
                    candidate_tags,
                    [],
                ]
            )
        ]
    counts += [make_count_row(outlier_id, word, 90_000) for word in curated_words[::2]]
    tags.append((outlier_id, UNLABELED_TAG))

    degrees = [
        (user_id, *rng.choice([(3, 5), (3, 5), (9, 70), (2, 9)]))
        for user_id in user_ids
    ]
    degrees += [(user_ids[-1] + 1, 3, 4), (user_ids[-1] + 1, -2, 5)]
    memberships = [
        (user_id, community_id, rng.choice([0.2, 0.3, 0.31, 0.9, 1.5]))
        for user_id in user_ids
        for community_id in COMMUNITY_IDS
    ]
    engaged_rows = make_engaged_user_rows(
        [*extreme_ids, *near_duplicate_ids, outlier_id]
    )

    def add_nulls_and_duplicates(rows):
        rows_with_nulls = [
            tuple(
                None if col_index == row_index % len(row) else value
                for col_index, value in enumerate(row)
            )
            for row_index, row in enumerate(rng.sample(rows, 12))
        ]
        rows = [
            *rows,
            *rows_with_nulls,
            *rows_with_nulls[:4],
            *rng.sample(rows, 15),
            (None,) * len(rows[0]),
        ]
        return rng.sample(rows, len(rows))

    return {
        "user_word_raw": add_nulls_and_duplicates(counts),
        "user_tags": add_nulls_and_duplicates(tags),
        "user_degrees": add_nulls_and_duplicates(
            degrees + engaged_rows["user_degrees"]
        ),
        "user_memberships": add_nulls_and_duplicates(
            memberships + engaged_rows["user_memberships"]
        ),
        "curated_keywords": add_nulls_and_duplicates(
            list(zip([*curated_words, "never used"]))
        ),
        **make_model_rows([*curated_words[:-10], "u0", "retired"]),
    }
