from collections import Counter, defaultdict
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import array, col

from tests.llm.corpus import (
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)
from wordprint.llm.queries import shard_manifest
from wordprint.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from wordprint.sources.tables import create_small_df


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = Random(0)
    keys = [0, 1, -1, 2**32 - 1, 2**63 - 1, -(2**63)]
    keys += [rng.randrange(-(2**63), 2**63) for _ in range(500)]
    shard_counts = (1, 2, 8, 1000, 2**31 - 1)
    keys_df = create_small_df(spark, "key long", [(key,) for key in keys])
    shards = keys_df.select(
        "key", array(*(jump_hash(col("key"), n) for n in shard_counts))
    ).collect()
    assert dict(shards) == {
        key: [reference_jump_hash(key, n) for n in shard_counts] for key in keys
    }


def test_adding_shard_moves_keys_evenly_and_only_to_new_shard(spark):
    transitions = (
        spark.range(90_000)
        .groupBy(shard_for_key("id", 8), shard_for_key("id", 9))
        .count()
        .collect()
    )
    assert len(transitions) == 16
    for old_shard, new_shard, n_rows in transitions:
        assert new_shard in (old_shard, 8)
        assert n_rows == pytest.approx(
            10_000 if new_shard == old_shard else 1_250, rel=0.1
        )


def test_slots_are_contiguous_with_null_duplicate_and_skewed_keys(spark):
    rows = (
        [(doc_id, "a") for doc_id in range(300)] + [(7, "b")] * 400 + [(None, None)] * 3
    )
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "shard slot row range number origin"
    )
    sharded_rows = assign_shards(documents_df, 4).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert {row.range for row in sharded_rows} == {"clash"}
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 301

    ids_by_shard = defaultdict(list)
    for row in sorted(sharded_rows, key=lambda row: row.slot):
        assert row.slot == len(ids_by_shard[row.shard])
        ids_by_shard[row.shard].append(-1 if row.doc_id is None else row.doc_id)
    assert all(ids == sorted(ids) for ids in ids_by_shard.values())


def test_manifest_counts_bytes_without_python_udfs(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "123456789"), (4, "é" * 1_000_000)]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    manifest_df = shard_manifest(spark, str(tmp_path))
    assert manifest_df.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,"
        "shard:int,slot:bigint,grown_shard:int>"
    )
    entries = sorted(manifest_df.collect())
    assert [row.size for row in entries] == [1, 1, 10, 2_000_001]
    assert [row.text_crc32 for row in entries[:3]] == [0, 0, 0xCBF43926]
    assert "Python" not in get_executed_plan(manifest_df)


def test_manifest_matches_reference_shard_assignment(spark, medium_tables):
    entries = sorted(shard_manifest(spark, medium_tables).collect())
    shard_sizes = Counter()
    for row in entries:
        key = xxhash.xxh64_intdigest(str(row.doc_id).encode(), seed=42)
        shard = reference_jump_hash(key, 8)
        grown_shard = reference_jump_hash(key, 9)
        assert (row.shard, row.slot, row.grown_shard) == (
            shard,
            shard_sizes[shard],
            grown_shard,
        )
        shard_sizes[shard] += 1
    assert len(shard_sizes) == 8


def test_output_is_partitioned_by_shard(spark, tmp_path):
    documents_df = create_documents_df(
        spark, [(doc_id, "text") for doc_id in range(50)]
    )
    write_shards(documents_df, f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert written_df.filter(col("shard") == shard_for_key("doc_id", 3)).count() == 50


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="n_shards"):
        shard_for_key("doc_id", 0)
