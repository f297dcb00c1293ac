"""Shards, places and slot maps over small built tables."""

import numpy as np
import pytest

from logtally.llm.sharding import assign, document_shards, first_map, load_map, rebalanced, save_map, shard_documents


def test_places_have_no_gaps_and_bytes_are_near_equal(spark, data_root):
    rows = document_shards(spark, f"{data_root}/sf0.01").toPandas()
    shards = rows.groupby("shard")
    assert len(rows) == 1000 and set(rows.shard) == set(range(40))
    for _, own in shards:
        assert sorted(own.slot) == list(range(len(own)))
    sizes = shards["size"].sum()
    assert sizes.max() < 1.1 * sizes.mean()


def test_odd_rows_all_get_places(spark):
    rows = [(None, None, 1), (None, "a", 1), (7, "x" * 100_000, 1), *[(8, "same", 1)] * 50, (9, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int")
    out = shard_documents(docs, shards=3, slots=64).toPandas()
    assert len(out) == len(rows) and sorted(out.columns) == ["doc_id", "place", "shard", "text"]
    for _, own in out.groupby("shard"):
        assert sorted(own.place) == list(range(len(own)))
    assert shard_documents(docs.limit(0)).count() == 0


def test_a_new_shard_takes_slots_only_into_itself():
    sizes = np.random.default_rng(1).integers(900, 1100, 4096)
    old = first_map(sizes, 40)
    new = rebalanced(old, sizes, 41)
    assert set(new[new != old]) == {40}
    load = np.bincount(new, sizes, 41)
    assert load.max() < 1.03 * load.mean() and load.min() > 0.8 * load.mean()
    gone = rebalanced(old, sizes, 39)
    assert gone.max() == 38 and (gone == old)[old < 39].mean() > 0.95


def test_map_versions_are_kept(spark, scratch):
    path, sizes = f"{scratch}/map", np.arange(16)
    save_map(spark, path, 1, first_map(sizes, 2), sizes)
    save_map(spark, path, 2, rebalanced(first_map(sizes, 2), sizes, 3), sizes)
    with pytest.raises(Exception, match="already exists"):
        save_map(spark, path, 1, first_map(sizes, 4), sizes)
    maps = [dict(load_map(spark, path, v).select("slot", "shard").collect()) for v in (1, 2)]
    assert set(maps[0].values()) == {0, 1} and set(maps[1].values()) == {0, 1, 2}
    docs = spark.range(100).selectExpr("id AS doc_id", "'t' AS text")
    moved = [{r.doc_id: r.shard for r in assign(docs, load_map(spark, path, v), 16).collect()} for v in (1, 2)]
    assert {moved[1][i] for i in moved[0] if moved[0][i] != moved[1][i]} == {2}
