from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from hirelens.llm import sharding
from tests.llm.rows import documents, odd_documents, words


def sizes(found):
    total = defaultdict(int)
    for row in found:
        total[row["shard"]] += len((row["text"] or "").encode())
    return total


def test_shards_fit_and_split_only_where_needed(spark, monkeypatch):
    monkeypatch.setattr(sharding, "FIRST_BITS", 2)  # so that more bits are needed
    rows = documents(spark, {i: words(i, i % 50) for i in range(300)})
    found = sharding.assign_shards(rows, F.octet_length("text"), 2000).collect()
    total = sizes(found)
    assert len(found) == 300 and max(total.values()) <= 2000
    assert all(r["shard_bytes"] == total[r["shard"]] for r in found)
    for shard in total:  # prefixes are disjoint, and every parent is too large
        parent = [s for s in total if s.startswith(shard[:-1])]
        assert sum(total[s] for s in parent) > 2000
        assert not any(other != shard and other.startswith(shard) for other in total)


def test_equal_rows_and_large_rows(spark):
    rows = documents(spark, [(1, "x" * 40)] * 10 + [(2, "y" * 500), (3, None)])
    found = sharding.assign_shards(rows, F.octet_length("text"), 100).collect()
    total = sizes(found)
    assert len(found) == 12 and sorted(total.values())[-1] == 500
    assert sorted(total.values())[-2] <= 100
    assert all(r["shard_bytes"] == total[r["shard"]] for r in found if r["doc_id"] == 1)


def test_odd_rows_and_columns(spark, tmp_path):
    rows = odd_documents(spark)
    found = sharding.assign_shards(rows, F.octet_length("text"))
    assert found.count() == rows.count() and {r["prefix"] for r in found.collect()} == {"a"}
    assert {r["shard"] for r in found.collect()} == {"s"}
    assert sharding.assign_shards(rows.limit(0), F.octet_length("text")).count() == 0
    sharding.write_shards(rows, str(tmp_path / "shards"), F.octet_length("text"), 300_000)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == rows.count()


def test_whole_documents_are_dealt_out(spark, tmp_path, monkeypatch):
    rows = documents(spark, {i: words(i, i % 50) for i in range(300)})
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(sharding.assign_shards, "__defaults__", (2000, None))  # many small shards
    found = sharding.document_shards(spark, str(tmp_path)).withColumn("part", F.spark_partition_id())
    assert {"doc_id", "text", "lang", "source"} <= set(found.columns)
    assert found.groupBy("shard").agg(F.countDistinct("part").alias("parts")).where("parts > 1").isEmpty()
    shards = {r["doc_id"]: r["shard"] for r in found.collect()}
    assert len(shards) == 300 and len(set(shards.values())) > 1
    few = sharding.assign_shards(rows.select("text", "doc_id"), F.octet_length("text"), 2000, sharding.DOCUMENT_KEY)
    assert {r["doc_id"]: r["shard"] for r in few.collect()} == shards
    sharding.write_shards(rows.drop("shard"), str(tmp_path / "shards"), F.octet_length("text"), 2000,
                          sharding.DOCUMENT_KEY)
    assert {r["doc_id"]: r["shard"] for r in spark.read.parquet(str(tmp_path / "shards")).collect()} == shards
