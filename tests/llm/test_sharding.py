import zlib
from collections import Counter

import numpy as np

from kaiten.llm import sharding
from kaiten.llm.sharding import communication_matrix, document_shards, shuffled_shards


def places(frame):
    return sorted(((r.shard, r.slot, r.doc_id) for r in frame.collect()), key=str)


def test_sizes_slots_and_rows(spark, odd_texts):
    docs = [(i, odd_texts[i % 6], 0) for i in range(997)] + [(None, None, None)] * 3 + [(5, odd_texts[5], 0)] * 40
    frame = spark.createDataFrame(docs, "doc_id long, text string, slot int")
    out = shuffled_shards(frame, 7, rows_per_block=50)
    rows = out.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(d[:2] for d in docs)
    by_shard = Counter(r.shard for r in rows)
    assert set(by_shard) == set(range(7)) and max(by_shard.values()) - min(by_shard.values()) <= 1
    for shard, n in by_shard.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert places(out) == places(shuffled_shards(frame.repartition(5), 7, rows_per_block=50))
    assert places(out) != places(shuffled_shards(frame, 7, seed=1, rows_per_block=50))
    assert shuffled_shards(frame.limit(0)).count() == 0


def test_places_are_uniform(spark):
    frame = spark.range(3000).withColumnRenamed("id", "doc_id")
    out = np.array([(r.doc_id, r.shard, r.slot) for r in shuffled_shards(frame, 3, rows_per_block=100).collect()])
    for column in (1, 2):
        assert abs(np.corrcoef(out[:, 0], out[:, column])[0, 1]) < 0.07
    table = np.histogram2d(out[:, 0], out[:, 1], (10, 3))[0]
    assert ((table - 100) ** 2 / 100).sum() < 45


def test_matrix_has_exact_sums_and_hypergeometric_spread(monkeypatch):
    for largest in (10**9, 0):
        monkeypatch.setattr(sharding, "_LARGEST", largest)
        draws = np.array([communication_matrix([40, 0, 61], 4, np.random.default_rng(s)) for s in range(3000)])
        assert (draws.sum(2) == [40, 0, 61]).all() and (draws.sum(1) == [26, 25, 25, 25]).all()
        variance = 40 * (26 / 101) * (75 / 101) * (61 / 100)
        assert abs(draws[:, 0, 0].var() / variance - 1) < 0.1


def test_query_digests(spark, sf0001):
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = document_shards(spark, sf0001).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in docs.items()}
