"""Operators on vectors, pages and shares, against brute force, exact round trips and plain totals."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import embedding_dedup, metric_tree, mixing, resharding, warc
from pitwall.llm.components import connected_components
from pitwall.llm.small_world import build_graph, search_graph
from pitwall.session import new_work_dir

VECTORS = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [centres[i % 12] + rng.normal(size=16) * (0.04 if i % 3 else 1) for i in range(400)]
    rows = [(i, [float(np.float32(x)) for x in p], i % 2, "clash") for i, p in enumerate(points)]
    rows += [(500 + i, rows[3][1], 1, None) for i in range(5)]
    rows += [(600, None, 1, None), (601, [0.0] * 16, 1, None), (602, [float("nan")] * 16, 1, None), (603, rows[3][1], None, None),
             (604, [], 1, None), (605, [1.0, None], 1, None)]
    return spark.createDataFrame(rows, VECTORS)


@pytest.mark.parametrize("shard_rows", [70, 16_000])
def test_near_duplicate_vectors_equal_brute_force(spark, vectors, shard_rows):
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.embedding_groups(spark, vectors, shard_rows=shard_rows).collect()}
    rows = [r for r in vectors.collect() if r.label is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)]
    ids, labels = np.array([r.vec_id for r in rows]), np.array([r.label for r in rows])
    unit = np.array([r.embedding for r in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    smallest = ids.copy()
    for _ in ids:
        smallest = np.where(near, smallest, ids.max()).min(axis=1)
    assert len(got) == vectors.count() and near.sum() > 2 * len(ids)
    for i, links, root in zip(ids.tolist(), near.sum(axis=1).tolist(), smallest.tolist()):
        assert got[i] == (links - 1, root)
    assert all(got[i] == (0, i) for i in range(600, 606))


def test_links_between_shards_are_found_where_the_first_beam_is_too_narrow(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "FIRST_BEAM", 1)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1500, 64))
    others = rng.normal(size=points.shape)
    linked = np.arange(1500) % 23 % 6 == 5  # few vectors have a link to the other shard
    others[linked] = points[linked] + 0.15 * others[linked]
    shards = []
    for vectors in (points, others):
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        layers = build_graph(vectors.astype(np.float32))
        shards.append((vectors, layers, embedding_dedup.fitting_beam(vectors, layers, 0.98)))
    links = np.unpackbits(embedding_dedup.links_between(*shards, 0.98), axis=1, count=len(others)).astype(bool)
    assert linked.sum() > 150 and np.array_equal(links, points @ others.T >= 0.98)


def test_graph_recall():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 24)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    ids, _ = search_graph(points, build_graph(points), points[:200], 64)
    truth = np.argsort(-(points[:200] @ points.T), axis=1)[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(ids.tolist(), truth.tolist())]) > 0.9


@pytest.mark.parametrize("shard_rows", [90, 16_000])
def test_top_inner_products_equal_brute_force(spark, vectors, shard_rows):
    whole = vectors.select("vec_id", metric_tree.whole_numbers("embedding").alias("vector"))
    got = metric_tree.top_inner_products(spark, whole, whole.where("vec_id % 25 = 0"), 5, shard_rows).collect()
    rows = [r for r in whole.collect() if r.vector]
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.vector for r in rows])
    want = set()
    for q in np.flatnonzero(ids % 25 == 0):
        scores = points @ points[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:5]
        want |= {(int(ids[q]), k + 1, int(ids[i]), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got if r.query_id != 604} == want


def test_repeated_ids_are_answered_once(spark):
    rows = [(i, [i, 1]) for i in range(1, 9)]
    once = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = [(8, rank + 1, i, 8 * i + 1) for rank, i in enumerate([7, 6, 5, 4, 3])]
    for table in (once, once.union(once), once.union(once.where("vec_id > 5")).union(once.where("vec_id = 7"))):
        got = metric_tree.top_inner_products(spark, table, table.where("vec_id = 8"), 5).collect()
        assert sorted(tuple(r) for r in got) == want
    several = once.union(spark.createDataFrame([(8, [0, 90]), (2, [9, 1]), (2, [10, 1])], once.schema))
    got = metric_tree.top_inner_products(spark, several, several.where("vec_id = 8"), 3).collect()
    assert sorted(tuple(r) for r in got) == [(8, 1, 1, 90), (8, 2, 2, 90), (8, 3, 3, 90)]


def test_archive_round_trip_rejects_records_inside_payloads(spark):
    # Made-up pages for the test; one payload holds text that looks like a whole record.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 3
    long = "<p>é</p>" * 40
    pages = [(3, "http://a", long), (1, None, long), (2, "http://b\r\nX: y", fake), (4, "u", None), (5, "u", "short"), (6, "u", "short")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = new_work_dir(spark, "test-archive")
    warc.write_archive(table, path, "2024-01-01T00:00:00Z")
    rows = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
    assert len(rows) == len(pages)
    for page, _, html in pages:
        row = rows[f"<urn:page:{page}>"]
        assert row.record_type == ("revisit" if page == 3 else "response")
        assert page == 3 or bytes(row.payload) == (html or "").encode()
    assert rows["<urn:page:3>"].refers_to == "<urn:page:1>"
    assert warc.resolved(warc.read_archive(spark, path)).where("full_digest = stated_digest").count() == len(pages)


def test_a_short_source_is_made_up_by_its_siblings(spark):
    supply = spark.createDataFrame([("x", "small", 10), ("x", "large", 1000), ("y", "only", 1000)], "domain string, source string, available long")
    got = {r.source: r.budget for r in mixing.leaf_budgets(supply, ["domain", "source"], {}, 400 / 2010).collect()}
    assert got == pytest.approx({"small": 10, "large": 190, "only": 200})
    got = {r.source: r.budget for r in mixing.leaf_budgets(supply, ["domain", "source"], {"domain": {"x": 9.0}}, 1500 / 2010).collect()}
    assert got == pytest.approx({"small": 10, "large": 1000, "only": 490})


def test_mix_gives_whole_passes_and_a_prefix(spark):
    rows = [(i, "a | b" if i % 7 == 0 else "w" * 40, None if i % 5 == 0 else "en", "big" if i % 3 else "small") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    got = mixing.mix_sources(spark, docs, share=0.3, epochs=3).collect()
    total = sum(-(-len(t) // 4) for _, t, _, _ in rows) * 3 * 0.3
    assert total - 10 * 8 < sum(r.tokens * r.copies for r in got) <= total + 1
    assert max(r.copies for r in got) <= 3


def test_cheapest_moves_keep_what_fits():
    moves = resharding.cheapest_moves([10, 50, 0], [20, 20, 20])
    assert sum(n for (i, j), n in moves.items() if i != j) == 30 and moves[0, 0] == 10 and moves[1, 1] == 20


def test_resharding_keeps_every_row(spark):
    rows = [(i, "x" * (i % 90), "hot" if i % 3 else f"s{i % 4}", i) for i in range(900)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None, None)], "doc_id long, text string, source string, shard long")
    stored = resharding.with_slots(resharding.reshard(spark, docs, F.col("source"), 7, new_work_dir(spark, "test-shards"))).collect()
    assert Counter((r.doc_id, r.text, r.source) for r in stored) == Counter((r.doc_id, r.text, r.source) for r in docs.collect())
    size = Counter()
    for r in stored:
        size[r.shard] += len(r.text or "") + 16
    assert len(size) == 7 and max(size.values()) - min(size.values()) < 4 * 106
    for shard in size:
        assert sorted(r.slot for r in stored if r.shard == shard) == list(range(sum(r.shard == shard for r in stored)))


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = connected_components(spark, chain.union(spark.createDataFrame([(900, 901), (5, None)], "a long, b long")))
    assert roots.count() == 303 and roots.select("root").distinct().count() == 2
