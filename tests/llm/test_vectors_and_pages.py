"""Operators on embeddings and web pages, on small rows made up for the tests."""

import hashlib
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealloom.llm.embedding_links import linked_embeddings
from dealloom.llm.vector_search import nearest_vectors
from dealloom.llm.web_archive import archived_pages, parse_record, records_in, warc_record

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
NAN = float("nan")


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, chains of near copies, exact copies and unusable ones."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 16))
    for i in range(40, 160):
        x[i] = x[i - 1] + rng.normal(size=16) * 0.25
    x[200:230] = x[200]
    rows = [(i, [float(v) for v in np.float32(x[i])], i % 2 if i > 300 else 0, "s") for i in range(400)]
    odd = [(900, None, 0, "s"), (901, [0.0] * 16, 0, "s"), (902, [NAN] * 16, 0, "s"), (903, [1.0, None] * 8, 0, "s"),
           (904, [1.0], 0, "s"), (905, rows[0][1], None, "s"), (None, rows[0][1], 0, "s"), rows[5]]
    return rows, odd


def test_links_equal_brute_force(spark, vectors):
    rows, odd = vectors
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_embeddings(
        spark.createDataFrame(rows + odd, SCHEMA), cosine=0.93).collect()}
    x = np.array([r[1] for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels[None, :]) & ~np.eye(len(x), dtype=bool)
    reach = np.arange(len(x))
    for _ in range(len(x)):
        reach = np.minimum(reach, np.where(linked, reach[None, :], len(x)).min(axis=1))
    assert linked.sum() > 1000
    want = {i: (int(linked[i].sum()), int(reach[i]), bool(reach[i] == i)) for i in range(len(x))}
    assert got == want | {i: (0, i, True) for i in range(900, 906)}


def test_search_finds_most_neighbours_in_exact_order(spark, vectors):
    rows, odd = vectors
    found = nearest_vectors(spark.createDataFrame(rows + odd, SCHEMA), F.col("vec_id") % 10 == 0, neighbours=10).collect()
    x = np.array([r[1] for r in rows] + [rows[0][1]], float)
    ids = np.array([r[0] for r in rows] + [905])
    hits = 0
    for query in range(0, 400, 10):
        scores = x @ x[query]
        scores[query] = -np.inf
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert [(r.vec_id, r.score) for r in mine] == sorted(((r.vec_id, r.score) for r in mine), key=lambda p: (-p[1], p[0]))
        assert all(abs(r.score - scores[ids == r.vec_id][0]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(ids[np.lexsort((ids, -scores))[:10]].tolist()))
    assert hits / 400 >= 0.9


@pytest.mark.parametrize("count", [1, 2, 10, 19, 25])
def test_small_tables_give_all_candidates(spark, count):
    rows = [(i, [float(x) for x in np.random.default_rng(i).normal(size=8)]) for i in range(count)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(df, F.col("vec_id") >= 0, neighbours=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in got] == [min(20, count - 1)] * (count if count > 1 else 0)


def test_pages_come_back_from_archives(spark):
    page = "<p>É long page</p>" * 80
    rows = [(1, "http://a.example/1", page), (5, None, page), (3, "http://a.example/ 3", page), (2, "u", "short"),
            (4, "u", "short"), (-6, "u", None), (7, "u", ""), (None, "u", "no id"), (5, None, page)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    got = archived_pages(df).collect()
    assert len(got) == len(rows)
    for r in got:
        html = next(h for i, _, h in rows if i == r.page_id)
        data = (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = r.page_id in (1, 3)
        assert (r.record_type, r.refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)
    assert archived_pages(df.where("false")).count() == 0


def test_pages_without_id_refer_to_equal_pages(spark):
    page, other = "<p>A long page</p>" * 80, "<p>Another page</p>" * 80
    rows = [(1, page), (None, page), (None, page), (2, page), (None, other), (None, other)]
    got = archived_pages(spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")).collect()
    found = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_digest == hashlib.sha1(page.encode()).hexdigest()) for r in got)
    assert found == [(0, "response", 0, False)] * 2 + [(0, "revisit", 2, True)] * 2 + [(1, "revisit", 2, True), (2, "response", 0, True)]


def test_damaged_records_are_refused():
    record = warc_record(1, "u", b"payload", None, "2021-04-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"payload"
    for damaged in (record[:-1], record.replace(b"payload", b"payloae"), record.replace(b"WARC/1.1", b"WORC/1.1"), b""):
        with pytest.raises(ValueError):
            parse_record(damaged)
    import zstandard
    frame = zstandard.ZstdCompressor().compress(record)
    assert len(list(records_in(io.BytesIO(frame * 3)))) == 3
    with pytest.raises(ValueError):
        list(records_in(io.BytesIO(frame + frame[:-3])))


def test_empty_tables(spark, vectors):
    none = spark.createDataFrame([], SCHEMA)
    assert linked_embeddings(none).count() == 0
    assert nearest_vectors(none, F.lit(True)).count() == 0
