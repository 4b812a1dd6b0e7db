"""Vector links against all pairs, and archives by an exact round trip, on made-up rows."""

import base64
import hashlib

import numpy as np

from veeduria.llm.vectors import near_vectors
from veeduria.llm.warc import read_archives, write_archives


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    vectors = [(c + rng.normal(size=32) * 0.1).tolist() for c in centres for _ in range(25)] + [centres[0].tolist()] * 5
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors + odd)] + [(1000, vectors[0], None)]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    parity = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.98) & (parity[:, None] == parity) & ~np.eye(len(unit), dtype=bool)
    counts = np.array([found[i]["n_links"] for i in range(len(unit))])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.98 * linked.sum() > 0
    assert len(found) == len(rows)
    for i in [*range(len(unit), len(unit) + len(odd)), 1000]:
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_vectors(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 300_000, "\r\n\r\nWARC/1.1\r\n", *(f"<html>{i}</html>" for i in range(40)), "<html>1</html>"]
    pages = [(i, None if i == 3 else f"https://example.org/{i}?q=ä b\n", text) for i, text in enumerate(html)]
    for least in (0, 10):
        path = f"{tmp_path}/{least}"
        write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path, least_bytes=least)
        rows = {r["page_id"]: r for r in read_archives(spark, path).collect()}
        assert len(rows) == len(pages)
        for i, _, text in pages:
            payload = (text or "").encode()
            newest = max(j for j, _, other in pages if (other or "").encode() == payload) if len(payload) >= least else i
            row = rows[i]
            assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert (row["record_type"], row["refers_to"]) == (("response", None) if newest == i else ("revisit", newest))
            assert row["payload"] == (payload if newest == i else None)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
