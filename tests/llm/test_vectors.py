"""Near-duplicate embeddings against a comparison of all pairs, on vectors made up for the test."""

import numpy as np

from wardflow.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, copies long, home int"


def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 20)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 12))
    x = [(centres[i % 20] + draw.normal(size=12) * 0.25).astype(np.float32).tolist() for i in range(200)]
    rows = [(i, v, i % 2) for i, v in enumerate(x)] + [(200 + i, x[0], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 12, 0), (302, [float("nan")] * 12, 0), (303, x[0], None), (304, [1.0, None] * 6, 1),
           (305, [1.0], 1), (306, [], 1)]
    frame = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], SCHEMA)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.near_duplicates(frame).collect()}
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels, ids = np.array([r[2] for r in rows]), np.array([r[0] for r in rows])
    near = (unit @ unit.T >= vector_dedup.COSINE) & (labels[:, None] == labels)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[n].min() for n in near])
    want = {int(i): (int(n.sum()) - 1, int(ids[g])) for i, n, g in zip(ids, near, group)} | {r[0]: (0, r[0]) for r in odd}
    assert found == want
    assert vector_dedup.near_duplicates(frame.where("false")).collect() == []


def test_vectors_of_every_length_are_linked(spark, monkeypatch):
    # So small a sample may hold no vector of a length at all.
    monkeypatch.setattr(vector_dedup, "SAMPLE_ROWS", 10)
    rows = [(i, np.eye(12)[i % 12].tolist(), 0) for i in range(40)]
    rows += [(50, [1.0, 2.0, 3.0], 0), (51, [2.0, 4.0, 6.1], 0), (52, [3.0, -1.0, 0.0], 0), (60, [1.0], 0), (61, [5.0], 0), (62, [-5.0], 0)]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.where("vec_id >= 50 or vec_id = 39").collect()} == {
        39: (3, 3), 50: (1, 50), 51: (1, 50), 52: (0, 52), 60: (1, 60), 61: (1, 60), 62: (0, 62)}


def test_pairs_right_at_the_threshold_are_nearly_all_found(spark):
    """Each made-up vector has one partner, barely close enough, in a random direction."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(8, 64))
    x = vector_dedup._unit(centres[np.arange(3000) % 8] + draw.normal(size=(3000, 64)) * 1.5)
    away = draw.normal(size=x.shape)
    away = vector_dedup._unit(away - (away * x).sum(1, keepdims=True) * x)
    y = 0.932 * x + np.sqrt(1 - 0.932 ** 2) * away
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([x, y]))]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    unit = np.concatenate([x, y])
    links = (unit @ unit.T >= vector_dedup.COSINE).sum() - len(unit)
    assert 0.98 * links <= found.groupBy().sum("n_links").first()[0] <= links
    assert len(vector_dedup.fit(unit, len(unit)).centres) > 50
