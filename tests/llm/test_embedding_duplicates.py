"""Links between near-equal vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm import embedding_duplicates


def expected(rows, threshold):
    data = {i: np.array(v, float) for i, (_, v, label) in enumerate(rows) if usable(v) and label is not None}
    root = list(range(len(rows)))
    links = [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in data.items():
        for j, y in data.items():
            if i < j and rows[i][2] == rows[j][2] and len(x) == len(y):
                if x @ y / np.sqrt((x @ x) * (y @ y)) >= threshold:
                    links[i] += 1
                    links[j] += 1
                    a, b = sorted((find(i), find(j)))
                    root[b] = a
    least = {}
    for i in range(len(rows)):
        least[find(i)] = min(least.get(find(i), rows[i][0]), rows[i][0])
    return sorted((r[0], links[i], least[find(i)], r[0] == least[find(i)]) for i, r in enumerate(rows))


def usable(v):
    return v is not None and None not in v and bool(np.isfinite(np.array(v, float)).all()) and any(v)


@pytest.mark.parametrize("tile_rows", [2048, 37])
def test_links_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(embedding_duplicates, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(1)
    data = rng.normal(size=(40, 20)) + 1.0
    # Chains of small changes, so that many cosines lie close to the threshold.
    while len(data) < 500:
        data = np.concatenate([data, data[rng.integers(len(data), size=40)] + rng.normal(size=(40, 20)) * 0.22])
    data[100:140] = data[3]
    data[140:150] = data[3] * 2.5
    rows = [(i, v.tolist(), int(i % 3 > 0)) for i, v in enumerate(data)]
    odd = [None, [0.0] * 20, [float("nan")] * 20, [None] * 20, [], [1.0, 2.0], [2.0, 4.0], [1e300] * 20, [1e-300] * 20]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd[:-2])] + [(2000, data[3].tolist(), None), rows[5], rows[5]]
    vectors = spark.createDataFrame([(*r, 1.0, "x") for r in rows], "id long, vector array<double>, label int, links double, cell string")
    found = embedding_duplicates.link_similar_vectors(vectors)
    assert found.columns == ["id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 0.98)
    huge = spark.createDataFrame([(i, v, 0) for i, v in enumerate(odd[-2:])], "id long, vector array<double>, label int")
    assert [r.n_links for r in embedding_duplicates.link_similar_vectors(huge).collect()] == [1, 1]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "id long, vector array<float>, label int")
    assert embedding_duplicates.link_similar_vectors(none).count() == 0
