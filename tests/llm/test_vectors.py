"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from tickfold.llm.vectors import similar_vectors


def brute(rows, least=0.95):
    good = [(i, np.array(v, dtype=float)) for i, v in rows if i is not None and v and None not in v]
    good = [(i, v / np.linalg.norm(v)) for i, v in good if np.isfinite(v).all() and v.any()]
    unit = np.array([v for _, v in good])
    return [i for i, _ in good], unit @ unit.T >= least


@pytest.mark.parametrize("block", [2000, 7])
def test_finds_links_and_only_links(spark, block):
    random = np.random.default_rng(4)
    centres = random.normal(size=(60, 16))
    vectors = [(c + random.normal(size=16) * random.choice([0, 0.02, 0.05, 0.09])).tolist() for c in centres for _ in range(6)]
    vectors += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, vectors[0], vectors[0]]
    rows = [(i * 3, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(*r, 1) for r in [*rows, (None, vectors[0])]], "vec_id long, embedding array<float>, point int")
    found = {r.vec_id: r for r in similar_vectors(frame, block=block).collect()}
    assert len(found) == len(rows) + 1
    ids, near = brute([(i, np.float32(v).tolist() if v and None not in v else v) for i, v in rows])
    links = near.sum(axis=1) - 1
    assert sum(r.n_links for r in found.values()) >= 0.95 * links.sum()
    assert all(found[i].n_links <= n for i, n in zip(ids, links, strict=True))
    for i, row in enumerate(near):
        assert all(found[i_].n_links == 0 for i_ in {r for r, _ in rows} - set(ids))
        if found[ids[i]].n_links == links[i] and links[i]:
            assert found[ids[i]].component_id <= min(np.array(ids)[row])


def test_no_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
