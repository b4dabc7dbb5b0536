"""Near-duplicate operators against comparisons of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from travelfeat.llm import simhash, vectors
from travelfeat.llm.links import connected_components


def components(keys, linked):
    """The smallest key that each position reaches."""
    root = list(range(len(keys)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in linked:
        root[find(i)] = find(j)
    least = {}
    for i, key in enumerate(keys):
        least[find(i)] = min(key, least.get(find(i), key))
    return [least[find(i)] for i in range(len(keys))]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part", [20_000, 3])
def test_documents_group_as_all_pairs_of_fingerprints_do(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    draw = random.Random(4)
    texts = [None, "", "  ", "one", "ONE", "two words"]
    for _ in range(12):
        words = [f"w{draw.randrange(500)}" for _ in range(300)]
        for _ in range(6):
            texts.append(" ".join(words))
            words[draw.randrange(300)] = "other"
    rows = [(i * 3 % 101, text, "old") for i, text in enumerate(texts)]
    rows += rows[:8]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), 3, 3)
    values = [plain_fingerprint(text) for _, text, _ in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 3]
    expected = zip([r[0] for r in rows], [f"{v:016x}" for v in values], components([r[0] for r in rows], linked))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def _vectors(rng, groups, dimensions):
    out = []
    for _ in range(groups):
        centre = rng.normal(size=dimensions)
        out += [(centre + rng.normal(size=dimensions) * 0.25).tolist() for _ in range(5)] + [centre.tolist()] * 2
    return out


def _linked(values, threshold=0.9):
    unit = [np.array(v, float) / np.linalg.norm(v) if v and None not in v and np.isfinite(v).all() and any(v) else None
            for v in values]
    return [(i, j) for i in range(len(unit)) for j in range(i)
            if unit[i] is not None and unit[j] is not None and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= threshold]


@pytest.mark.parametrize("part", [4_096, 7])
def test_vectors_link_as_all_pairs_do(spark, monkeypatch, part):
    monkeypatch.setattr(vectors, "PART", part)
    values = _vectors(np.random.default_rng(2), 12, 32)
    values += [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32, [1.0] * 5, [2.0] * 5]
    keys = [(i * 7) % 997 for i in range(len(values))]
    found = vectors.near_duplicates(spark.createDataFrame([*zip(keys, values, keys)], "vec_id long, embedding array<double>, id long"))
    linked = _linked(values)
    links = np.bincount(np.array(linked).ravel(), minlength=len(values)).tolist()
    assert sorted(map(tuple, found.collect())) == sorted(zip(keys, links, components(keys, linked)))


def test_most_links_are_found_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 8)
    values = _vectors(np.random.default_rng(3), 60, 64)
    found = vectors.near_duplicates(spark.createDataFrame([*enumerate(values)], "vec_id long, embedding array<double>"))
    true, got = 2 * len(_linked(values)), sum(r.n_links for r in found.collect())
    assert 0.9 * true <= got <= true


def test_exact_comparison_finds_all_links_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 8)
    monkeypatch.setattr(vectors, "PART", 50)
    values = _vectors(np.random.default_rng(5), 40, 64)
    found = vectors.near_duplicates(spark.createDataFrame([*enumerate(values)], "vec_id long, embedding array<double>"), exact=True)
    linked = _linked(values)
    links = np.bincount(np.array(linked).ravel(), minlength=len(values)).tolist()
    assert sorted(map(tuple, found.collect())) == sorted(zip(range(len(values)), links, components(range(len(values)), linked)))


def _at_cosine(rng, count, dimensions, cosine):
    """Pairs of random unit vectors with the given cosine."""
    a, b = rng.normal(size=(2, count, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    return a, cosine * a + np.sqrt(1 - cosine ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 13, 64, 768])
def test_codes_keep_every_pair_at_the_threshold(dimensions):
    own, other = _at_cosine(np.random.default_rng(6), 500, dimensions, 0.9)
    codes, factors = vectors.encode(other)
    assert np.diag(vectors.may_reach(own, codes, factors, 0.9, np.inf)).all()
    assert np.diag(vectors.may_reach(own, codes, factors, 0.9, vectors.CONFIDENCE)).mean() > 0.99
    if dimensions >= 64:  # and rule out nearly all others
        assert vectors.may_reach(own, codes, factors, 0.9, np.inf).mean() < 0.01


@pytest.mark.parametrize("bits", [4, 12, 20])
def test_near_copies_visit_each_other_in_any_number_of_cells(bits):
    own, other = _at_cosine(np.random.default_rng(7), 3000, 64, 0.9)
    a, b = (vectors.probe_cells(side, bits, 2 ** (bits // 2)) for side in (own, other))
    assert all(len(set(row)) == 2 ** (bits // 2) for row in a.tolist()[:50])
    met = (a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1)
    assert met.mean() > 0.9


def test_empty_tables_have_no_groups(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 3, 3).count() == 0
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_long_chains_and_repeats_make_one_component(spark):
    chain = [(i, i + 1) for i in range(40)] + [(5, 4), (7, 7), (None, 3), (100, 101), (100, 101)]
    random.Random(1).shuffle(chain)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
