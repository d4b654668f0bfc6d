"""Near vectors against all pairs."""

import numpy as np
import pytest

from sluice.llm import shared, vectors


def test_vectors_against_all_pairs(spark):
    shared.prepare(spark)
    rng = np.random.default_rng(6)
    base = rng.standard_normal((400, 64))
    near = base[:200] + rng.standard_normal((200, 64)) * rng.uniform(0.05, 0.45, (200, 1))
    hot = base[399] + rng.standard_normal((150, 64)) * 0.1
    rows = np.concatenate([base, near, hot, base[:5]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    odd = [None, [], [0.0] * 64, [1.0, None] * 32, [float("nan")] * 64, [float("inf")] * 64, [1.0]]
    table = spark.createDataFrame(list(enumerate([*rows.tolist(), *odd])), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vectors.near_vectors(table).collect()}
    counts = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (counts <= linked).all() and counts.sum() >= 0.95 * linked.sum()
    assert counts[:200].sum() >= 0.9 * linked[:200].sum()
    assert all(found[len(rows) + i]["n_links"] == 0 and found[len(rows) + i]["kept"] for i in range(len(odd)))
    assert vectors.near_vectors(table.limit(0)).count() == 0


def links_between(spark, rows, group):
    """Links between groups that were found, and those of all pairs; within a group all are."""
    shared.prepare(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked, same = unit @ unit.T >= 0.9, group[:, None] == group[None]
    table = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
    found = sum(r["n_links"] for r in vectors.near_vectors(table).collect())
    return found - ((linked & same).sum() - len(rows)), (linked & ~same).sum()


def pairs_at(rng, n, cosines):
    """Random unit vectors, and one at the given cosine to each."""
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    rows, away = unit(rng.standard_normal((n, 64))), rng.standard_normal((n, 64))
    away = unit(away - (away * rows).sum(axis=1, keepdims=True) * rows)
    return rows, cosines * rows + np.sqrt(1 - cosines**2) * away


def test_vectors_link_across_groups_with_distant_heads(spark):
    rng, n = np.random.default_rng(8), 500
    a, b = pairs_at(rng, n, np.cos(np.radians(44)))
    # Two tight groups 44 degrees apart, each with one member on the way to the other group.
    rows = np.concatenate([part for s in (0, 0, 0, 0, 0.27) for part in ((1 - s) * a + s * b, s * a + (1 - s) * b)])
    found, linked = links_between(spark, rows + rng.standard_normal(rows.shape) * 0.002, np.tile(np.arange(2 * n), 5))
    assert linked >= 2 * n and 0.85 * linked <= found <= linked


def test_vectors_link_near_the_least_cosine(spark):
    rng = np.random.default_rng(9)
    rows = np.concatenate(pairs_at(rng, 3000, rng.uniform(0.9005, 0.92, (3000, 1))))
    found, linked = links_between(spark, rows, np.arange(len(rows)))
    assert linked >= 6000 and 0.98 * linked <= found <= linked


@pytest.mark.parametrize("common", [0, 0.5, 0.7])
def test_vectors_link_near_the_least_cosine_around_a_common_direction(spark, common):
    rng, n = np.random.default_rng(10), 1500
    axis = vectors.unit(rng.standard_normal((1, 64)))
    rows, toward = (vectors.unit(np.sqrt(common) * axis + np.sqrt(1 - common) * vectors.unit(rng.standard_normal((n, 64)))) for _ in range(2))
    away, cosines = vectors.unit(toward - (toward * rows).sum(axis=1, keepdims=True) * rows), rng.uniform(0.9005, 0.92, (n, 1))
    rows = np.concatenate([rows, cosines * rows + np.sqrt(1 - cosines**2) * away])
    found, linked = links_between(spark, rows, np.arange(2 * n))
    assert linked >= 2 * n and 0.9 * linked <= found <= linked


def test_two_overlapping_groups_keep_their_links(spark):
    rng, n = np.random.default_rng(12), 600
    a, b = pairs_at(rng, 1, np.cos(np.radians(20)))
    rows = np.concatenate([np.repeat(a, n, 0), np.repeat(b, n, 0)]) + rng.standard_normal((2 * n, 64)) * 0.03
    found, linked = links_between(spark, rows, np.repeat([0, 1], n))
    assert linked > n * n / 4 and 0.95 * linked <= found <= linked


def test_vectors_of_every_length_and_scale_link(spark):
    shared.prepare(spark)
    rows = [[1.0, 0.1], [1.0, 0.12], [30.0, 3.1], [-1.0, 0.0], [1.0, 0.1, 0.0], [2.0, 0.2, 0.01], [5.0], [7.0], [-1.0]]
    table = spark.createDataFrame([*enumerate(rows), (None, [5.0])], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(table).collect()}
    assert [found[i] for i in range(9)] == [(2, 0), (2, 0), (2, 0), (0, 3), (1, 4), (1, 4), (1, 6), (1, 6), (0, 8)]


def test_candidates_grow_with_the_rows_and_not_their_square():
    rows = np.random.default_rng(2).standard_normal((2000, 64))
    small, large = (vectors.fit_tables(rows, count, 0.9) for count in (10**5, 10**7))
    each = lambda tables, count: tables.tables * count / 2**tables.key_bits
    assert each(large, 10**7) < 5 * each(small, 10**5)
