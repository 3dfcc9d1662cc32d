"""Whitened vectors against a direct eigendecomposition. All vectors are made up for the test."""

import math
import os

import numpy as np
import pytest

from cloudtally.llm import queries
from cloudtally.llm.whitening import Spectrum, whiten


def _vectors(spark, rows):
    return spark.createDataFrame([(i, row, "x") for i, row in enumerate(rows)], "vec_id long, vector array<long>, n string")


@pytest.mark.parametrize("rank", [1, 3, 6])
def test_updates_equal_a_direct_decomposition(rank):
    rng = np.random.default_rng(rank)
    rows = (rng.normal(size=(300, rank)) @ rng.normal(size=(rank, 6)) * 1000).astype(np.int64) + 10**6
    rows[100:150] = rows[99]  # repeated rows
    halves = [Spectrum.empty(6) for _ in range(2)]
    for row in rows:
        halves[row[0] % 2].add(row)
    halves[0].combine(halves[1])
    apart = rows - rows.mean(0)
    values, vectors = np.linalg.eigh(apart.T @ apart)
    found = halves[0]
    assert found.count == 300 and np.array_equal(found.sums, rows.sum(0))
    assert np.allclose(found.mean, rows.mean(0))
    assert np.allclose(found.values, values, atol=1e-7 * values[-1])
    assert np.allclose((found.vectors * found.values) @ found.vectors.T, apart.T @ apart, atol=1e-7 * values[-1])


def test_whitened_rows_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(400, 5)) * [900, 500, 300, 100, 20] + 50).astype(np.int64)
    given = [*rows.tolist(), None, [], [1, 2], rows[0].tolist()]
    rows = np.vstack([rows, rows[:1]])
    got = whiten(_vectors(spark, given).repartition(20), 3).toPandas()
    assert sorted(got["vec_id"].unique()) == [*range(400), 403] and len(got) == 3 * 401
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    apart = rows - rows.mean(0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(rows))
    want = apart @ vectors[:, :1:-1] / np.sqrt(values[:1:-1])
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-9)
    assert np.allclose(table.T @ table / len(rows), np.eye(3), atol=1e-9)
    assert got["identity_error"].max() < 1e-9 and got["n"].unique().tolist() == [401]
    exact = ((401 * rows - rows.sum(0)) ** 2).sum(1)
    assert got.drop_duplicates("vec_id").set_index("vec_id")["deviation"].sort_index().tolist() == exact.tolist()
    shares = got.drop_duplicates("component").set_index("component")["explained"].sort_index()
    assert np.allclose(shares, values[:1:-1] / values.sum())


@pytest.mark.parametrize("rows", [[], [None], [[1, 2, 3]], [[7, 7]] * 5])
def test_tables_without_variance_have_no_components(spark, rows):
    assert whiten(_vectors(spark, rows)).count() == 0


def test_rows_on_a_line_have_one_component_and_ids_stay_exact(spark):
    big = 9007199254740993
    frame = spark.createDataFrame([(big, [0, 0]), (None, [2, 4]), (big, [4, 8])], "vec_id long, vector array<long>")
    rows = whiten(frame).collect()
    assert [r["component"] for r in rows] == [1] * 3 and {r["vec_id"] for r in rows} == {big, None}


def test_query_drops_vectors_with_missing_entries(spark, data_root):
    folder = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    whole = [r["vec_id"] for r in table
             if r["embedding"] is not None and all(c is not None and math.isfinite(c) for c in r["embedding"])]
    got = queries.whitened_embeddings(spark, folder).toPandas()
    assert sorted(got["vec_id"]) == sorted(whole * 8)
    assert got["n"].unique().tolist() == [len(whole)] and got["identity_error"].max() < 1e-4
