"""Tests comparing the inverted multi-index with brute-force nearest-neighbour search."""

from collections import defaultdict

import numpy as np
import pytest

from bookgauge.llm.multi_index import Codebooks, build_index, nearest_neighbours, search
from bookgauge.llm.queries import multi_index_neighbours
from bookgauge.llm.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import add_conflicting_columns


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<float>"
    ).coalesce(2)


def compute_recall(result_df, embeddings_df):
    """Return recall@10, asserting that the result order and distances are exact."""
    ids, vectors = map(
        np.array, zip(*embeddings_df.select("vec_id", "embedding").collect())
    )
    neighbours_by_query, hits = defaultdict(list), []
    for row in sorted(result_df.collect()):
        neighbours_by_query[row.query_id].append((row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    for query_id, neighbours in neighbours_by_query.items():
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids == query_id], axis=1))
        )
        del distances[query_id]
        assert len(neighbours) == 10 and neighbours == sorted(neighbours)
        assert [score for score, _ in neighbours] == pytest.approx(
            [distances[i] for _, i in neighbours], 1e-12
        )
        true_neighbours = sorted(distances, key=lambda i: (distances[i], i))[:10]
        hits += [vec_id in true_neighbours for _, vec_id in neighbours]
    return np.mean(hits)


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(200, 7)), 9)
    query = rng.normal(size=7)
    cell_distances = np.add.outer(
        *(subspace[0] for subspace in codebooks.distances(query[None]))
    )
    assert (
        list(codebooks.traverse(query)) == np.argsort(cell_distances.ravel()).tolist()
    )


def test_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result_df = multi_index_neighbours(spark, data_dir)
    embeddings_df = read_table(spark, data_dir, "embeddings")
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert result_df.count() == 10 * embeddings_df.where("vec_id % 100 = 0").count()
    assert compute_recall(result_df, embeddings_df) >= 0.9


def test_search_scans_small_fraction_of_index_for_clustered_vectors(at_scale):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 8))[rng.integers(60, size=3000)] + rng.normal(
        0, 0.05, (3000, 8)
    )
    points[::3] = points[0]
    df = embeddings(at_scale, enumerate((1000 + points).tolist()))
    index = build_index(df)
    assert index.cell_sizes.sum() == 3000 and index.depth < 300
    assert compute_recall(search(index, df.where("vec_id % 50 = 0")), df) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = (
        [(0, [1.0, 1.0])] * 2
        + [(7, [1.0, 2.0]), (3, [2.0, 1.0])]
        + [(9, [4.0, 5.0])] * 2
    )
    df = embeddings(
        spark,
        [
            *valid_rows,
            (None, [1.0, 1.0]),
            *((100, vector) for vector in invalid_vectors),
        ],
    )
    df = add_conflicting_columns(df, "cell shard score rank query_id lot")
    result_df = nearest_neighbours(df, df.where("vec_id % 100 = 0"))
    assert_same_rows(
        result_df, [(0, 1, 3, 1), (0, 2, 7, 1), (0, 3, 9, 5), (0, 4, 9, 5)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    assert (
        nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows)).collect()
        == []
    )
