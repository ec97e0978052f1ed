"""Property checks for the approximate and ML queries, verified against brute-force results in DuckDB.

Each check receives a connection with the standard tables, the query output as ``result``, the usable ratings as
``rated`` and the distinct viewings as ``watched``.
"""

import numpy as np
import pyarrow as pa

from reelkin.specs import has_spec, build_spec_sql
from tests.support import assert_matches_spec, connect_duckdb

CUTOFF = "TIMESTAMPTZ '2024-11-01 00:00:00+00'"


def assert_correct(result: pa.Table, query_name: str, data_dir: str):
    """Validate a query result against its SQL spec, or else its property check, which may return a quality metric."""
    if has_spec(query_name):
        return assert_matches_spec(result, query_name, data_dir)
    with connect_duckdb(data_dir) as db:
        db.register("result", result)
        db.execute(f"CREATE TABLE rated AS {build_spec_sql('usable_ratings')}")
        db.execute(f"CREATE TABLE watched AS {build_spec_sql('distinct_viewings')}")
        return PROPERTY_CHECKS[query_name](db)


def fetch_one(db, sql: str) -> tuple:
    return db.sql(sql).fetchall()[0]


def assert_no_rows(db, sql: str) -> None:
    assert db.sql(f"FROM ({sql}) LIMIT 5").fetchall() == []


def assert_same_rows(db, left_sql: str, right_sql: str) -> None:
    assert_no_rows(db, f"({left_sql}) EXCEPT ALL ({right_sql})")
    assert_no_rows(db, f"({right_sql}) EXCEPT ALL ({left_sql})")


def assert_close_counts(db, estimates_sql: str) -> None:
    """Assert that at least 99% of estimates are within 5% or 2 of the exact count, and all are within 20% or 3."""
    assert_no_rows(
        db,
        f"FROM ({estimates_sql}) WHERE estimate < 1 OR abs(estimate - truth) > greatest(3, 0.2 * truth)",
    )
    is_outlier = "abs(estimate - truth) > greatest(2, 0.05 * truth)"
    n_outliers, n_total = fetch_one(
        db, f"SELECT count(*) FILTER ({is_outlier}), count(*) FROM ({estimates_sql})"
    )
    assert n_outliers <= n_total / 100


def assert_ranked(db, score_col: str) -> None:
    """Assert that each user's list has consecutive ranks from 1, unique items, and finite, non-increasing scores."""
    assert_no_rows(
        db,
        f"""FROM result WINDOW list AS (PARTITION BY user_id ORDER BY list_rank)
            QUALIFY list_rank <> row_number() OVER list OR {score_col} > lag({score_col}) OVER list
                 OR isfinite({score_col}) IS NOT TRUE OR count(*) OVER (PARTITION BY user_id, item_id) > 1""",
    )


def check_similar_pairs(db, members_sql: str, min_size: int, threshold: str):
    db.execute(
        f"""CREATE TABLE truth AS
            WITH sets AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({members_sql}) t(id, member))
            SELECT a.id AS a, b.id AS b, count(*) AS common, common / (a.size + b.size - common) AS jaccard
            FROM sets a JOIN sets b ON a.member = b.member AND a.id < b.id
            WHERE least(a.size, b.size) >= {min_size}
            GROUP BY a.id, b.id, a.size, b.size HAVING common >= {threshold} * (a.size + b.size - common)"""
    )
    assert_no_rows(db, "FROM result EXCEPT ALL FROM truth")
    n_actual, n_expected = fetch_one(
        db, "SELECT (SELECT count(*) FROM result), (SELECT count(*) FROM truth)"
    )
    assert n_actual >= n_expected * 9 // 10
    return f"{n_actual} of {n_expected} pairs"


def approx_similar_items(db):
    return check_similar_pairs(db, "SELECT item_id, user_id FROM watched", 5, "0.4")


def approx_similar_users(db):
    return check_similar_pairs(
        db, "SELECT DISTINCT user_id, item_id FROM rated", 10, "0.7"
    )


def approx_item_viewers(db):
    db.execute("""CREATE TABLE truth AS
           SELECT item_id, period, count(*) AS n_rows, count(DISTINCT user_id) AS truth
           FROM (SELECT *, unnest(['all', strftime(make_timestamp(epoch_us(watched_at)), '%Y-%m')]) AS period
                 FROM watch_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND watched_at IS NOT NULL)
           GROUP BY ALL""")
    assert_same_rows(
        db,
        "SELECT item_id, period, n_rows FROM result",
        "SELECT item_id, period, n_rows FROM truth",
    )
    assert_close_counts(
        db, "SELECT viewers_estimate AS estimate, truth FROM result NATURAL JOIN truth"
    )


def approx_neighbor_counts(db):
    db.execute(
        f"""CREATE TABLE truth AS SELECT item_a AS item_id, max(n) AS n_viewers, count(*) AS truth
            FROM ({build_spec_sql('common_viewers')}) GROUP BY item_a"""
    )
    assert_same_rows(
        db,
        "SELECT item_id, n_viewers FROM result",
        "SELECT item_id, n_viewers FROM truth",
    )
    assert_close_counts(
        db,
        "SELECT neighbors_estimate AS estimate, truth FROM result NATURAL JOIN truth",
    )


def approx_frequent_pairs(db):
    n_users = fetch_one(db, "SELECT count(DISTINCT user_id) FROM watched")[0]
    assert_same_rows(
        db,
        "FROM result",
        f"FROM ({build_spec_sql('common_viewers')}) WHERE item_a < item_b AND n * 100 >= {n_users}",
    )


def approx_score_quantiles(db):
    db.execute(f"CREATE TABLE scores AS {build_spec_sql('parsed_scores')}")
    assert_same_rows(
        db,
        "SELECT item_id, n_scores FROM result",
        "SELECT item_id, count(*) FROM scores GROUP BY ALL",
    )
    assert_no_rows(db, "FROM result WHERE p50 > p90 OR p90 > p99")
    for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert_no_rows(
            db,
            f"""SELECT item_id FROM result JOIN scores USING (item_id) GROUP BY item_id
                HAVING NOT bool_or(score = {column}) OR avg((score < {column})::INT) > {quantile} + 0.01
                    OR avg((score <= {column})::INT) < {quantile} - 0.01""",
        )


def learned_rating_biases(db):
    assert_same_rows(
        db,
        "SELECT kind, entity_id, n_ratings FROM result",
        """SELECT 'user', user_id, count(*) FROM rated GROUP BY user_id
           UNION ALL SELECT 'item', item_id, count(*) FROM rated GROUP BY item_id""",
    )
    assert_no_rows(
        db,
        "FROM result WHERE abs(global_mean - (SELECT avg(rating) FROM rated)) > 1e-9",
    )
    data = db.sql(
        "SELECT user_id, item_id, rating - avg(rating) OVER () AS excess FROM rated"
    ).fetchnumpy()
    user_idx, item_idx = (
        np.unique(data[column], return_inverse=True)[1]
        for column in ("user_id", "item_id")
    )
    item_bias = np.zeros(len(np.bincount(item_idx)))
    max_delta = 1.0
    while max_delta > 1e-9:
        user_bias = np.bincount(user_idx, data["excess"] - item_bias[item_idx]) / (
            np.bincount(user_idx) + 5
        )
        new_item_bias = np.bincount(item_idx, data["excess"] - user_bias[user_idx]) / (
            np.bincount(item_idx) + 5
        )
        item_bias, max_delta = new_item_bias, np.abs(new_item_bias - item_bias).max(
            initial=0
        )
    actual_bias = db.sql(
        "SELECT bias FROM result ORDER BY kind, entity_id"
    ).fetchnumpy()["bias"]
    max_error = np.abs(actual_bias - np.concatenate([item_bias, user_bias])).max(
        initial=0
    )
    assert max_error <= 0.01
    return f"largest error {max_error:.5f}"


def learned_rating_factors(db):
    db.execute(f"CREATE TABLE train AS FROM rated WHERE rated_at < {CUTOFF}")
    db.execute(f"""CREATE TABLE truth AS
            SELECT user_id, item_id, avg(rating) AS wanted, (SELECT coalesce(avg(rating), 0) FROM train) AS mean,
                   least((SELECT count(*) FROM train WHERE train.user_id = rated.user_id),
                         (SELECT count(*) FROM train WHERE train.item_id = rated.item_id)) AS known
            FROM rated WHERE rated_at >= {CUTOFF} GROUP BY user_id, item_id""")
    assert_same_rows(
        db,
        "SELECT user_id, item_id, warm FROM result",
        "SELECT user_id, item_id, known >= 5 FROM truth",
    )
    assert_no_rows(
        db,
        """FROM result NATURAL JOIN truth WHERE abs(actual - wanted) > 1e-9 OR isfinite(prediction) IS NOT TRUE
           OR known = 0 AND abs(prediction - mean) > 1e-9""",
    )
    n_warm, rmse_ratio = fetch_one(
        db,
        """SELECT count(*), sqrt(avg((prediction - actual) ^ 2) / avg((mean - actual) ^ 2))
           FROM result NATURAL JOIN truth WHERE warm""",
    )
    assert n_warm < 1000 or rmse_ratio <= 0.9
    return f"error ratio {rmse_ratio} on {n_warm} warm rows"


def learned_watch_recommendations(db):
    viewings_sql = (
        f"SELECT DISTINCT user_id, item_id FROM ({build_spec_sql('usable_viewings')})"
    )
    db.execute(f"CREATE TABLE train AS {viewings_sql} WHERE watched_at < {CUTOFF}")
    db.execute(f"CREATE TABLE later AS {viewings_sql} WHERE watched_at >= {CUTOFF}")
    assert_ranked(db, "score")
    assert_no_rows(db, "FROM result SEMI JOIN train USING (user_id, item_id)")
    assert_no_rows(db, "FROM result ANTI JOIN train USING (item_id)")
    assert_same_rows(
        db,
        "SELECT user_id, count(*) FROM result GROUP BY user_id",
        """SELECT user_id, least(10, (SELECT count(DISTINCT item_id) FROM train) - count(*)) AS n
           FROM train GROUP BY user_id HAVING n > 0""",
    )
    n_users, hits, baseline_hits = fetch_one(
        db,
        """WITH chart AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place
                          FROM train GROUP BY item_id),
           depths AS (SELECT user_id, count(*) + 10 AS depth FROM train GROUP BY user_id),
           popular AS (FROM depths JOIN chart ON place <= depth ANTI JOIN train USING (user_id, item_id)
                       QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place) <= 10)
           SELECT (SELECT count(*) FROM depths), (SELECT count(*) FROM result NATURAL JOIN later),
                  (SELECT count(*) FROM popular NATURAL JOIN later)""",
    )
    assert n_users < 1000 or hits >= 1.2 * baseline_hits
    return f"{hits} hits against {baseline_hits} by popularity"


def learned_item_vectors(db):
    assert_same_rows(
        db,
        "SELECT item_id, n_viewers, dimension FROM result",
        "SELECT *, unnest(range(16)) FROM (SELECT item_id, count(*) AS n FROM watched GROUP BY item_id HAVING n >= 5)",
    )
    data = db.sql(
        "SELECT item_id, weight FROM result ORDER BY item_id, dimension"
    ).fetchnumpy()
    items = data["item_id"][::16]
    vectors = data["weight"].reshape(-1, 16)
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-3)
    if len(items) < 500:
        return None
    related_pairs = db.sql(
        f"FROM ({build_spec_sql('common_viewers')}) WHERE item_a <> item_b AND n >= 5"
    ).fetchnumpy()
    a, b = (
        vectors[np.searchsorted(items, related_pairs[column])]
        for column in ("item_a", "item_b")
    )
    related_sum = (a * b).sum()
    all_pairs_sum = (vectors.sum(axis=0) ** 2).sum() - len(items)
    gap = related_sum / len(a) - (all_pairs_sum - related_sum) / (
        len(items) * (len(items) - 1) - len(a)
    )
    assert gap >= 0.2
    return f"dot product gap {gap:.3f}"


def learned_user_segments(db):
    assert_same_rows(
        db,
        "SELECT user_id, n_items FROM result",
        "SELECT user_id, count(*) FROM watched GROUP BY user_id",
    )
    assert_no_rows(db, "FROM result WHERE (segment BETWEEN 0 AND 7) IS NOT TRUE")
    db.execute(
        """CREATE TABLE tastes AS SELECT list(item_id ORDER BY item_id) AS items, segment
           FROM watched JOIN result USING (user_id) GROUP BY user_id, segment"""
    )
    assert_no_rows(
        db,
        "SELECT items FROM tastes GROUP BY items HAVING min(segment) <> max(segment)",
    )
    n_users, n_item_sets, n_segments = fetch_one(
        db,
        "SELECT count(*), count(DISTINCT items), count(DISTINCT segment) FROM tastes",
    )
    if n_item_sets < 1000:
        return None

    def compute_inertia(cluster_expr: str) -> float:
        sums_sql = f"""SELECT {cluster_expr} AS part, sum(n_items ^ -0.5) AS total, sum(1 / n_items) AS members
                   FROM watched JOIN result USING (user_id) GROUP BY part, item_id"""
        explained_sql = f"SELECT sum(total ^ 2) / sum(members) AS share FROM ({sums_sql}) GROUP BY part"
        return n_users - fetch_one(db, f"SELECT sum(share) FROM ({explained_sql})")[0]

    inertia_ratio = compute_inertia("segment") / compute_inertia("'everyone'")
    assert n_segments == 8 and inertia_ratio <= 0.97
    return f"spread ratio {inertia_ratio:.3f}"


def learned_reranker(db):
    assert_ranked(db, "watch_probability")
    assert_no_rows(
        db, "FROM result WHERE list_rank > 10 OR watch_probability NOT BETWEEN 0 AND 1"
    )
    assert_no_rows(
        db,
        f"FROM result ANTI JOIN ({build_spec_sql('unseen_scores')}) USING (user_id, item_id)",
    )
    assert_same_rows(
        db,
        "SELECT user_id, count(*) FROM result GROUP BY user_id",
        f"SELECT user_id, least(10, count(*)) FROM ({build_spec_sql('unseen_scores')}) GROUP BY user_id",
    )


PROPERTY_CHECKS = {
    check.__name__: check
    for check in (
        approx_frequent_pairs,
        approx_item_viewers,
        approx_neighbor_counts,
        approx_score_quantiles,
        approx_similar_items,
        approx_similar_users,
        learned_item_vectors,
        learned_rating_biases,
        learned_rating_factors,
        learned_reranker,
        learned_user_segments,
        learned_watch_recommendations,
    )
}
