"""Check error bounds and invariants on the sample tables for queries with no exact SQL equivalent."""

import numpy as np

from tests.comparing import assert_matches_sql, connect_duckdb
from tillroll.queries import estimates, jobs
from tillroll.queries.definitions import load_shared_sql


def join_with_exact_results(estimates_df, sql, tables):
    """Join estimates to the exact DuckDB results and assert that both have the same keys."""
    with connect_duckdb(tables) as connection:
        exact_pdf = connection.sql(sql).to_arrow_table().to_pandas()
    joined_pdf = (
        estimates_df.toArrow()
        .to_pandas()
        .merge(exact_pdf, how="outer", indicator=True, validate="1:1")
    )
    assert set(joined_pdf["_merge"]) == {"both"}
    return joined_pdf


def assert_close(estimate, exact):
    assert ((estimate - exact).abs() <= np.maximum(2, 0.05 * exact)).all()


def test_approx_product_reach(spark, tables):
    sql = f"""
        SELECT name, count(*) AS line_count, count(DISTINCT client) AS clients,
               count(DISTINCT (client, ticket_id)) AS tickets
        FROM {load_shared_sql("lines")} GROUP BY name"""
    joined_pdf = join_with_exact_results(
        estimates.approx_product_reach(spark, tables), sql, tables
    )
    assert_close(joined_pdf.client_estimate, joined_pdf.clients)
    assert_close(joined_pdf.ticket_estimate, joined_pdf.tickets)


def test_approx_trailing_clients(spark, tables):
    sql = """
        SELECT e.mall, end_date, window_days, count(DISTINCT client) AS clients
        FROM (SELECT DISTINCT mall, purchase_date AS end_date, unnest([7, 30, 90]) AS window_days
              FROM purchase_history) AS e
        JOIN purchase_history AS h
            ON h.mall IS NOT DISTINCT FROM e.mall
           AND end_date - purchase_date BETWEEN 0 AND window_days - 1
        GROUP BY ALL"""
    joined_pdf = join_with_exact_results(
        estimates.approx_trailing_clients(spark, tables), sql, tables
    )
    assert_close(joined_pdf.client_estimate, joined_pdf.clients)


def test_approx_heavy_products(spark, tables):
    with connect_duckdb(tables) as connection:
        sql = f"SELECT name, count(*) FROM {load_shared_sql('lines')} GROUP BY name"
        exact_counts = dict(connection.sql(sql).fetchall())
    total = sum(exact_counts.values())
    result_rows = estimates.approx_heavy_products(spark, tables).collect()
    assert {row.name for row in result_rows} >= {
        name for name in exact_counts if exact_counts[name] >= 0.002 * total
    }
    for name, estimate, total_lines in result_rows:
        assert total_lines == total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total <= exact_counts[name]


def test_approx_basket_quantiles(spark, tables):
    sql = """
        SELECT mall, list(total ORDER BY total)
        FROM (SELECT mall, sum(amount) AS total
              FROM purchase_history GROUP BY mall, client, ticket_id)
        GROUP BY mall"""
    with connect_duckdb(tables) as connection:
        totals_by_mall = dict(connection.sql(sql).fetchall())
    result_rows = estimates.approx_basket_quantiles(spark, tables).collect()
    assert len(result_rows) == 5 * len(totals_by_mall)
    for mall, pct, count, estimate in result_rows:
        ranks = [
            rank
            for rank, total in enumerate(totals_by_mall[mall], 1)
            if total == estimate
        ]
        assert count == len(totals_by_mall[mall])
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 0.005 * count + 1


def test_pipeline_ranks_products_and_recommends_to_requested_clients_with_purchases(
    spark, tables
):
    lines_cte = f"""WITH lines AS (
        SELECT *, 0 AS scope FROM {load_shared_sql("dump_lines")}
        WHERE purchase_date BETWEEN DATE '2016-02-05' AND DATE '2016-11-30')"""
    rankings_sql = f"""{lines_cte}
        SELECT section, row_number() OVER (PARTITION BY section ORDER BY rank, name) AS place,
               rank, name, metric, share_pct
        FROM {load_shared_sql("rankings")}"""
    recommendations_sql = f"""{lines_cte}
        SELECT DISTINCT client, unnest(range(1, 6)) AS place
        FROM lines SEMI JOIN run_requests USING (client)"""
    result_df = jobs.dump_to_recommendations(spark, tables)
    assert_matches_sql(
        result_df.where("client IS NULL").drop("client", "score"), rankings_sql, tables
    )
    assert_matches_sql(
        result_df.where("score IS NOT NULL").select("client", "place"),
        recommendations_sql,
        tables,
    )
