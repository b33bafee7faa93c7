"""Every job that SQL can state is compared with its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from freightlens.plans import etl, network, routes
from tests.oracle import assert_same

CASES = [
    (etl.toll_flag_query, etl.TOLL_FLAG_SQL, False),
    (etl.per_ton_flag_query, etl.PER_TON_FLAG_SQL, False),
    (etl.skip_leading_rows_query, etl.SKIP_LEADING_ROWS_SQL, False),
    (etl.fetch_date_parts_query, etl.FETCH_DATE_PARTS_SQL, False),
    (etl.listing_page_plan_query, etl.LISTING_PAGE_PLAN_SQL, False),
    (network.price_whole_units_query, network.PRICE_WHOLE_UNITS_SQL, False),
    (network.place_labels_query, network.PLACE_LABELS_SQL, False),
    (network.preview_rows_query, network.PREVIEW_ROWS_SQL, True),
    (network.city_edges_query, network.CITY_EDGES_SQL, False),
    (network.state_edges_query, network.STATE_EDGES_SQL, False),
    (network.row_counts_query, network.ROW_COUNTS_SQL, False),
    (network.run_counts_query, network.RUN_COUNTS_SQL, False),
    (network.state_demand_query, network.STATE_DEMAND_SQL, True),
    (network.city_demand_query, network.CITY_DEMAND_SQL, False),
    (network.top_states_query, network.TOP_STATES_SQL, True),
    (network.top_cities_query, network.TOP_CITIES_SQL, True),
    (network.city_display_vertices_query, network.CITY_DISPLAY_VERTICES_SQL, False),
    (network.endpoint_union_query, network.ENDPOINT_UNION_SQL, False),
    (network.city_degrees_query, network.CITY_DEGREES_SQL, False),
    (network.state_pair_counts_query, network.STATE_PAIR_COUNTS_SQL, False),
    (network.demand_by_run_day_query, network.DEMAND_BY_RUN_DAY_SQL, False),
    (network.ad_price_history_query, network.AD_PRICE_HISTORY_SQL, False),
    (network.ad_time_online_query, network.AD_TIME_ONLINE_SQL, False),
    (routes.hash_keys_md5_query, routes.HASH_KEYS_MD5_SQL, False),
    (routes.hash_keys_sha256_query, routes.HASH_KEYS_SHA256_SQL, False),
    (routes.state_dimension_query, routes.STATE_DIMENSION_SQL, True),
    (routes.route_fact_query, routes.ROUTE_FACT_SQL, False),
    (routes.route_star_join_query, routes.ROUTE_STAR_JOIN_SQL, False),
    (routes.state_in_degrees_query, routes.STATE_IN_DEGREES_SQL, False),
    (routes.state_out_degrees_query, routes.STATE_OUT_DEGREES_SQL, False),
    (routes.busy_receivers_query, routes.BUSY_RECEIVERS_SQL, False),
    (routes.degree_distribution_query, routes.DEGREE_DISTRIBUTION_SQL, True),
    (routes.edges_from_vertex_query, routes.EDGES_FROM_VERTEX_SQL, False),
    (routes.distinct_endpoints_query, routes.DISTINCT_ENDPOINTS_SQL, False),
    (routes.dimension_index_query, routes.DIMENSION_INDEX_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, job, sql, ordered):
    assert_same(job(spark, sf01), sql, sf01, ordered)


def test_collapsed_state_edges_keep_latest_ad(spark, sf01):
    got = network.collapse_state_edges_query(spark, sf01).drop("preco_km_text")
    assert_same(got, network.COLLAPSE_STATE_EDGES_NUMBERS_SQL, sf01)


def test_return_loads(spark, sf01):
    # as text: pandas reads integers beside NULLs as floats, which can't hold these ids
    got = network.return_loads_query(spark, sf01)
    got = got.withColumn("return_ad_id", got.return_ad_id.cast("string"))
    assert_same(got, f"""SELECT * REPLACE (CAST(return_ad_id AS VARCHAR) AS return_ad_id)
                         FROM ({network.RETURN_LOADS_SQL})""", sf01)
