"""Every query compared with the plain-Python model of its definition."""

import os

import pytest

from query_model import run_model

CHECKED = [
    "split_log_fields", "validate_log_lines", "filter_urls", "mask_phones", "mask_national_ids",
    "clean_cookies", "cookie_identities", "flag_known_ips", "server_request_counts",
    "server_active_connections", "classify_requests", "match_parse_rule",
    "trip_type_from_referrer", "trip_type_from_xml", "late_arrivals", "dedupe_redeliveries",
    "json_attributes", "searches_from_get", "searches_from_form", "searches_from_form_json",
    "searches_from_json", "searches_from_xml", "extract_searches", "client_sessions",
    "top_crawler_ips", "look_to_book_ratio", "bookings_from_json", "bookings_from_form_json",
    "bookings_from_xml", "extract_bookings", "pseudonymise_bookings", "request_parameters",
    "ip_linkage_components", "link_snapshot", "route_search_demand", "xml_attributes",
    "preprocess_metrics", "hourly_distinct_clients_approx", "request_rate_quantiles",
    "structure_requests", "mask_log_archive", "write_hourly",
]


@pytest.fixture(scope="module")
def model_results(spark, data_root):
    return run_model(spark, os.path.join(data_root, "sf0.001"))


@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_model(model_results, name):
    assert name in model_results
    assert model_results[name] == []
