"""Jobs compared with reference SQL run by DuckDB over the same tables,
on the regular tables and on the small copy with odd rows."""

import pytest

from compare import assert_same, duck
from plansight.plans import addresses, applications, comments, crawl, search

CASES = [
    (addresses.postcode_extract, addresses.POSTCODE_EXTRACT_SQL),
    (addresses.address_clean, addresses.ADDRESS_CLEAN_SQL),
    (addresses.address_parse, addresses.ADDRESS_PARSE_SQL),
    (addresses.postcode_validate, addresses.POSTCODE_VALIDATE_SQL),
    (addresses.address_enrich, addresses.ADDRESS_ENRICH_SQL),
    (addresses.address_dedup, addresses.ADDRESS_DEDUP_SQL),
    (addresses.haversine_distance, addresses.HAVERSINE_DISTANCE_SQL),
    (addresses.distance_summary, addresses.DISTANCE_SUMMARY_SQL),
    (addresses.top_postcodes_approx, addresses.TOP_POSTCODES_APPROX_SQL),
    (search.council_registry_scan, search.COUNCIL_REGISTRY_SCAN_SQL),
    (search.council_registry_conflicts, search.COUNCIL_REGISTRY_CONFLICTS_SQL),
    (search.council_url_lookup, search.COUNCIL_URL_LOOKUP_SQL),
    (search.search_request_validate, search.SEARCH_REQUEST_VALIDATE_SQL),
    (applications.tab_url_derive, applications.TAB_URL_DERIVE_SQL),
    (comments.comment_store_dedup, comments.COMMENT_STORE_DEDUP_SQL),
    (crawl.rate_limit_flag, crawl.RATE_LIMIT_FLAG_SQL),
    (crawl.crawl_health_by_council, crawl.CRAWL_HEALTH_BY_COUNCIL_SQL),
    (crawl.rate_limited_share_daily, crawl.RATE_LIMITED_SHARE_DAILY_SQL),
    (crawl.snapshot_repeat_report, crawl.SNAPSHOT_REPEAT_REPORT_SQL),
    (crawl.late_snapshot_report, crawl.LATE_SNAPSHOT_REPORT_SQL),
    (crawl.html_size_profile, crawl.HTML_SIZE_PROFILE_SQL),
    (crawl.page_snapshot_scan, crawl.PAGE_SNAPSHOT_SCAN_SQL),
    (crawl.snapshot_ingest, crawl.SNAPSHOT_INGEST_SQL),
    (crawl.snapshot_url_parse, crawl.SNAPSHOT_URL_PARSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    import os

    root = os.path.join(data_dir, folder) if os.path.isdir(os.path.join(data_dir, folder)) else os.path.join(
        os.path.dirname(data_dir.rstrip("/")), folder)
    assert_same(job(spark, root), duck(root), sql)
