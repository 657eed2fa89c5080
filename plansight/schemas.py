"""Declared schemas of the input tables and of the main derived tables."""

from pyspark.sql import types as T

COUNCILS = "council STRING, url STRING, row_pos BIGINT"
SEARCHES = "search_id BIGINT, council STRING, postcode STRING"
PAGE_SNAPSHOTS = (
    "snapshot_id BIGINT, page_kind STRING, council STRING, url STRING, attempt INT, "
    "search_id BIGINT, page_no INT, fetched_at TIMESTAMP, loaded_at TIMESTAMP, "
    "html STRING, error STRING"
)
COMMENT_REQUESTS = "council STRING, app_id STRING, application_url STRING"
COMMENT_STORE = (
    "council STRING, comment_id STRING, app_id STRING, address STRING, stance STRING, "
    "date STRING, comment_text STRING, saved_at TIMESTAMP"
)
URL_LISTS = "list_id BIGINT, url_pos BIGINT, url STRING"
ADDRESSES = "pos BIGINT, address STRING"
COORDINATE_PAIRS = "pair_id BIGINT, lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE"
POSTCODE_POINTS = "postcode STRING, lat DOUBLE, lon DOUBLE"

TABLES = {
    "councils": COUNCILS,
    "searches": SEARCHES,
    "page_snapshots": PAGE_SNAPSHOTS,
    "comment_requests": COMMENT_REQUESTS,
    "comment_store": COMMENT_STORE,
    "url_lists": URL_LISTS,
    "addresses": ADDRESSES,
    "coordinate_pairs": COORDINATE_PAIRS,
    "postcode_points": POSTCODE_POINTS,
}

# Page kinds as the current crawler writes them.
PAGE_KINDS = ("search", "summary", "details", "comments")

# Application record fields, in output order.
SUMMARY_FIELDS = (
    ("Reference", "reference"),
    ("Application Validated", "date_validated"),
    ("Address", "address"),
    ("Proposal", "description"),
    ("Decision", "decision"),
    ("Decision Issued Date", "decision_date"),
)
DETAILS_FIELDS = (
    ("Application Type", "app_type"),
    ("Actual Decision Level", "actual_decision_level"),
    ("Expected Decision Level", "expected_decision_level"),
)
RECORD_FIELDS = tuple(c for _, c in SUMMARY_FIELDS + DETAILS_FIELDS)

COMMENT_FIELDS = T.StructType(
    [
        T.StructField("raw_text", T.StringType()),
        T.StructField("raw_address", T.StringType()),
        T.StructField("raw_stance", T.StringType()),
        T.StructField("raw_date", T.StringType()),
    ]
)
