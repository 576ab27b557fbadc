"""Explicit schemas for the tables and messages shared between jobs. No schema is inferred."""

from pyspark.sql.types import StructType

# The fields of a post in a bus record's JSON payload.
MESSAGE = "id string, created_at string, text string"

# The archive of scraped posts, with one row for each time a post was fetched.
POSTS = "id string, author string, lang string, created_at string, text string, fetched_at timestamp"

# Search service responses, one per poll. The body lists posts under the 'data' key.
SEARCH_RESPONSES = "response_id bigint, polled_at timestamp, search_query string, http_status int, body string"

# Message bus records, as received by a consumer.
BUS_RECORDS = (
    "record_key binary, payload binary, topic string, partition_no int, offset_no bigint, "
    "sent_at timestamp, timestamp_type int"
)

# Sort columns that order bus records from earliest to latest sent.
SENDING_ORDER = ("sent_at", "partition_no", "offset_no")

REJECTED_RECORDS = f"{BUS_RECORDS}, reason string"

# Manual labels, in label file column order. 'sentiment' is the class number.
LABELS = (
    "columnid string, id string, created_at string, tweet string, location string, "
    "type_incident string, sentiment int"
)

# Delivered label files, each with its full CSV content.
LABEL_FILES = (
    "file_id bigint, file_name string, delivered_at timestamp, csv_text string"
)

# Alert fields in a search document. 'tweet' is the message text and 'prediction' its class name.
DOCUMENT_FIELDS = (
    "created_at timestamp, lat double, lng double, tweet string, geo array<float>, "
    "prediction string"
)

# Search index documents. 'doc_no' increases in write order.
INDEX_DOCS = f"doc_no bigint, id string, {DOCUMENT_FIELDS}"

# Known places. When places share a name, the one with higher importance is the more likely match.
GAZETTEER = (
    "place_id bigint, place_name string, place_kind string, lat double, lng double, "
    "importance double"
)

# Districts on the dashboard map. 'outline' holds the vertices of the boundary polygon.
DISTRICTS = "district_id bigint, district_name string, outline array<struct<lng:double,lat:double>>"

# Saved classifiers with one intercept per class. Newer models have higher IDs.
SAVED_MODELS = (
    "model_id bigint, saved_at timestamp, "
    "intercept_0 double, intercept_1 double, intercept_2 double, intercept_3 double"
)

# The IDF and per-class weights for each saved classifier and hash bucket.
MODEL_WEIGHTS = (
    "model_id bigint, bucket_no int, idf double, "
    "weight_0 double, weight_1 double, weight_2 double, weight_3 double"
)

# The dashboard's saved filters. A null condition matches everything.
SAVED_SEARCHES = (
    "search_id bigint, title string, phrase string, class_name string, "
    "min_lat double, max_lat double, min_lng double, max_lng double, "
    "from_time timestamp, to_time timestamp"
)

TABLES = {
    "posts": POSTS,
    "search_responses": SEARCH_RESPONSES,
    "bus_records": BUS_RECORDS,
    "feed_records": BUS_RECORDS,
    "training_set": LABELS,
    "label_files": LABEL_FILES,
    "index_docs": INDEX_DOCS,
    "gazetteer": GAZETTEER,
    "districts": DISTRICTS,
    "saved_models": SAVED_MODELS,
    "model_weights": MODEL_WEIGHTS,
    "saved_searches": SAVED_SEARCHES,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string, in order."""
    return StructType.fromDDL(schema).names
