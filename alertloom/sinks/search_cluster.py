"""Export the index to Elasticsearch through its Spark connector or as Bulk API files.

Both use ``doc_no`` as the document ID, so resending a document overwrites the existing copy.
"""

import json
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json

from alertloom import folders, schemas

CONNECTOR = "org.elasticsearch.spark.sql"
DOCUMENTS_PER_REQUEST = 20_000

# Explicit index mapping, required because dynamic mapping does not detect geo_point fields.
FIELD_TYPES = {
    "doc_no": "long",
    "id": "keyword",
    "created_at": "date",
    "lat": "double",
    "lng": "double",
    "tweet": "text",
    "geo": "geo_point",
    "prediction": "keyword",
}

_ISO_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def connector_options(url: str) -> dict[str, str]:
    """Build the connector options for the index at ``http[s]://host:port/index``."""
    parsed_url = urlsplit(url)
    index = parsed_url.path.strip("/")
    if parsed_url.scheme not in ("http", "https") or not parsed_url.netloc or not index:
        raise ValueError(f"expected http[s]://host:port/index, got {url}")
    return {
        "es.nodes": parsed_url.netloc,
        "es.net.ssl": str(parsed_url.scheme == "https").lower(),
        "es.resource": index,
        "es.mapping.id": "doc_no",
    }


def send_documents(documents: DataFrame, url: str) -> None:
    """Write documents to the Elasticsearch index. Requires the connector on the classpath."""
    writer = documents.select(*FIELD_TYPES).write.format(CONNECTOR)
    writer.options(**connector_options(url)).mode("append").save()


def write_bulk_files(documents: DataFrame, folder: str) -> None:
    """Write the HTTP request bodies for bulk loading the documents to a new directory.

    The file in ``mapping`` is the body for ``PUT /INDEX``, and each file in ``requests`` is a body
    for ``POST /INDEX/_bulk``.
    """
    metadata = struct(col("doc_no").cast("string").alias("_id"))
    action = to_json(struct(metadata.alias("index")))
    source = to_json(struct(*FIELD_TYPES), _ISO_TIMES)
    (
        documents.select(concat_ws("\n", action, source))
        .write.option("maxRecordsPerFile", DOCUMENTS_PER_REQUEST)
        .text(folders.join_path(folder, "requests"))
    )

    properties = {
        name: {"type": field_type} for name, field_type in FIELD_TYPES.items()
    }
    mapping = lit(json.dumps({"mappings": {"properties": properties}}))
    single_row_df = documents.sparkSession.range(1, numPartitions=1)
    single_row_df.select(mapping).write.text(folders.join_path(folder, "mapping"))


def read_bulk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents that ``write_bulk_files`` wrote to ``folder``."""
    reader = spark.read.schema(schemas.INDEX_DOCS).options(**_ISO_TIMES)
    return reader.json(folders.join_path(folder, "requests")).filter(
        col("doc_no").isNotNull()
    )
