"""The corpus tables, stored as ``<directory>/<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from hoptrail.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus(spark: SparkSession, directory: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(directory, table_name)
    )
