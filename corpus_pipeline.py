"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every stage except the last
returns ``DOCUMENT_COLUMNS``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from hoptrail.llm import jaccard, mixing, packing, pii, queries, toxicity
from hoptrail.llm.tables import read_corpus
from hoptrail.session import new_checkpoint_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept; without training labels, all rows are kept."""
    model = toxicity.fit_toxicity(docs, queries.load_training_labels(spark, sf_dir))
    return (
        toxicity.score_toxicity(docs, model)
        .filter("predicted = 0")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Documents match at 80% Jaccard similarity over five-word shingles. Texts without words never match.
    """
    return jaccard.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, including those with null text."""
    redacted = pii.redact_personal_data(docs, pii.bootstrap_detector(docs))
    return redacted.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match round-robin source weights of 1, 2 and 3.

    Each document appears at most three times. Texts without words are dropped.
    """
    docs_with_counts = mixing.with_word_count(docs.select(*DOCUMENT_COLUMNS))
    targets = mixing.compute_source_targets(
        docs_with_counts, mixing.round_robin_weights(queries.SOURCE_WEIGHTS)
    )
    return (
        mixing.mix(docs_with_counts, targets)
        .sortWithinPartitions("shard", "position")
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into 1024-token sequences. A null text yields only the EOS token."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is a Parquet table under ``spark.checkpoint.dir``."""
    checkpoint_dir = new_checkpoint_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{checkpoint_dir}/{name}")
    return docs
