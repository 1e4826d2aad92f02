"""Named queries, each of which applies one operator to a full table in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from hoptrail.llm import (
    jaccard,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    site_style,
    toxicity,
    urls,
)
from hoptrail.llm.pii_patterns import HIGH_CONFIDENCE_KINDS
from hoptrail.llm.tables import read_corpus
from hoptrail.operators.joins import lookup_join
from hoptrail.session import materialize

# Vectors whose ID is a multiple of this are used as query vectors.
QUERY_STRIDE = 20
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    urls.UrlRule(urls.ALLOW, "org", "/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/es/"),
    urls.UrlRule(urls.BLOCK, "example.org", "/en/1"),
    urls.UrlRule(urls.ALLOW, "com", "/fr/"),
    urls.UrlRule(urls.BLOCK, "com", "/de/"),
)


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts and other site boilerplate."""
    return site_style.extract_main_text(read_corpus(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def find_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding among all other embeddings."""
    vectors = read_corpus(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return read_corpus(spark, folder, "labels").filter(~is_held_out())


def compute_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_corpus(spark, folder, "documents")
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, load_training_labels(spark, folder))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_corpus(spark, folder, "documents")
    return pii.find_personal_data(docs, pii.bootstrap_detector(docs)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_spans(*HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 90% of their three-word shingles."""
    docs = read_corpus(spark, folder, "documents")
    return jaccard.find_near_duplicate_groups(
        docs, jaccard.SimilarityConfig(words=3, percent=90)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    report = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = quality.filter_quality(
        read_corpus(spark, folder, "documents"), report=report
    )
    metrics = {name: col(name) for name in report}
    base_failed = quality.TOO_SHORT.rejects(metrics) | quality.REPEATED_WORDS.rejects(
        metrics
    )
    return evaluated_df.select(
        "doc_id", *report, base_failed.alias("base_failed"), "kept"
    )


def build_packed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the 1024-token training sequences and a checksum of its token IDs."""
    chunks = packing.tokenize_and_chunk(read_corpus(spark, folder, "documents"))
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def evaluate_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Decide whether to recrawl each page's URL using the static rules, falling back to its path template's history.

    A page is labelled bad if a rule blocks it or, when no rule matches, its tag-stripped text fails the quality rules.
    """
    pages = read_corpus(spark, folder, "pages").withColumn(
        "text", regexp_replace("html", "<[^<>]*>", " ")
    )
    evaluated_df = quality.run_cascade(pages, quality.DEFAULT_RULES)
    matched_rule = urls.match_longest_rule(
        urls.extract_host(col("url")), urls.extract_path(col("url")), URL_RULES
    )
    is_bad = coalesce(
        matched_rule.verdict == urls.BLOCK, when(col("html").isNotNull(), ~col("kept"))
    )
    return urls.filter_urls(
        pages.select("page_id", "url"),
        evaluated_df.withColumn("is_bad", is_bad),
        URL_RULES,
    )


def compute_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    word_counts_df = mixing.with_word_count(read_corpus(spark, folder, "documents"))
    docs = materialize(
        word_counts_df.select(
            "doc_id", "source", "size", monotonically_increasing_id().alias("row_no")
        )
    )
    config = mixing.MixConfig(whole_documents=False)
    targets = mixing.compute_source_targets(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), config
    )
    shards = sort_array(collect_list("shard")).alias("shards")
    usage_df = (
        mixing.mix(docs, targets, config)
        .groupBy("row_no")
        .agg(F.sum("taken").alias("taken"), shards)
    )
    docs_with_targets = lookup_join(
        docs, targets, ["source"], "inner", by=["row_no"], nulls_equal=True
    )
    taken = coalesce("taken", lit(0)).alias("taken")
    shards_csv = concat_ws(",", col("shards").cast("array<string>")).alias("shards")
    return docs_with_targets.join(usage_df, "row_no", "left").select(
        "doc_id", "size", "source_size", "target", taken, shards_csv
    )
