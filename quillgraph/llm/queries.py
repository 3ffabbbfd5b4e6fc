"""Jobs that run each operator on a full table from a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.llm import (
    embeddings,
    language,
    mixing,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    tokens,
)
from quillgraph.llm.negatives import mine_hard_negatives
from quillgraph.llm.packing import SequencePacker
from quillgraph.llm.preferences import MAX_PAIRS, classify_quality
from quillgraph.llm.prefix_trie import build_prefix_trie, with_end_digests
from quillgraph.plans.sizing import spread
from quillgraph.sources.catalog import DataSource, get_table_path

HELD_OUT_FOLDS = 5
LABEL_FOLDS = 3
COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"


def scan_documents(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the ``documents`` table, partitioned by its file splits."""
    return spark.read.parquet(get_table_path(data, "documents"))


def read_documents(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the ``documents`` table, partitioned across all cores for CPU-intensive work."""
    return spread(scan_documents(spark, data))


def language_id(spark: SparkSession, data: DataSource) -> DataFrame:
    """Predict every document's language, training on four fifths and marking the rest as held out."""
    docs = read_documents(spark, data)
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each document's quality metrics and check them against the thresholds for its language and source."""
    evaluated = quality.apply_quality_rules(read_documents(spark, data))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def near_copies(
    spark: SparkSession, data: DataSource, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate documents whose SimHash fingerprints differ by at most ``max_distance`` bits."""
    clusters = simhash.cluster_by_simhash(
        read_documents(spark, data), shingle_words, max_distance
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(
    spark: SparkSession, data: DataSource, min_length: int = 100
) -> DataFrame:
    """Remove substrings that occur earlier in the corpus, and summarise the removals per document."""
    return repeats.remove_repeated_substrings(
        read_documents(spark, data), min_length
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data: DataSource,
    vocabulary: str = PACKING_VOCABULARY,
    capacity: int = 4096,
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    return SequencePacker(vocabulary, capacity).layout(read_documents(spark, data))


def source_mix(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sample a corpus-sized mixture that downsamples large sources and upsamples small ones."""
    return mixing.mix_sources(scan_documents(spark, data))


def secret_spans(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the secrets in each document, with counts and a digest of those detected by pattern matching.

    A pattern's span covers the full match, so an assignment's span starts at the keyword.
    """

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return secret_scan.find_secrets(
        read_documents(spark, data), whole_assignments=True
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def shuffled_shards(
    spark: SparkSession, data: DataSource, shards: int = 8
) -> DataFrame:
    """Shuffle all documents into shards of equal row count, and report each output row's size and checksum."""
    utf8 = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.shuffle_into_shards(
        scan_documents(spark, data).select("doc_id", "text"), shards
    ).select(
        "doc_id",
        (F.length(utf8).cast("bigint") + 1).alias("size"),
        F.crc32(utf8).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(
    spark: SparkSession,
    data: DataSource,
    vocabulary: str = COUNTING_VOCABULARY,
    limit: int = 512,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with more than ``limit`` tokens."""
    counts = tokens.count_tokens(read_documents(spark, data), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_embeddings(
    spark: SparkSession, data: DataSource, threshold: float = 0.9
) -> DataFrame:
    """Cluster near-duplicate vectors in the ``embeddings`` table by cosine similarity."""
    return embeddings.cluster_embeddings(
        spark.read.parquet(get_table_path(data, "embeddings")), threshold
    )


def hard_negatives(
    spark: SparkSession, data: DataSource, anchor_every: int = 50
) -> DataFrame:
    """Mine training triplets from the ``embeddings`` table, using ids divisible by ``anchor_every`` as anchors."""
    vectors = spark.read.parquet(get_table_path(data, "embeddings"))
    return mine_hard_negatives(vectors, is_anchor=F.col("vec_id") % anchor_every == 0)


def shared_prefixes(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the prefixes in the ``conversations`` table, with their conversation counts and token savings."""
    return with_end_digests(
        build_prefix_trie(spark.read.parquet(get_table_path(data, "conversations")))
    )


def quality_scores(
    spark: SparkSession, data: DataSource, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Score every document's quality, training on two thirds of the ``labels`` and marking the rest as held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS == 1
    labels = spark.read.parquet(get_table_path(data, "labels")).where(~held_out)
    scored = classify_quality(read_documents(spark, data), labels, max_pairs=max_pairs)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


JOBS = (
    language_id,
    quality_rules,
    near_copies,
    repeated_passages,
    packed_pieces,
    source_mix,
    secret_spans,
    shuffled_shards,
    token_counts,
    near_embeddings,
    hard_negatives,
    shared_prefixes,
    quality_scores,
)
