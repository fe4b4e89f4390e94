"""Jobs that run each operator on its full input table in a data directory, using production settings.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding, label).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm import (
    bpe,
    chat,
    embedding_dedup,
    licenses,
    lines,
    mixing,
    neighbours,
    quality,
    secrets,
    simhash,
)
from tillstone.runtime.scratch import materialize
from tillstone.runtime.sizing import repartition_for_parallelism
from tillstone.sources.tables import read_as_stored

__all__ = [
    "license_scan",
    "chat_formatting",
    "secret_scan",
    "quality_scores",
    "line_dedup",
    "nearest_neighbours",
    "source_mix",
    "bpe_round_trip",
    "embedding_near_dedup",
    "simhash_near_dedup",
]

MIN_QUALITY = 0.7
# Weights are assigned round-robin to the sources in name order. The budget is a multiple of the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
RANK_FILE = "byte_bpe_50k.tiktoken"

# Secret kinds that get their own count columns and a separate digest in the report.
_BASE_SECRETS = ("assign", "access", "hex")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions and report the positions of the key phrases."""
    return licenses.scan_licenses(
        repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.first_word)) AS first_word",
        "bigint(array_max(places.first_word)) AS last_word",
        "array_join(array_sort(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text after a minimum-cost repair of its role sequence."""
    return chat.format_chats(read_as_stored(spark, data_dir, "conversations"))


def secret_scan(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Count and locate the credentials in each document. With a `ledger` directory, only new texts are scanned."""
    scanned = secrets.scan_secrets(
        repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id"),
        ledger=ledger,
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_SECRETS
        ),
        F.sha2(format_spans(filter_spans(*_BASE_SECRETS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 75% of the labels and score every document."""
    scored = score_documents(
        _read_documents(spark, data_dir), read_as_stored(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of max(2, 5% of the length)."""
    deduplicated = lines.dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_exact", "n_near", "removed_lines"
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each embedding whose id is a multiple of `query_every`."""
    vectors = read_as_stored(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(vectors), queries, k)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources according to their weights and report the number of words taken from each document."""
    docs = repartition_for_parallelism(_read_documents(spark, data_dir), "doc_id")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    mixed = mix_documents(doc_sizes, size=F.col("size"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token ids and decoded bytes."""
    encoded = encode_documents(
        _read_documents(spark, data_dir).select("doc_id", "text"), rank_file
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def embedding_near_dedup(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.93
) -> DataFrame:
    """Cluster the embeddings of each label by cosine similarity and mark one per cluster as kept."""
    return embedding_dedup.cluster_embeddings(
        read_as_stored(spark, data_dir, "embeddings"), threshold
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.simhash_clusters(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality `score` from a model trained without the holdout labels."""
    return quality.score_quality(
        docs, quality.train_quality_model(docs, labels.filter(~_is_holdout()))
    )


def mix_documents(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Add each document's number of `copies` using the production weights, budget and epoch cap."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_BUDGET,
        MAX_EPOCHS,
        size,
    )


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add tokens and digests of their ids and decoded bytes. `rank_file` defaults to the one in TOKENIZER_DIR."""
    vocabulary = bpe.Vocabulary.load(
        rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    )
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(
            F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        bpe.encode(docs, vocabulary, round_trip=True)
        .withColumns(summary_columns)
        .drop("decoded")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_as_stored(spark, data_dir, "documents")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
