"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
except the last preserves its input columns. Null text is treated as empty, text is never truncated,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.sqltext import identifier
from tillstone.llm import jobs, lines, mixing, simhash
from tillstone.llm.frames import unpack_row
from tillstone.runtime.scratch import new_scratch_folder, scratch_scope
from tillstone.runtime.session import prompt_shuffle_cleanup
from tillstone.sources.tables import read_as_stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`. Keep all rows if there are no labels."""
    scored_df = jobs.score_documents(
        _isolate_inputs(docs, "doc_id", "text"), read_as_stored(spark, sf_dir, "labels")
    )
    return _restore_columns(scored_df.filter(F.col("score") >= jobs.MIN_QUALITY), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, update `n_chars`, and drop documents left blank as a result.

    The edit distance threshold scales with line length, so long lines in a duplicate document are removed even
    if a word was replaced. Otherwise, the leftover lines would be too small a fraction of the original for
    SimHash to detect as a near-duplicate.
    """
    deduped_df = lines.dedup_lines(_isolate_inputs(docs, "doc_id", "text"))
    is_unchanged = F.size("removed_lines") == 0
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return _restore_columns(
        filtered_df.withColumn("row", F.col("row").withField("n_chars", n_chars)), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target. Repeated documents keep their original id."""
    mixed_df = jobs.mix_documents(_isolate_inputs(docs, "doc_id", "text", "source"))
    return _restore_columns(mixing.explode_copies(mixed_df), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and of the decoded bytes."""
    encoded_df = jobs.encode_documents(docs.select("doc_id", "text", "source"))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next.

    A stage's intermediate tables and shuffle files are cleaned up as soon as its output is written.
    """
    docs = read_as_stored(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_dir = new_scratch_folder(spark)
        with scratch_scope(spark), prompt_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _isolate_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select `input_cols` and pack all non-text columns into a `row` struct so an operator cannot overwrite them."""
    passthrough_cols = [
        docs[identifier(name)] for name in docs.columns if name != "text"
    ]
    return docs.select(F.struct(*passthrough_cols).alias("row"), *input_cols)


def _restore_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return unpack_row(packed_df, text=F.col("text")).select(
        [identifier(name) for name in original_df.columns]
    )
