"""Jobs that run the text operators over a folder of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.chat import TokenBudget, build_chat_windows
from tapeloom.llm.jaccard import cluster_near_duplicates
from tapeloom.llm.language import fit_language_model, with_language
from tapeloom.llm.main_text import with_main_text
from tapeloom.llm.mixing import assign_cyclic_weights, build_mix_plan
from tapeloom.llm.packing import (
    batch_by_length,
    build_padded_batches,
    compute_token_lengths,
)
from tapeloom.llm.passages import remove_repeated_passages
from tapeloom.llm.quality import fit_references, with_quality
from tapeloom.llm.token_files import read_token_files, write_token_files
from tapeloom.llm.winnowing import with_fingerprint
from tapeloom.llm.words import split_words
from tapeloom.sinks.tables import write_table
from tapeloom.workspace import new_run_folder

EOS_TOKEN_ID = 2


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_text_table(spark, data_dir, "documents")
    predictions = with_language(docs, fit_language_model(docs.filter(~is_held_out())))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as a single line of text."""
    pages = with_main_text(read_text_table(spark, data_dir, "pages"), separator=" ")
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def conversation_windows(
    spark: SparkSession, data_dir: str, tokens: int = TokenBudget.tokens
) -> DataFrame:
    """Split conversations into formatted windows of at most ``tokens`` tokens, with loss spans."""
    return build_chat_windows(
        read_text_table(spark, data_dir, "conversations"), TokenBudget(tokens)
    )


def length_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each of the documents' token sequences a length bucket, batch and slot."""
    return batch_by_length(
        compute_token_lengths(read_text_table(spark, data_dir, "documents"))
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's word counts and remaining-text hash."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    kept_sha256 = F.sha2(F.array_join(split_words("text"), " "), 256)
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the filters."""
    docs = read_text_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return with_quality(docs, fit_references(docs)).drop("text", "lang")


def token_output(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back and checksum each document."""
    folder = new_run_folder(spark, out_dir)
    write_token_files(
        read_text_table(spark, data_dir, "documents"), folder, EOS_TOKEN_ID
    )
    tokenized_docs = read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def training_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pad_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Write the documents as token files, then write padded training ``batches`` from them."""
    folder = new_run_folder(spark, out_dir)
    write_token_files(
        read_text_table(spark, data_dir, "documents"), folder, EOS_TOKEN_ID
    )
    return write_table(
        build_padded_batches(read_token_files(spark, folder), pad_id), folder, "batches"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_text_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprint: the selected hashes and their positions."""
    docs = with_fingerprint(read_text_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "fingerprint")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when mixing sources with weights 5, 2, 1."""
    docs = read_text_table(spark, data_dir, "documents")
    n_sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = build_mix_plan(docs, assign_cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )
