"""Turn raw documents into training batches with a five-stage pipeline.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.columns import quoted
from tapeloom.llm.jaccard import drop_near_duplicates
from tapeloom.llm.language import fit_language_model, filter_by_language_score
from tapeloom.llm.mixing import assign_cyclic_weights, build_mix_plan, apply_mix_plan
from tapeloom.llm.packing import batch_by_length, compute_token_lengths
from tapeloom.llm.passages import remove_repeated_passages
from tapeloom.llm.queries import is_held_out, read_text_table
from tapeloom.session import build_session
from tapeloom.sinks.tables import write_table
from tapeloom.workspace import new_run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language learned from the labelled documents.

    Rows whose text is null or has no letters are dropped. If no row has a ``lang``, the result is
    empty. Retained rows are unchanged, including duplicates and extra columns.
    """
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-id document of each group unchanged.

    Identical rows are reduced to one. Rows with no words or no id are never grouped and are kept.
    """
    return drop_near_duplicates(docs)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and drop documents that lose all their words.

    ``n_chars`` is recomputed when the text changes. All other columns and unaffected rows (such as
    null or empty texts) are preserved. Duplicate rows count as repeats of each other.
    """
    metadata = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    is_changed = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
    }
    retained_docs = deduped.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.select(*(columns[name].alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows so that word counts per source follow the weights 5, 2, 1.

    Null is treated as its own source. Duplicate rows are sampled or dropped together.
    """
    return apply_mix_plan(docs, build_mix_plan(docs, assign_cyclic_weights(docs)))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into batches of similar-length sequences.

    A null or empty text yields only the end token. Long texts are split into multiple sequences.
    """
    return batch_by_length(compute_token_lengths(docs))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_passages),
    ("source_mixing", mix_sources),
    ("length_packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next to read."""
    run_dir = new_run_folder(spark, out_dir)
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), run_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of documents.parquet")
    parser.add_argument("out_dir", help="where each run writes its stages")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir).show()
