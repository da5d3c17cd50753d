"""Five-stage pipeline that turns crawled documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage except the last returns documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from creditloom.llm.boilerplate import remove_boilerplate
from creditloom.llm.jaccard import drop_near_duplicates
from creditloom.llm.mixing import select_scheduled_documents
from creditloom.llm.queries import (
    build_packing_manifest,
    read_table,
    build_tempered_schedule,
    train_toxicity_model,
)
from creditloom.llm.toxicity import score_toxicity
from creditloom.runtime.workspace import new_workspace

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled corpus and drop the documents it classifies as toxic.

    Documents with no matched clause, including those with null or empty text, are always kept.
    """
    scored = score_toxicity(
        docs, train_toxicity_model(read_table(spark, sf_dir), sf_dir)
    )
    return scored.filter((col("predicted") == 0) | (size("clauses") == 0)).select(
        DOCUMENT_COLUMNS
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources. No rows are dropped, and null text stays null.

    A document made up entirely of shared lines is treated as a syndicated copy and left for the next stage to deduplicate.
    """
    cleaned = remove_boilerplate(docs, spare_copies=True)
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group. Null and blank texts are exempt."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents selected by temperature sampling, in schedule order. Null counts as its own source."""
    return select_scheduled_documents(
        docs.select(DOCUMENT_COLUMNS), build_tempered_schedule(docs)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence. Null or empty text counts as one end-of-document token."""
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_copy),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to the shared workspace and read back for the next stage."""
    workspace = new_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
