"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from creditloom.llm import (
    boilerplate,
    jaccard,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    token_counts,
    toxicity,
)
from creditloom.llm.vocabularies import tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold, assigned by the CRC32 of its id."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels of four of five folds, holding out fold 0."""
    return toxicity.fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~in_fold(0, 5))
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum in place of its token ids."""
    pieces = packing.tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def build_tempered_schedule(docs: DataFrame) -> DataFrame:
    """Build a mixing schedule with square-root damping for sources above the median size."""
    sizes = mixing.document_sizes(docs)
    return mixing.schedule_blocks(sizes, *mixing.compute_tempered_shares(sizes))


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return build_packing_manifest(read_table(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.PermutationIndex(vectors, k=5).search(
        vectors.filter(col("vec_id") % 50 == 0)
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count, using Jaccard >= 0.8 over five-word shingles."""
    return jaccard.JaccardJoin(read_table(spark, data_dir)).classes()


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    return boilerplate.remove_boilerplate(
        read_table(spark, data_dir).select("doc_id", "source", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document span a slot in a fair interleaving of the sources."""
    return build_tempered_schedule(read_table(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counted = token_counts.count_tokens(
        read_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched clauses, and whether its label was held out."""
    docs = read_table(spark, data_dir)
    scored = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted", "clauses"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license and all license texts and notices found in it."""
    return licenses.scan_licenses(
        read_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")
