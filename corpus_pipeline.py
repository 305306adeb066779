"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables.
All stages except the last preserve the columns of ``docs``, whatever their names, and only the
third modifies values. Null and empty texts pass through both deduplication stages unchanged and
are packed as a single end token. From the second stage on, rows with a null id are dropped and
duplicate ids are resolved by keeping the row whose text sorts last. Texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from lotwise.llm.dedup.jaccard import drop_near_duplicates
from lotwise.llm.dedup.suffixes import remove_repeated_bytes
from lotwise.llm.filtering import quality
from lotwise.llm.queries import BYTE_TOKENIZER, END_ID, SEQUENCE_LENGTH
from lotwise.llm.support.tables import settle
from lotwise.llm.tokens import packing
from lotwise.llm.tokens.bpe import Tokenizer
from lotwise.plans.tables import read


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table."""
    ratings = quality.ratings_from_labels(read(spark, sf_dir, "labels"))
    scored_docs = quality.grade_documents(
        _wrap_in_struct(docs), quality.fit_quality_model(docs, ratings)
    )
    return scored_docs.where("keep").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier, and recompute ``n_chars``."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return (
        remove_repeated_bytes(_wrap_in_struct(docs))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and training sequence position."""
    tokenizer = Tokenizer.load(spark, BYTE_TOKENIZER)
    chunks = packing.split_into_pieces(docs, tokenizer, END_ID, SEQUENCE_LENGTH)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_LENGTH
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_clean_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in shared scratch storage."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Copy the row into a struct so that columns added by operators cannot overwrite its fields."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
