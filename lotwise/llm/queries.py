"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a full table.

Large output values are hashed so that two runs can be compared row by row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from lotwise.llm.dedup.jaccard import JaccardJoin
from lotwise.llm.dedup.substrings import remove_repeated_words
from lotwise.llm.dedup.suffixes import remove_repeated_bytes
from lotwise.llm.filtering import quality
from lotwise.llm.filtering.extraction import extract_main_text
from lotwise.llm.search.neighbours import NeighbourSearch
from lotwise.llm.tokens import bpe, packing
from lotwise.llm.tokens.store import TokenStore
from lotwise.plans.tables import read
from lotwise.runtime import files
from lotwise.runtime.scratch import scratch_root

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 1024


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    components = JaccardJoin(read(spark, data_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id", "class_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.load(spark, WORD_TOKENIZER)
    return bpe.encode(
        read(spark, data_dir, "documents"), tokenizer, decoded=True
    ).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected grades (0 junk, 1 toxic, 2 clean) and flag documents likely to be clean."""
    documents = read(spark, data_dir, "documents")
    ratings = quality.ratings_from_labels(read(spark, data_dir, "labels"))
    graded_df = quality.grade_documents(
        documents, quality.fit_quality_model(documents, ratings)
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "keep")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that have an earlier occurrence and return per-document statistics."""
    deduplicated_df = remove_repeated_words(
        read(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D ]+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1024-token training sequences and return each chunk's position."""
    documents = read(spark, data_dir, "documents")
    tokenizer = bpe.Tokenizer.load(spark, BYTE_TOKENIZER)
    chunks = packing.split_into_pieces(documents, tokenizer, END_ID, SEQUENCE_LENGTH)
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate inner-product neighbours for each vector whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return NeighbourSearch(vectors, k=20).approximate(vectors.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte spans that have an earlier occurrence and return per-document statistics."""
    return remove_repeated_bytes(read(spark, data_dir, "documents"), window=100).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to the shared scratch directory and read each document back."""
    store = TokenStore(spark, files.create_temporary_folder(spark, scratch_root(spark)))
    tokenizer = bpe.Tokenizer.load(spark, BYTE_TOKENIZER)
    stored_df = store.write(
        read(spark, data_dir, "documents"), tokenizer, END_ID
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
