"""Predefined queries that run the corpus operators on the Parquet tables in a data directory.

Each returns digests or counts instead of large outputs, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from crosstick.llm import (
    encoding,
    knn_join,
    lm_scoring,
    packing,
    quality,
    substring_dedup,
    toxicity,
    warc,
)
from crosstick.llm.bottom_k import SimilarityConfig
from crosstick.llm.near_duplicates import find_near_duplicates
from crosstick.llm.tokenizer import resolve_tokenizer_path
from crosstick.session import repartition_if_narrow, new_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning if needed to use all cores."""
    return repartition_if_narrow(read_table(spark, data_dir, "documents"))


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold, out of ``n_folds`` folds assigned by id hash."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a classifier on two thirds of the labels, holding out the rest for evaluation."""
    return toxicity.ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(3))
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    return lm_scoring.score_documents(read_documents(spark, data_dir), held_out(5))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its quality probability and whether it passes the filter."""
    return quality.score_quality(read_documents(spark, data_dir)).drop("votes")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_documents(spark, data_dir)
    scores = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    return scores.select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back through the index and return each record's metadata."""
    archive_dir = new_work_dir(spark, "archives")
    records = warc.read_records(
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five embeddings by quantized inner product, using every 50th id as a query."""
    vectors = knn_join.quantize(read_table(spark, data_dir, "embeddings"))
    return knn_join.top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word windows and return each document's removed word count and a digest of the remaining words."""
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    report = substring_dedup.report_repeats(read_documents(spark, data_dir), window=35)
    return report.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encoding.encode(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = packing.chunk_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
