"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

``DATA`` contains ``documents.parquet`` and ``labels.parquet``, and ``TOKENIZER_DIR`` points to the
tokenizer directory. Each stage's output is written as Parquet and read back by the next, so losing
an executor recomputes at most part of one stage.

Every stage except the last preserves its input columns, including extra columns of any name. The
quality stage drops null or empty text. Near-deduplication drops rows without an id and keeps one
copy of duplicate rows. There is no limit on text length, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from crosstick.llm import (
    near_duplicates,
    packing,
    quality,
    queries,
    substring_dedup,
    toxicity,
)
from crosstick.llm.scratch import materialize, scratch
from crosstick.llm.tokenizer import resolve_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents that score 0.7 or higher."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, docs, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base check and that the rule votes rate at least as likely good as bad."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents with five-word shingle similarity of at least 0.8 and keep the smallest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word passages without dropping documents, and recompute ``n_chars`` if present."""
    deduped_df = substring_dedup.remove_repeats(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token ids and its position in a 2,048-token sequence.

    Use ``packing.assemble_sequences`` to concatenate the chunks.
    """
    return packing.pack(
        packing.chunk_documents(docs, resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``."""
    *filter_stages, (final_stage_name, final_stage_fn) = STAGES
    docs = queries.read_documents(spark, sf_dir)
    with scratch(spark, "pipeline") as write:
        for _, stage_fn in filter_stages:
            docs = write(stage_fn(spark, docs, sf_dir))
        return materialize(final_stage_fn(spark, docs, sf_dir), final_stage_name)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]
    ).write.parquet(sys.argv[2])
