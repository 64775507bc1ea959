"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables,
and processes the full output of the previous stage. All but the last preserve the input columns.
Nulls, duplicate rows and empty inputs are handled as defined by the underlying operators.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.cli import main
from wardcast.llm.byte_bpe import ByteBpe
from wardcast.llm.exact_dedup import drop_exact_duplicates
from wardcast.llm.frames import text_or_empty
from wardcast.llm.inputs import (
    BYTE_BPE_FILE,
    prefer_small_batches,
    read_corpus,
    vocabulary_file,
)
from wardcast.llm.language import filter_by_language
from wardcast.llm.language_model import LanguageModel
from wardcast.llm.mixing import mix_sources
from wardcast.llm.near_dedup import drop_near_duplicates
from wardcast.session import resolve_output_folder, repartition_small_scan


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently matched to a labelled language; drop null and empty texts."""
    prefer_small_batches(spark)
    model = LanguageModel.train(
        repartition_small_scan(read_corpus(spark, sf_dir), "doc_id")
    )
    return filter_by_language(repartition_small_scan(docs, "doc_id"), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates."""
    prefer_small_batches(spark)
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample, weighting each source by the square root of its size; output ids may repeat."""
    return mix_sources(docs, numbered=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text; null text has no tokens."""
    prefer_small_batches(spark)
    tokeniser = ByteBpe(spark, vocabulary_file(BYTE_BPE_FILE))
    text = text_or_empty("text")
    encoded_df = docs.select(
        "doc_id", "lang", "source", "text", tokeniser.round_trip(text).alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        F.col("coded.ids").alias("token_ids"),
        F.size("coded.ids").cast("long").alias("n_tokens"),
        (F.col("coded.decoded") == text.cast("binary")).alias("round_trip_ok"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", balance_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    Results go to new subdirectories of ``output_dir`` (default: a new directory in shared storage).
    """
    output_path = resolve_output_folder(spark, output_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs


if __name__ == "__main__":
    sys.exit(main(available={"run": run}))
