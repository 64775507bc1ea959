"""Read corpus tables (``NAME.parquet`` in a data directory) and locate vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless a size is already configured.

    At Spark's 64 MB default, the JVM and Python copies of a batch use hundreds of MB per task.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) or
    ``embeddings`` (vec_id, embedding), including any extra columns in the files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``.

    The file is read only on the driver.
    """
    directory = tokenizer_dir or os.environ.get(TOKENIZER_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Give tokenizer_dir or set {TOKENIZER_ENV_VAR} to the folder of {name}"
        )
    return Path(directory) / name
