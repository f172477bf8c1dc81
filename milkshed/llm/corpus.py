"""Read the tables in a corpus directory and split their labels into training and holdout sets."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from milkshed.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
# Folds are (remainder, divisor): a document is held out if crc32(doc_id) % divisor == remainder.
LABEL_FOLD = 1, 3
LANGUAGE_FOLD = 2, 4


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, table))


def is_holdout(fold: tuple[int, int]) -> Column:
    remainder, divisor = fold
    return crc32(col("doc_id").cast("string").cast("binary")) % divisor == remainder


def get_training_labels(
    labelled_df: DataFrame, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of the rows outside the holdout fold."""
    return labelled_df.filter(~is_holdout(fold)).select(
        "doc_id", col(label_col).alias("label")
    )


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
