"""Bounded samples of labelled documents for fitting a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 8_000
TRAINING_CHARACTERS = 40_000


def fold(key: str, folds: int) -> Column:
    """A number from 0 to ``folds`` - 1 by the CRC-32 of the key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, kept: Column, key: str = "doc_id",
                    text: str = "text", rows: int = TRAINING_ROWS,
                    characters: int = TRAINING_CHARACTERS) -> DataFrame:
    """Up to ``rows`` documents with a non-null ``label`` whose row in ``labels`` satisfies ``kept``: ``text``, ``label``.

    The choice depends on hashes of the keys alone. Of a longer text a stretch
    of ``characters`` from a hashed place is taken, so the sample's size is
    bounded.
    """
    chosen = (labels.where(F.col(label).isNotNull() & kept).select(key, F.col(label).alias("label"))
              .orderBy(F.xxhash64(key), key).limit(rows))
    place = F.pmod(F.xxhash64(key), F.greatest(F.length(text) - characters, F.lit(0)) + 1) + 1
    return (docs.join(F.broadcast(chosen), key)
            .select(F.coalesce(F.substring(F.col(text), place.cast("int"), F.lit(characters)), F.lit("")).alias("text"),
                    "label"))
