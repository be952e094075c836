"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from passerby.sources.tables import create_local_df

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdfgklmnprstéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def make_documents_df(
    spark: SparkSession, documents: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = [
        (doc_id, text, "en", "src0", None if text is None else len(text))
        for doc_id, text in documents
    ]
    return create_local_df(spark, rows, DOCUMENT_COLUMNS)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("n_rows", "_salt", "count", "row", "a.b", *column_names)
        }
    )
