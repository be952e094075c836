import pytest
from pyspark.sql import DataFrame

from passerby.llm.scratch import ScratchDir


@pytest.fixture
def stored_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Capture the row count of each intermediate table written during the test."""
    row_counts, original_store = [], ScratchDir.store

    def store_and_count(scratch: ScratchDir, df: DataFrame) -> DataFrame:
        stored_df = original_store(scratch, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchDir, "store", store_and_count)
    return row_counts
