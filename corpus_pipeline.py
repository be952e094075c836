"""Pipeline from raw documents to packed training sequences: filtering, two deduplication passes, mixing and packing."""

from pyspark.sql import DataFrame, SparkSession

from passerby.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_strings", stages.cut_repeats),
    ("source_mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequence segments."""
    return stages.run_stages(spark, sf_dir, (stage for _, stage in STAGES))
