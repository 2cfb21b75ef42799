"""Turn raw documents into a tokenised training mix.

Each stage reads what the one before it wrote as Parquet, so a stage that is
interrupted starts again from finished files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm.byte_bpe import tokenize
from tributary.llm.mixing import mix_sources
from tributary.llm.near_duplicates import drop_near_duplicates
from tributary.llm.quality_rules import drop_low_quality
from tributary.llm.toxicity import drop_toxic
from tributary.session import scratch_path
from tributary.sources.tables import table_path

STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the token ids of the mix."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
