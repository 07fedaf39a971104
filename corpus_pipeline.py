"""A training corpus from raw documents, one written table per stage.

Toxic documents go, one of each group of near duplicates stays, personal data is
masked, sources are mixed to their weights, and what is left is packed into
token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.llm.mixing import mixed_documents
from graphloom.llm.packing import packed_tokens
from graphloom.llm.personal_data import redacted_documents
from graphloom.llm.similarity_join import one_of_each_class
from graphloom.llm.store import saved
from graphloom.llm.toxicity import without_toxic

#: Every stage takes (spark, docs, data_dir) and returns the next stage's docs.
STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", one_of_each_class),
    ("personal_data", redacted_documents),
    ("mixing", mixed_documents),
    ("packing", packed_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
