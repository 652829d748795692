"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. Every
stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frothguard.llm.jaccard_join import keep_one_of_similar
from frothguard.llm.languages import keep_known_languages
from frothguard.llm.packing import pack_for_training
from frothguard.llm.quality_rules import keep_good_documents
from frothguard.llm.secrets import redact_secrets
from frothguard.llm.storage import Scratch

STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_similar),
    ("secrets", redact_secrets),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again by the next stage."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
