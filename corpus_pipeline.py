"""From raw documents to packed training tokens, in five stages.

Each stage takes what the one before it kept and is written as Parquet, so a lost executor
costs one stage at most. A run that is given the folder of a stopped one goes on after its last whole
stage. All stages but the last return the columns of ``documents``.

    spark-submit corpus_pipeline.py <data folder> [<folder of the run>]
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from edulake.lake import checkpoint_root
from edulake.llm import decontamination, quality_rules, simhash, source_mix, token_files
from edulake.llm.batches import read_documents
from edulake.sinks.layers import list_names, path_exists
from edulake.sources.raw import read_raw


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.drop_low_quality(docs)


def near_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not largely made of benchmark passages."""
    return decontamination.drop_contaminated(docs, read_raw(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def packed_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place and size of each document in the token files written here."""
    return token_files.token_index(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", near_distinct),
    ("benchmark decontamination", uncontaminated),
    ("source mix", mixed),
    ("token files", packed_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir`` and return the last one's rows.

    Their results are kept in ``folder``, by default a new one below the shared checkpoint folder.
    """
    docs, folder = read_documents(spark, sf_dir), folder or f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        tried = [f"{folder}/{name}" for name in list_names(spark, folder) if name.startswith(f"{number}-")]
        path = next((path for path in tried if path_exists(spark, f"{path}/_SUCCESS")), None)
        if path is None:
            path = f"{folder}/{number}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), *sys.argv[1:3]).show()
