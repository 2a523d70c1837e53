"""Prepares raw documents for language-model training, stage by stage.

Every stage works on all documents that the one before it kept. ``run`` writes
each stage's result to the cluster's shared folder and reads it back, so a lost
executor costs one stage's tasks and never the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.llm.decontaminate import drop_leaking_documents
from trailmark.llm.mixing import balance_documents
from trailmark.llm.near_copies import keep_one_of_each
from trailmark.llm.quality_rules import keep_good_documents
from trailmark.llm.shards import deal_documents
from trailmark.llm.texts import read_table
from trailmark.session import new_work_dir

STAGES = [
    ("quality rules", keep_good_documents),
    ("near-copy removal", keep_one_of_each),
    ("benchmark decontamination", drop_leaking_documents),
    ("source mixing", balance_documents),
    ("sharding", deal_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The final documents of the tables in ``sf_dir``, with their size, shard and slot."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
