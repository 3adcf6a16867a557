"""Prepares the documents of a corpus for training a language model, stage by stage.

Toxic documents go, lines that recur across documents go, one document of each near-duplicate group stays, personal
data is masked, and the rest is packed into training sequences. Each stage writes its result as Parquet to a folder of
its own in the cluster's shared checkpoint folder, and the next one reads it from there. Only the last result stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.common import read_table
from marketlens.llm.lines import drop_shared_lines
from marketlens.llm.packing import pack_kept
from marketlens.llm.personal import mask_documents
from marketlens.llm.simhash import keep_one_of_each
from marketlens.llm.toxicity import drop_toxic
from marketlens.session import remove_folder, shared_folder

STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_documents),
    ("packing", pack_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents under ``sf_dir`` after all stages."""
    folder = shared_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
