"""Turn raw documents into packed training sequences.

The pipeline removes toxic documents, exact duplicates, near-duplicates and benchmark-contaminated documents, in that
order, then tokenizes and packs the rest. Each stage reads the full output of the previous stage back from Parquet.

The ``sf_dir`` directory contains the ``documents``, ``labels`` and ``benchmark`` tables. To run on a cluster::

    spark-submit --py-files shipledger.zip --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shipledger.llm.decontamination import drop_contaminated
from shipledger.llm.exact_dedup import drop_exact_duplicates
from shipledger.llm.jaccard_join import drop_near_duplicates
from shipledger.llm.packing import pack_documents
from shipledger.llm.queries import EOS_TOKEN_ID, tokenizer_file, training_labels
from shipledger.llm.tasks import stage_with_shuffle_cleanup
from shipledger.llm.toxicity import drop_toxic, train_toxicity_model
from shipledger.scratch import release
from shipledger.session import build_session
from shipledger.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the token ids into sequences with power-of-two lengths up to 2048."""
    return pack_documents(docs, tokenizer_file(), end_id=EOS_TOKEN_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result stays in the shared scratch directory until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    staged_dfs = []
    for _, stage in STAGES:
        docs = stage_with_shuffle_cleanup(stage(spark, docs, sf_dir))
        release(*staged_dfs)
        staged_dfs = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences as Parquet")
    options = parser.parse_args()
    with build_session() as spark:
        run(spark, options.tables).write.partitionBy("length").parquet(options.output)


if __name__ == "__main__":
    main()
