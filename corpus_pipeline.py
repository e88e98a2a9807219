"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py --input CORPUS --output TOKENS
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.llm import pieces
from quarterlens.llm.decontamination import decontaminate
from quarterlens.llm.frames import checkpoint_to_parquet
from quarterlens.llm.piece_model import load_model
from quarterlens.llm.quality import filter_by_quality, train_quality_model
from quarterlens.llm.queries import training_labels
from quarterlens.llm.secret_scan import redact_secrets, train_tagger
from quarterlens.llm.simhash import drop_near_duplicates
from quarterlens.llm.tables import read_corpus_table
from quarterlens.session import build_session, ensure_parallelism


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects."""
    return filter_by_quality(
        ensure_parallelism(docs),
        train_quality_model(docs, training_labels(spark, sf_dir)),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of SimHash near-duplicates."""
    return drop_near_duplicates(ensure_parallelism(docs), shingle=3, distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return decontaminate(
        ensure_parallelism(docs),
        read_corpus_table(spark, sf_dir, "benchmark"),
        window=10,
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` if present."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(
        ensure_parallelism(docs), train_tagger(docs), length_col=length_col
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, adding ``token_ids`` and ``n_tokens`` columns."""
    encoded_df = pieces.encode(ensure_parallelism(docs), load_model())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", redact),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--input", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the encoded documents"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
