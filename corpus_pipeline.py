"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mix and tokenize.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``, where the data directory contains
``documents.parquet`` and ``benchmark.parquet``.

Every stage accepts texts of any length, treats a null id, language or source as a regular value, and
returns empty output for empty input. All but the last preserve extra columns, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from rootline import build_session
from rootline.llm.decontamination import drop_contaminated
from rootline.llm.mixing import plan_mix
from rootline.llm.quality import filter_by_quality
from rootline.llm.queries import (
    UPSAMPLING_CONFIG,
    read_benchmark,
    read_documents,
    rotating_weights,
)
from rootline.llm.scratch import stored
from rootline.llm.simhash import drop_near_duplicates
from rootline.llm.token_table import read_token_table, write_token_table
from rootline.plans.checkpoints import new_scratch_path

_METADATA = ("lang", "source")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using thresholds for each language and source.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and thresholds are inclusive.
    """
    return filter_by_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one per group of near duplicates.

    The document with the lowest id is kept (nulls last), with ties broken by the lowest text hash. Exact
    duplicates collapse to one row, and null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the text overlaps with benchmark items.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of the word count.

    Null and empty texts contribute no words and are dropped. Duplicate rows are counted separately.
    """
    return plan_mix(docs, rotating_weights(), UPSAMPLING_CONFIG).documents(docs)


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token table, by default to the shared scratch directory, and read it back.

    A null or empty text encodes to just the EOS token. Every row is written; rows sharing an id are ordered by text.
    """
    output = output or new_scratch_path(spark, "token-table")
    write_token_table(docs, output, metadata=_METADATA)
    return read_token_table(spark, output).select(
        "doc_id", "start", "n_tokens", "ids_crc32", *_METADATA, "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token table")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.output)
