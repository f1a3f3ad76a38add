"""Command-line interface for the corpus jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rootline.cli import add_command
from rootline.llm import jobs
from rootline.session import build_session

JOBS = {
    "filter-quality": jobs.filter_quality,
    "deduplicate": jobs.deduplicate,
    "decontaminate": jobs.decontaminate,
    "cut-benchmark": jobs.cut_benchmark,
    "index-batch": jobs.index_batch,
    "cut-repeats": jobs.cut_repeats,
    "redact": jobs.redact,
    "train-languages": jobs.train_languages,
    "identify-languages": jobs.identify_languages,
    "train-scorer": jobs.train_scorer,
    "score": jobs.score,
    "mix": jobs.mix,
    "encode": jobs.encode,
    "count-tokens": jobs.count_tokens,
}

_HELP = {
    "source": "a Parquet table of documents",
    "output": "a new folder for the result",
    "report": "write the findings on every document instead of the documents",
    "max_distance": "the most bits in which linked fingerprints differ",
    "benchmark": "a Parquet table of item_id and text",
    "window": "the consecutive words that count as a hit",
    "percent": "the share of hit words from which a document goes",
    "min_length": "the fewest bytes that count as a repeat",
    "index": "the folder of a suffix index; cut-repeats needs the documents of all its batches as source",
    "seeds": "a Parquet table of further known identifiers, as kind and value",
    "model": "the output of the training command",
    "table_bits": "two to this power contexts of 72 bytes are broadcast; the others are joined",
    "weights": 'JSON such as {"web": 3, "books": 2}, or a Parquet table of source and weight; others are left out',
    "scale": "the words of the mix, as a multiple of those of the corpus",
    "max_epochs": "the most passes through one source",
    "tokenizer_file": "by default byte_bpe_50k.json in TOKENIZER_DIR",
    "token_files": "a folder with .bin files of little-endian ids",
    "separator": "the id that ends each document",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="rootline.llm", description="Prepare text corpora on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        add_command(subparsers.add_parser, name, job, _HELP)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job to completion, creating a Spark session if none is provided."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    JOBS[command](spark or build_session(f"rootline {command}"), **options)
