"""Versioned batch job output, stored as ``<output>/run=N/<table>``. The highest N is the current run.

A rerun supersedes the current output by adding a new run, so readers of the previous run are
unaffected and a failed run changes nothing.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rootline.sinks.folders import NumberedDirectories, Output


@dataclass(frozen=True)
class Release:
    """The tables and reports of one completed run."""

    spark: SparkSession
    folder: str
    schemas: Mapping[str, StructType] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the directory of the named table or report."""
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet table, using its schema if known."""
        reader = (
            self.spark.read.schema(self.schemas[name])
            if name in self.schemas
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def read_all(self, names: Iterable[str], label_col: str) -> DataFrame:
        """Union tables that share a schema, adding each row's source table name as ``label_col``."""
        return reduce(
            DataFrame.unionByName,
            (self.read(name).withColumn(label_col, F.lit(name)) for name in names),
        )


def publish(spark: SparkSession, output: str, outputs: Mapping[str, Output]) -> Release:
    """Write the outputs as the next run and return its release."""
    runs = NumberedDirectories(spark, output, "run")
    run_number = max(runs.numbers(), default=-1) + 1
    runs.write(run_number, outputs)
    schemas = {
        name: table.schema
        for name, table in outputs.items()
        if isinstance(table, DataFrame)
    }
    return Release(spark, runs.path(run_number), schemas)


def latest_release(spark: SparkSession, output: str) -> Release:
    """Return the release of the latest completed run."""
    runs = NumberedDirectories(spark, output, "run")
    run_numbers = runs.numbers()
    if not run_numbers:
        raise FileNotFoundError(f"No complete run under {output}")
    return Release(spark, runs.path(run_numbers[-1]))
