"""Parquet tables with declared schemas, and the append-only landing table."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingot.schemas import FEED_COLUMNS, FEED_SCHEMA, REGISTRY_SCHEMA, SOURCE_COLUMNS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landing table with the declared feed schema (25 columns)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_COLUMNS)


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """The source table as it is now, including columns added since the feed was declared."""
    return spark.read.parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The liquidity-provider registry."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


@dataclass
class Landing:
    """The append-only landing table: a base part plus one folder per load run.

    Each run's rows are written to ``runs_dir/run_key_ref=<run>`` with dynamic
    partition overwrite, so rerunning a run (after it completed or after it
    stopped midway) replaces that run's files instead of adding copies.
    ``base`` names further folders of the table: rows landed before it was managed
    here, and those that a stream appends to.
    """

    runs_dir: str
    base: list[str] = field(default_factory=list)

    def read(self, spark: SparkSession) -> DataFrame:
        parts = [read_feed(spark, p) for p in self.base]
        if self._has_runs(spark):
            runs = (spark.read.schema(FEED_SCHEMA)
                    .option("basePath", self.runs_dir).parquet(self.runs_dir))
            parts.append(runs.select(*FEED_COLUMNS))
        if not parts:
            return spark.createDataFrame([], FEED_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _has_runs(self, spark: SparkSession) -> bool:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.runs_dir)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def append_run(self, rows: DataFrame, run_key_ref: str) -> None:
        """Write one run's rows (25 feed columns), replacing any earlier attempt of the run."""
        out = rows.select(*SOURCE_COLUMNS, "loaded_at").withColumn("run_key_ref", F.lit(run_key_ref))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_key_ref").parquet(self.runs_dir))

    def land(self, rows: DataFrame) -> list[str]:
        """Write landing rows under their own ``run_key_ref`` folders, replacing
        earlier attempts of those runs; returns the runs written."""
        runs = sorted(r["run_key_ref"] for r in rows.select("run_key_ref").distinct().collect())
        (rows.select(*FEED_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_key_ref").parquet(self.runs_dir))
        return runs

    def run_rows(self, spark: SparkSession, run_key_ref: str) -> DataFrame:
        """The rows stored for one run."""
        return self.read(spark).where(F.col("run_key_ref") == run_key_ref)
