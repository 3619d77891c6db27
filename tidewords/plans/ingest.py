"""Ingest job: raw JSON post lines to the typed posts table and a reject table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewords import schemas
from tidewords.operators.ingest import accepted_posts, parse_lines, rejected_lines
from tidewords.plans.io import spread
from tidewords.session import new_workspace
from tidewords.sources.tables import read_raw_posts


def ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    """Parse ``raw`` lines once, write ``out_dir/posts`` and
    ``out_dir/rejects``; return the posts table read back.

    The parsed lines are written to a staging table first, so the JSON is
    parsed once for both outputs and both are cut from one lineage.
    """
    spark = raw.sparkSession
    parse_lines(raw).write.parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    rejected_lines(parsed).write.parquet(f"{out_dir}/rejects")
    accepted_posts(parsed).write.parquet(f"{out_dir}/posts")
    return spark.read.schema(schemas.POST).parquet(f"{out_dir}/posts")


def ingest_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts parsed from the raw feed lines (rejects kept aside)."""
    ws = new_workspace(spark, "ingest_raw_posts")
    return ingest(spread(read_raw_posts(spark, data_dir)), ws)
