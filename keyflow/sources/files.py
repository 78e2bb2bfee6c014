"""File sources: headed CSV point files and folders of Avro and Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's built-in Avro file format, addressed by class name so no extra
# package alias is needed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def csv_point_scan(spark: SparkSession, path: str, name: str = "name", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Points from a headed CSV, columns taken by header name.  Every field is
    read as text first, so header names (not positions) decide; short lines
    are padded with nulls and text keeps its leading spaces."""
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    return raw.select(F.col(name).alias("name"), F.col(lat).cast("double").alias("lat"), F.col(lon).cast("double").alias("lon"))


def read_mixed_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every Avro container file and Parquet file below a folder, as one
    table of the given schema (columns by name, cast to their types)."""
    def conform(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    avro = (spark.read.format(AVRO_FORMAT).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.avro").load(path))
    parquet = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(path))
    return conform(avro).unionByName(conform(parquet))


def write_avro(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").format(AVRO_FORMAT).save(path)
