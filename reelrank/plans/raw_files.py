"""Import of the recommender's raw files: four CSV files and the harvested JSON."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.session import dataset_path
from reelrank.sources.tables import SCHEMAS
from reelrank.sources.writers import read_csv, read_json_array, replace_table

CSV_FILES = ("movies", "links", "rating_log", "tag_log")
JSON_FILES = ("title_meta",)


def import_raw_files(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load ``<name>.csv`` and ``<name>.json`` below ``files_dir`` into typed
    tables, and report for each column what arrived.

    Each may be one file or a folder of files. A rerun publishes each table anew
    and doubles nothing.
    """
    out = out_dir or dataset_path(spark, files_dir, "imported")
    files_dir = files_dir.rstrip("/")
    raw = {name: read_csv(spark, f"{files_dir}/{name}.csv", SCHEMAS[name]) for name in CSV_FILES}
    raw |= {name: read_json_array(spark, f"{files_dir}/{name}.json", SCHEMAS[name]) for name in JSON_FILES}
    reports = [column_report(spark.read.parquet(replace_table(df, f"{out}/{name}")), name) for name, df in raw.items()]
    return reduce(DataFrame.unionByName, reports)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row for each column of ``table``: rows, nulls, characters of its texts
    (null where it holds none by type) and the range of a bigint column."""

    def figures(field: T.StructField) -> Column:
        col, nothing = F.col(field.name), F.lit(None)
        is_list, is_number = isinstance(field.dataType, T.ArrayType), isinstance(field.dataType, T.LongType)
        has_text = is_list or isinstance(field.dataType, T.StringType)
        text = F.array_join(col, "") if is_list else col
        return F.struct(
            F.lit(name).alias("file"), F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("n_rows"), F.count_if(col.isNull()).alias("n_null"),
            (F.coalesce(F.sum(F.length(text)), F.lit(0)) if has_text else nothing).cast("bigint").alias("n_chars"),
            (F.min(col) if is_number else nothing).cast("bigint").alias("min_value"),
            (F.max(col) if is_number else nothing).cast("bigint").alias("max_value"))

    return table.agg(F.array(*map(figures, table.schema.fields)).alias("columns")).select(F.inline("columns"))
