"""Read JSON files as unparsed text, so malformed records can be quarantined intact."""

from pyspark.sql import DataFrame, SparkSession


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files into the ``capacity_json`` schema."""
    lines = spark.read.text(path).where("trim(value) <> ''")
    return lines.selectExpr(
        "monotonically_increasing_id() as record_id", "value as body"
    )


def read_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Read report files, stored in one folder per model, into the ``monitoring_reports`` schema."""
    files = spark.read.text(
        root, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    parent_folder_expr = "element_at(split(_metadata.file_path, '/'), -2)"
    return files.selectExpr(
        "xxhash64(_metadata.file_path) as report_id",
        f"url_decode(replace({parent_folder_expr}, '+', '%2B')) as model_name",
        "_metadata.file_name as file_name",
        "value as body",
    )
