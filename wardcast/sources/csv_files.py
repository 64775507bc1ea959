"""Readers for landed CSV files. All columns are strings, so a malformed value never drops a row.

Large files are split across tasks. Files with multiline fields are not splittable, so a quick
scan detects them first; each is then read by a single task and repartitioned.
"""

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardcast.functions.sql import quote_identifier
from wardcast.session import get_shuffle_partitions, create_small_dataframe
from wardcast.sources.files import Folder
from wardcast.sources.store import CSV_OPTIONS

PULL_FOLDER_PREFIX = "pull_id="

_PARENT_FOLDER_EXPR = "element_at(split(_metadata.file_path, '/'), -2)"
_PULL_ID_EXPR = f"bigint(substring({_PARENT_FOLDER_EXPR}, {len(PULL_FOLDER_PREFIX) + 1})) as pull_id"


def _read_header(folder: Folder, name: str) -> list[str]:
    """Read the header of a file or of a subfolder's first file; return ``[]`` if there is none."""
    files = (
        [name]
        if folder.is_file(name)
        else [f"{name}/{file}" for file in folder.names(name)]
    )
    line = (
        folder.first_line(files[0]).removeprefix("\N{BYTE ORDER MARK}") if files else ""
    )
    return next(csv.reader([line]), [])


def _find_unclosed_quote_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return lines with an odd number of quotes, which indicates a multiline field."""
    n_quotes = """octet_length(value) - octet_length(replace(value, '"'))"""
    return spark.read.text(paths).where(f"({n_quotes}) % 2 = 1")


def _read_files(
    spark: SparkSession,
    paths: list[str],
    header: Sequence[str],
    multi_line: bool,
    projection: Sequence[Column],
) -> DataFrame:
    """Read CSV files that share ``header``; Spark validates each file's header against it."""
    schema = StructType([StructField(name, StringType()) for name in header])
    options = {**CSV_OPTIONS, "multiLine": multi_line, "enforceSchema": False}
    df = spark.read.load(paths, "csv", schema, **options).select(*projection)
    return df.repartition(get_shuffle_partitions(spark)) if multi_line else df


def _align_columns(header: Sequence[str], columns: Iterable[str]) -> list[Column]:
    """Build a projection of ``columns``, using null for any without an exact match in ``header``."""
    null_column = F.lit(None).cast("string")
    return [
        F.col(quote_identifier(name)) if name in header else null_column.alias(name)
        for name in columns
    ]


def read_batch(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Read one CSV batch from a file or folder and return its rows and header."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    header = _read_header(Folder(spark, parent or "."), name)
    if not header:
        raise FileNotFoundError(f"No CSV file with a header at {path}")
    multi_line = _find_unclosed_quote_lines(spark, [str(path)]).count() > 0
    return (
        _read_files(
            spark, [str(path)], header, multi_line, _align_columns(header, columns)
        ),
        header,
    )


def read_landed_pulls(
    spark: SparkSession,
    landing_dir: str,
    pull_ids: Iterable[int],
    columns: Sequence[str],
) -> DataFrame:
    """Read ``pull_id``, ``columns`` and any extra columns from the landed ``pull_id=N`` folders.

    The source reorders, drops and adds columns between pulls, and Spark maps CSV columns by
    position. To handle this schema drift, pulls are grouped by header and each group is read
    separately.
    """
    landing_folder = Folder(spark, landing_dir)
    headers = {}
    paths = {}
    for pull_id in pull_ids:
        name = f"{PULL_FOLDER_PREFIX}{pull_id}"
        if header := _read_header(landing_folder, name):
            headers[pull_id], paths[pull_id] = (
                tuple(header),
                f"{landing_folder.path}/{name}",
            )
    # Spark column names are case-insensitive, so only the first casing seen for each is read.
    canonical_names = {}
    for name in chain(["pull_id"], columns, *headers.values()):
        canonical_names.setdefault(name.lower(), name)
    _, *column_names = canonical_names.values()

    multi_line_pull_ids = set()
    path_groups = defaultdict(list)
    if paths:
        multi_line_df = (
            _find_unclosed_quote_lines(spark, list(paths.values()))
            .selectExpr(_PULL_ID_EXPR)
            .distinct()
        )
        multi_line_pull_ids = {row.pull_id for row in multi_line_df.collect()}
    for pull_id, header in headers.items():
        path_groups[header, pull_id in multi_line_pull_ids].append(paths[pull_id])
    group_dfs = [
        _read_files(
            spark,
            group_paths,
            header,
            multi_line,
            [F.expr(_PULL_ID_EXPR), *_align_columns(header, column_names)],
        )
        for (header, multi_line), group_paths in path_groups.items()
    ]
    empty_df = create_small_dataframe(spark, [], "pull_id bigint").select(
        "*", *_align_columns((), column_names)
    )
    return reduce(DataFrame.union, group_dfs, empty_df)
