"""The bronze layer: raw CSV and JSON Lines files, stored as delivered.

Daily datasets are partitioned as `<root>/<dataset>/year=YYYY/month=MM/day=DD`, and the product
catalog is stored in `<root>/products`. All files in a date partition form one load.

CSV files have one row per line, so an unbalanced quote corrupts only one row and large files stay
splittable. Quoted fields may contain line breaks only in files named `*.multiline.csv`.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    date_format,
    floor,
    lit,
    make_date,
    monotonically_increasing_id,
    octet_length,
    sign,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tillhouse.datasets import CUSTOMERS, Dataset
from tillhouse.dates import DateRange
from tillhouse.functions.conditions import any_of
from tillhouse.functions.lines import (
    CSV_DIALECT,
    to_string_schema,
    cast_cell,
    with_json_cells,
)
from tillhouse.functions.text import is_blank
from tillhouse.operators.frames import empty_frame, union_all
from tillhouse.operators.ordered import running_row_number, with_running_aggregates
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.parquet import (
    folder_reader,
    would_write_small_files,
    partitioned_writer,
)
from tillhouse.sources.scratch import materialize

# Date partition columns with their Spark datetime patterns, and the equivalent strftime format.
_DATE_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}
_DATE_PATH_FORMAT = "year=%Y/month=%m/day=%d"

_CSV_OPTIONS = CSV_DIALECT | {"header": "true"}
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {"ignoreNullFields": "false"},
}

_MULTILINE_SUFFIX = ".multiline.csv"
_MULTILINE_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "pathGlobFilter": f"*{_MULTILINE_SUFFIX}",
}

_TEXT_SCHEMA = "file string, block bigint, line string, load_date date"

LINES_PER_PART = 100_000
_BYTES_PER_PART = 128 * 1024 * 1024


def partition_path_column(dataset: Dataset) -> Column:
    """Return a column with each raw row's partition path, relative to the bronze root."""
    if not dataset.is_daily:
        return lit(dataset.name)
    segments = (
        concat(lit(f"{name}="), value)
        for name, value in _date_partition_columns().items()
    )
    return concat_ws("/", lit(dataset.name), *segments)


def _date_partition_columns() -> dict[str, Column]:
    return {
        name: date_format("load_date", pattern)
        for name, pattern in _DATE_PARTITION_FORMATS.items()
    }


def _load_date() -> Column:
    return make_date(*_DATE_PARTITION_FORMATS).alias("load_date")


def _parse_raw_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse CSV string columns or JSON text lines into the dataset's raw schema."""
    if dataset.file_format == "json":
        lines_df = df.withColumnRenamed("value", "line").filter(~is_blank("line"))
        df = with_json_cells(lines_df, dataset.schema).select(
            "cells.*", *_DATE_PARTITION_FORMATS
        )
    columns = [
        cast_cell(col(field.name), field.dataType).alias(field.name)
        for field in dataset.schema
    ]
    return (
        df.select(_load_date(), *columns) if dataset.is_daily else df.select(*columns)
    )


def _exclude_multiline_files(df: DataFrame) -> DataFrame:
    return df.filter(~col("_metadata.file_name").endswith(_MULTILINE_SUFFIX))


class Bronze:
    """Reader and writer for the raw files under a root path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def delivered_days(
        self, dataset: Dataset, date_range: DateRange | None = None
    ) -> list[date]:
        """List the dataset's partition dates, optionally limited to `date_range`."""
        folder = Folder(self.spark, self._path(dataset))
        if date_range is not None:
            return [
                day
                for day in date_range
                if folder.exists(day.strftime(_DATE_PATH_FORMAT))
            ]
        partition_paths = folder.names("year=*/month=*/day=*")
        return [
            datetime.strptime(path, _DATE_PATH_FORMAT).date()
            for path in partition_paths
        ]

    def read(
        self, dataset: Dataset, load_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read a dataset's raw rows, optionally limited to `load_dates`, all of which must exist.

        Types are not inferred and other partitions are not scanned. An invalid value becomes null,
        and a malformed JSON line becomes a row of nulls.
        """
        base_path = self._path(dataset)
        paths = (
            self._day_folders(dataset, load_dates) if dataset.is_daily else [base_path]
        )
        if not paths:
            return empty_frame(self.spark, dataset.raw_schema)
        with folder_reader(self.spark, base_path) as reader:
            if dataset.file_format == "json":
                return _parse_raw_rows(reader.text(paths), dataset)
            reader = reader.options(**_CSV_OPTIONS)
            if dataset is CUSTOMERS:
                # Column names come from the header, so files read together need matching headers.
                reader = reader.option("enforceSchema", "false")
            else:
                reader = reader.schema(to_string_schema(dataset.schema))
            df = reader.csv(paths)
            if self._has_multiline_files(paths):
                multiline_df = reader.options(**_MULTILINE_OPTIONS).csv(paths)
                df = union_all([_exclude_multiline_files(df), multiline_df])
        return _parse_raw_rows(df, dataset)

    def stream(self, dataset: Dataset) -> DataFrame:
        """Stream a daily dataset's raw rows as files arrive. CSV columns are mapped by position."""
        path = self._path(dataset)
        partition_ddl = ", ".join(f"{name} int" for name in _DATE_PARTITION_FORMATS)
        Folder(self.spark, path).create()
        if dataset.file_format == "json":
            df = self.spark.readStream.load(
                path, "text", f"value string, {partition_ddl}"
            )
        else:
            reader = self.spark.readStream.schema(
                f"{to_string_schema(dataset.schema).toDDL()}, {partition_ddl}"
            )
            single_line_df = _exclude_multiline_files(
                reader.options(**_CSV_OPTIONS).csv(path)
            )
            df = union_all(
                [single_line_df, reader.options(**_MULTILINE_OPTIONS).csv(path)]
            )
        return _parse_raw_rows(df, dataset)

    def read_text(
        self, dataset: Dataset, load_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read each `line` of a daily dataset's files, with its `file` path and `block` offset."""
        paths = self._day_folders(dataset, load_dates)
        if not paths:
            return empty_frame(self.spark, StructType.fromDDL(_TEXT_SCHEMA))
        with folder_reader(self.spark, self._path(dataset)) as reader:
            return reader.text(paths).select(
                col("_metadata.file_path").alias("file"),
                col("_metadata.file_block_start").alias("block"),
                col("value").alias("line"),
                _load_date(),
            )

    def read_lines(
        self, dataset: Dataset, load_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read and materialize each `line` of a daily dataset, with its `file` and `line_no`.

        Line numbers are consecutive even when a large file is split across multiple tasks.
        """
        lines_df = self.read_text(dataset, load_dates).withColumn(
            "row", monotonically_increasing_id()
        )
        aggregates = {"line_no": running_row_number()}
        numbered_df = with_running_aggregates(
            materialize(lines_df), ["file"], ["block", "row"], aggregates
        )
        return materialize(numbered_df.select("file", "line_no", "line", "load_date"))

    def land(self, dataset: Dataset, df: DataFrame) -> None:
        """Write raw rows without cleaning, overwriting only the date partitions present in `df`.

        If any value in a partition contains a line break, that partition's CSV files are renamed
        to `*.multiline.csv` so that readers parse them in multiline mode.
        """
        raw_df = df.select(*dataset.raw_schema.names)
        self._write(
            dataset, raw_df, dataset.file_format, _WRITE_OPTIONS[dataset.file_format]
        )
        if dataset.file_format != "csv":
            return
        newline_checks = (
            col(column).contains(char)
            for column in dataset.text_columns
            for char in "\r\n"
        )
        root_folder = Folder(self.spark, self.root)
        partitions_df = (
            raw_df.filter(any_of(newline_checks))
            .select(partition_path_column(dataset))
            .distinct()
        )
        for (partition_path,) in partitions_df.collect():
            for file_path in root_folder.names(f"{partition_path}/*.csv"):
                root_folder.rename(
                    file_path, file_path.removesuffix(".csv") + _MULTILINE_SUFFIX
                )

    def land_lines(
        self,
        dataset: Dataset,
        lines_df: DataFrame,
        lines_per_part: int = LINES_PER_PART,
    ) -> None:
        """Write a DataFrame of lines as raw files, overwriting the affected date partitions.

        Large files are split so that no task has to buffer or write more than `lines_per_part`
        lines or 128 MB at a time. Each CSV part starts with the original header, or the declared
        columns if it is missing; otherwise readers would skip the first data row as a header.
        """
        max_line_bytes = lines_df.agg(F.max(octet_length("line"))).first()[0] or 1
        lines_per_part = max(min(lines_per_part, _BYTES_PER_PART // max_line_bytes), 1)
        file_keys = ["load_date", "file_id"] if dataset.is_daily else ["file_id"]
        if not dataset.is_daily:
            # The catalog is a single file. A literal ID would make the join below a cross join.
            lines_df = lines_df.withColumn("file_id", sign("line_no"))
        parts_df = lines_df.withColumn(
            "part", floor((col("line_no") - 1) / lines_per_part)
        )
        if dataset.file_format == "csv":
            is_header = col("line_no") == 1
            headers_df = (
                parts_df.select(*file_keys, "part")
                .distinct()
                .join(lines_df.filter(is_header & ~is_blank("line")), file_keys, "left")
                .fillna({"line_no": 1, "line": ",".join(dataset.columns)})
            )
            parts_df = parts_df.filter(~is_header).unionByName(headers_df)

        sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
        contents_df = parts_df.groupBy(*file_keys, "part").agg(
            array_join(sorted_lines, "\n").alias("value")
        )
        self._write(
            dataset,
            contents_df.drop("file_id", "part"),
            "text",
            {"maxRecordsPerFile": "1"},
        )

    def _path(self, dataset: Dataset) -> str:
        return f"{self.root}/{dataset.name}"

    def _day_folders(
        self, dataset: Dataset, load_dates: Collection[date] | None
    ) -> list[str]:
        load_dates = self.delivered_days(dataset) if load_dates is None else load_dates
        return [
            f"{self._path(dataset)}/{day.strftime(_DATE_PATH_FORMAT)}"
            for day in load_dates
        ]

    def _has_multiline_files(self, paths: list[str]) -> bool:
        relative_paths = ",".join(path.removeprefix(f"{self.root}/") for path in paths)
        return bool(
            Folder(self.spark, self.root).names(
                f"{{{relative_paths}}}/*{_MULTILINE_SUFFIX}"
            )
        )

    def _write(
        self, dataset: Dataset, df: DataFrame, file_format: str, options: dict[str, str]
    ) -> None:
        if not dataset.is_daily:
            df.write.save(self._path(dataset), file_format, "overwrite", **options)
            return
        output_df = df.withColumns(_date_partition_columns()).drop("load_date")
        # In text format each row is already a whole file, so there is nothing to compact.
        should_compact = file_format != "text" and would_write_small_files(
            df, ["load_date"]
        )
        with partitioned_writer(
            output_df, list(_DATE_PARTITION_FORMATS), should_compact
        ) as writer:
            writer.option("partitionOverwriteMode", "dynamic").save(
                self._path(dataset), file_format, "overwrite", **options
            )
