"""Read and write TSV directories in the format expected by bulk loaders.

Fields are never quoted, escaped or trimmed, and nulls are written as empty fields. The header is
stored in a separate file that sorts before Spark's part files, so all tasks write in parallel and
`cat part-*` still outputs a single header as the first line.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    lit,
    nullif,
    size,
    split,
    when,
)

from tripleloom.operators.frames import count_distinct_row_occurrences
from tripleloom.sources.files import Files

HEADER_FILE = "part-00000"


@dataclass(frozen=True)
class Field:
    """A TSV column definition. If `optional` is set, empty strings are parsed as null."""

    column: str
    type: str = "string"
    heading: str | None = None
    optional: bool = False

    def parse(self, raw_value: Column) -> Column:
        value = nullif(raw_value, lit("")) if self.optional else raw_value
        return value.try_cast(self.type).alias(self.column)


class TsvLayout:
    """The schema and header of a TSV dataset."""

    def __init__(self, *fields: Field):
        self.fields = fields
        self.header = "\t".join(field.heading or field.column for field in fields)

    def renamed(self, renames: Mapping[str, str]) -> "TsvLayout":
        """Return a copy of this layout with header names replaced according to `renames`."""
        names = {field: field.heading or field.column for field in self.fields}
        fields = (
            replace(field, heading=renames.get(name, name))
            for field, name in names.items()
        )
        return TsvLayout(*fields)

    def write(self, df: DataFrame, output_dir: str) -> None:
        """Write `df` as TSV to `output_dir`, which must not already exist."""
        string_cols = (
            coalesce(col(f.column).cast("string"), lit("")) for f in self.fields
        )
        df.select(concat_ws("\t", *string_cols)).write.text(
            output_dir, compression="none"
        )
        Files(df.sparkSession).create(f"{output_dir}/{HEADER_FILE}", self.header + "\n")

    def parse(self, lines: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Parse the `value` column into typed columns. Missing or malformed fields become null."""
        split_df = lines.withColumn("fields", split("value", "\t"))
        parsed_cols = (
            field.parse(get("fields", i)) for i, field in enumerate(self.fields)
        )
        return split_df.select(*parsed_cols, *passthrough_cols)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read TSV directories or merged files, skipping the header regardless of its names."""
        header = read_header(spark, paths[0]) if paths else None
        is_data_row = col("value") != (header or self.header)
        return self.parse(read_lines(spark, *paths).filter(is_data_row))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n")


def read_lines_with_source(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read lines from `paths`, adding a `source` column with the index of each line's path."""
    dfs = (
        read_lines(spark, path).withColumn("source", lit(i))
        for i, path in enumerate(paths)
    )
    return reduce(DataFrame.union, dfs)


def read_header(spark: SparkSession, path: str) -> str | None:
    """Return the header line of a file or directory.

    For a directory, use its header file, falling back to its first non-empty data file.
    """
    files = Files(spark)
    if files.is_folder(path) and files.exists(f"{path}/{HEADER_FILE}"):
        return files.first_line(f"{path}/{HEADER_FILE}")
    non_empty_files = [entry for entry in files.data_files(path) if entry.size]
    return files.first_line(non_empty_files[0].path) if non_empty_files else None


def describe(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Profile named TSV directories or files from their raw text, without assuming a schema.

    Columns: name, header, row_count, distinct_rows, ragged_rows (rows whose field count differs
    from the header's), and min_id and max_id if the header has an `id` column.
    """
    headers = [read_header(spark, path) or "" for path in paths.values()]
    source = col("source")
    header = lit(headers)[source]
    col_names = split(header, "\t")
    fields = split("value", "\t")
    node_id = get(fields, array_position(col_names, "id").cast("int") - 1).try_cast(
        "bigint"
    )
    is_data_row = col("copies") > 0
    is_ragged = size(fields) != size(col_names)
    # Add a null placeholder row per source so that empty files still appear in the result.
    sources = spark.range(0, len(paths), 1, 1).select(
        col("id").cast("int").alias("source")
    )
    lines = read_lines_with_source(spark, paths.values()).unionByName(
        sources, allowMissingColumns=True
    )
    occurrences = when(col("value").isNotNull(), col("count")).otherwise(0)
    return (
        count_distinct_row_occurrences(lines)
        .withColumn("copies", occurrences - header.eqNullSafe(col("value")).cast("int"))
        .withColumn("id", when(is_data_row, node_id))
        .groupBy(source)
        .agg(
            lit(list(paths))[source].alias("name"),
            header.alias("header"),
            F.sum("copies").alias("row_count"),
            count_if(is_data_row).alias("distinct_rows"),
            F.sum(when(is_ragged, col("copies")).otherwise(0)).alias("ragged_rows"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .drop(source)
    )
