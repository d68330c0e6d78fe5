"""Read and write CSV files with a header and RFC 4180 quoting.

Files are split into records by :mod:`shelfline.sources.records`, and values are parsed by
:func:`shelfline.functions.cells.parse_cell`, so that files of any size, streams and archived
records share the same rules for parsing fields and numbers.
"""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.functions.cells import (
    field_text,
    is_decimal,
    is_integer,
    parse_cell,
    split_csv_record,
)
from shelfline.functions.text import quoted_col
from shelfline.operators.evaluation import evaluated_once
from shelfline.schema import PRODUCT_SCHEMA, to_struct_type
from shelfline.sources.folders import (
    get_child_sizes,
    concat_files,
    locate,
    move,
    scratch_beside,
)
from shelfline.sources.records import RECORD_COLUMNS, split_records

_ROWS_PER_FILE = 1_000_000
_ROWS_PER_PART = 100_000

# Inferred types, from the narrowest to the widest.
_TYPE_WIDENING_ORDER = ["bigint", "double", "string"]


def read_typed(
    spark: SparkSession, path: str, schema: StructType | str = PRODUCT_SCHEMA
) -> DataFrame:
    """Read CSV files, mapping fields to ``schema`` by position and ignoring the header.

    Extra fields are ignored, and missing, empty or unparsable ones are null. Partition columns
    take their values from the ``name=value`` directories in the path.
    """
    schema, records = to_struct_type(schema), split_records(spark, path)
    columns = {name: quoted_col(name) for name in records.drop(*RECORD_COLUMNS).columns}
    columns |= map_header_to_columns(
        [name for name in schema.names if name not in columns]
    )
    return (
        records.filter("row_no > 0")
        .withColumn("fields", split_csv_record("csv_text"))
        .select(*(columns[name].alias(name) for name in schema.names))
        .select(
            *(
                parse_cell(quoted_col(field.name), field.dataType).alias(field.name)
                for field in schema
            )
        )
        .transform(evaluated_once)
    )


def read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, taking their names from the header.

    To avoid data loss, raises if headers differ or a record has values beyond the header's columns.
    """
    records = split_records(spark, path)
    header = get_header(records)
    if header is None:
        raise ValueError(f"no file in {path} has a header")
    columns = (
        column.alias(name) for name, column in map_header_to_columns(header).items()
    )
    return parse_data_records(records, header).select(
        *columns, *records.drop(*RECORD_COLUMNS).columns
    )


def get_header(records: DataFrame) -> list[str | None] | None:
    """Return the fields of the first header in ``records``, or None if there is no header."""
    header_df = records.filter("row_no = 0").select(
        F.transform(split_csv_record("csv_text"), field_text)
    )
    return next((row[0] for row in header_df.take(1)), None)


def parse_data_records(records: DataFrame, header: Sequence[str | None]) -> DataFrame:
    """Parse data records into ``fields``, validating headers and widths against ``header``."""

    def raise_record_error(reason: str) -> Column:
        return F.raise_error(
            F.format_string(f"line %d of %s {reason}", "record_no", "file_path")
        )

    is_header = F.col("row_no") == 0
    fields = F.col("fields")
    differs_from_header = F.transform(fields, field_text) != F.lit(list(header)).cast(
        "array<string>"
    )
    extra_fields = F.slice(fields, len(header) + 1, F.size(fields))
    has_extra_values = F.exists(
        extra_fields, lambda field: field_text(field).isNotNull()
    )
    is_data = (
        F.when(
            is_header & differs_from_header,
            raise_record_error("has a different header"),
        )
        .when(
            (F.size(fields) > len(header)) & has_extra_values,
            raise_record_error("has more cells than the header"),
        )
        .otherwise(~is_header)
    )
    non_blank_df = records.filter("row_no IS NOT NULL").withColumn(
        "fields", split_csv_record("csv_text")
    )
    return evaluated_once(non_blank_df.drop("csv_text")).filter(is_data)


def map_header_to_columns(header: Sequence[str | None]) -> dict[str, Column]:
    """Map header names to the text in ``fields``. Empty or duplicate names get an index suffix."""
    names = [name or f"_c{index}" for index, name in enumerate(header)]
    name_counts = Counter(map(str.lower, names))
    return {
        name if name_counts[name.lower()] == 1 else f"{name}{index}": field_text(
            F.get("fields", index)
        )
        for index, name in enumerate(names)
    }


def profile_column_types(df: DataFrame, non_finite: bool = False) -> DataFrame:
    """Return one row per string column with the narrowest type that fits its non-empty values.

    ``non_finite`` accepts ``NaN`` and ``Inf`` as doubles. The input is scanned once.
    """
    profiles = []
    for column_no, name in enumerate(df.columns, start=1):
        column = quoted_col(name)
        type_rank = (
            F.when(is_integer(column), 0)
            .when(is_decimal(column, non_finite), 1)
            .otherwise(2)
        )
        max_type_rank = F.coalesce(F.max(F.when(column != "", type_rank)), F.lit(2))
        profiles.append(
            F.struct(
                F.lit(column_no).alias("column_no"),
                F.lit(name).alias("column_name"),
                F.get(F.lit(_TYPE_WIDENING_ORDER), max_type_rank).alias(
                    "inferred_type"
                ),
                F.count("*").alias("row_count"),
                F.count_if(column != "").alias("filled_count"),
            )
        )
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def infer_types(df: DataFrame, text_columns: Collection[str] = ()) -> dict[str, str]:
    """Infer each column's type from all its values. ``text_columns`` always remain strings."""
    return {
        row.column_name: (
            "string" if row.column_name in text_columns else row.inferred_type
        )
        for row in profile_column_types(df, non_finite=True).collect()
    }


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with column names from the header and types inferred from all rows."""
    raw_df = read_as_strings(spark, path)
    column_types = infer_types(raw_df).items()
    return raw_df.select(
        *(quoted_col(name).cast(dtype).alias(name) for name, dtype in column_types)
    )


def write_csv(df: DataFrame, path: str, rows_per_file: int = _ROWS_PER_FILE) -> None:
    """Overwrite ``path`` with CSV files, preserving values and their surrounding whitespace."""
    _writer(df, rows_per_file).mode("overwrite").csv(path, header=True)


def write_csv_file(
    df: DataFrame, path: str, rows_per_part: int = _ROWS_PER_PART
) -> None:
    """Write a single CSV file in the format of :func:`write_csv`, preserving row order.

    To avoid a shuffle, each task writes its own part files, which are then concatenated after a
    single header. The file is created atomically and never overwrites an existing one.
    """
    spark = df.sparkSession
    file_system, target = locate(spark, path)
    if file_system.exists(target):
        raise FileExistsError(path)
    with scratch_beside(spark, path) as temp_dir:
        header_dir = f"{temp_dir}/header"
        parts_dir = f"{temp_dir}/parts"
        _writer(df.limit(0), rows_per_part).csv(header_dir, header=True)
        _writer(df, rows_per_part).csv(parts_dir, header=False)
        move(
            spark,
            f"{header_dir}/{_list_non_empty_parts(spark, header_dir)[0]}",
            f"{parts_dir}/header.csv",
        )
        move(
            spark,
            concat_files(
                spark,
                parts_dir,
                ["header.csv", *_list_non_empty_parts(spark, parts_dir)],
            ),
            path,
        )


def _list_non_empty_parts(spark: SparkSession, folder: str) -> list[str]:
    """List the non-empty part files from a single write, in row order."""
    sizes = get_child_sizes(spark, folder)
    names = [name for name, size in sizes.items() if size and name.startswith("part-")]
    # File names contain the task number, then a counter that outgrows its zero padding after 999.
    return sorted(names, key=lambda name: (int(name.split("-")[1]), len(name), name))


def _writer(df: DataFrame, rows_per_file: int) -> DataFrameWriter:
    return df.write.options(
        # Escape quotes by doubling. The default charToEscapeQuoteEscaping drops NUL characters.
        escape='"',
        charToEscapeQuoteEscaping='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=rows_per_file,
        # With a single column, an unquoted empty value would be a blank line, which readers skip.
        quoteAll=len(df.columns) == 1,
    )
