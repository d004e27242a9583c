"""Read, parse and write headerless CSV extracts of the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, get, isnull, lit, ltrim, size, when

from starline.functions.cells import (
    MISSING_MARKERS,
    null_if_missing,
    quote,
    split_cells,
    unquote,
    whole_number,
)
from starline.functions.rules import any_null, first_label
from starline.functions.text import as_stored, too_long
from starline.functions.timestamps import format_iso_time, parse_iso_time
from starline.operators.projection import with_columns_no_pushdown, union_all
from starline.schema import (
    BRANCH_LINES,
    INSTANT,
    LONG,
    TABLES,
    TEXT,
    TableSpec,
    build_schema,
)
from starline.session import configure, map_concurrently
from starline.sources.files import Folder
from starline.sources.quoted_lines import join_quoted_lines
from starline.sources.tables import Store, Tables, literal_rows

LINES_SCHEMA = build_schema(extract_id=LONG, line=TEXT)


@dataclass(frozen=True)
class Dialect:
    """A source system's CSV conventions for missing values and timestamps.

    ``quoted_line_breaks`` allows multiline quoted cells. Reading then requires shuffles, and an
    unclosed quote consumes the rest of the file.
    """

    missing_markers: Sequence[str] = MISSING_MARKERS
    parse_time: Callable[[Column], Column] = parse_iso_time
    quoted_line_breaks: bool = False


STRICT = Dialect()


def read_lines(
    spark: SparkSession,
    source: str,
    spec: TableSpec,
    extract_id: int = 1,
    dialect: Dialect = STRICT,
) -> DataFrame:
    """Read each record under ``<source>/<table>.csv`` as ``extract_id`` and ``line``.

    The path may be a UTF-8 file, a directory of files, or a directory with one ``extract_id=<n>``
    partition per extract. Unpartitioned input uses the ``extract_id`` argument. A missing path
    returns an empty DataFrame.
    """
    folder = Folder(configure(spark), source)
    filename = f"{spec.name}.csv"
    if not folder.has(filename):
        return literal_rows(spark, [], LINES_SCHEMA)
    df = spark.read.text(
        folder / filename, lineSep="\n" if dialect.quoted_line_breaks else None
    )
    id_col = F.col("extract_id") if "extract_id" in df.columns else lit(extract_id)
    lines_df = df.select(
        id_col.cast("long").alias("extract_id"), F.col("value").alias("line")
    )
    return join_quoted_lines(lines_df) if dialect.quoted_line_breaks else lines_df


def landed_lines(tables: Tables, spec: TableSpec) -> DataFrame:
    """Read the landing table ``<table>_csv`` with the same columns as ``read_lines``."""
    return tables[f"{spec.name}_csv"].select(*LINES_SCHEMA.names)


def with_branch_extracts(tables: Store) -> Tables:
    """Union each CSV landing table with its branch office extracts, if present."""
    return {
        name: union_all(
            tables[part] for part in (name, branch) if part == name or part in tables
        )
        for name, branch in BRANCH_LINES.items()
    }


def preserve_leading_bom(lines_df: DataFrame) -> DataFrame:
    """Prepend a newline to lines starting with a BOM, since readers strip a file's leading BOM."""
    line = F.col("line")
    padded_line = when(line.startswith("\ufeff"), concat(lit("\n"), line)).otherwise(
        line
    )
    return lines_df.withColumn("line", padded_line)


def unpack_landed_lines(spark: SparkSession, tables: Tables, target: str) -> str:
    """Recreate the source CSV files from landed lines and return their location."""

    def write_table(spec: TableSpec) -> None:
        lines_df = preserve_leading_bom(landed_lines(tables, spec))
        lines_df.write.partitionBy("extract_id").text(f"{target}/{spec.name}.csv")

    map_concurrently(spark, TABLES, write_table)
    return target


def export_tables(spark: SparkSession, tables: Tables, target: str) -> None:
    """Publish each table to ``<target>/<table>.csv`` as headerless CSV with ISO timestamps."""

    def write_table(spec: TableSpec) -> None:
        formatters = {
            LONG: lambda col: col.cast("string"),
            INSTANT: format_iso_time,
            TEXT: quote,
        }
        line = concat_ws(
            ",", *(formatters[f.dataType](F.col(f.name)) for f in spec.schema)
        )
        Folder(spark, target).publish(
            f"{spec.name}.csv", tables[spec.name].select(line).write.text
        )

    map_concurrently(spark, TABLES, write_table)


def cell(column: str) -> str:
    """Return the name of the raw text column that ``parse_records`` adds for ``column``."""
    return f"{column}_cell"


def parse_records(
    lines_df: DataFrame, spec: TableSpec, dialect: Dialect = STRICT
) -> DataFrame:
    """Parse each line into raw text and typed columns, and classify its ``shape``.

    Missing values are null in both columns; unparseable values are null only in the typed one.
    ``shape`` is ``blank`` (no record), ``wide`` (too many cells), ``incomplete`` or ``complete``.
    """
    cells = F.col("cells")
    split_df = lines_df.withColumn("cells", split_cells(F.col("line")))
    unquoted_df = split_df.withColumns(
        {
            cell(name): unquote(get(cells, index))
            for index, name in enumerate(spec.columns)
        }
    )
    raw_cols = [cell(name) for name in spec.columns]
    normalized_df = unquoted_df.withColumns(
        {
            name: null_if_missing(F.col(name), dialect.missing_markers)
            for name in raw_cols
        }
    )
    shape = first_label(
        {
            "blank": ltrim("line") == "",
            "wide": size(cells) > len(spec.columns),
            "incomplete": any_null(raw_cols),
            "complete": lit(True),
        }
    )
    parsers = {LONG: whole_number, INSTANT: dialect.parse_time, TEXT: as_stored}
    typed_cols = {f.name: parsers[f.dataType](F.col(cell(f.name))) for f in spec.schema}
    output_cols = {
        "shape": shape,
        **{name: F.col(name) for name in raw_cols},
        **typed_cols,
    }
    return with_columns_no_pushdown(normalized_df, output_cols).drop("cells")


def invalid_cell_checks(spec: TableSpec) -> dict[str, tuple[str, Column]]:
    """Map each parsed column to a violation code and a predicate for invalid non-null cells."""
    checks = {}
    for field in spec.schema:
        raw_value = F.col(cell(field.name))
        if field.dataType == TEXT:
            checks[field.name] = ("too_long", too_long(raw_value))
        else:
            violation = "bad_number" if field.dataType == LONG else "bad_timestamp"
            checks[field.name] = (violation, raw_value.isNotNull() & isnull(field.name))
    return checks
