"""Type the exported history sheet, where every cell is text.

Number and date cells may hold ``''`` or ``Unlisted`` (the export's null
marker); those become nulls silently.  Any other cell that does not parse
becomes a null and is reported, as is every row without a code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from villaledger.functions.text import decimal_to_double, strip_ws
from villaledger.schema import HISTORY_COLUMNS, HISTORY_FIELDS, SHEET_COLUMN_FOR

NULL_MARKERS = ("", "Unlisted")
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"

_TYPES = {f.name: f.dataType.simpleString() for f in HISTORY_FIELDS}
NUMBER_COLUMNS = [c for c in HISTORY_COLUMNS if _TYPES[c] in ("bigint", "int", "double")]
DATE_COLUMNS = [c for c in HISTORY_COLUMNS if _TYPES[c] == "timestamp_ntz"]
TEXT_COLUMNS = [c for c in HISTORY_COLUMNS if _TYPES[c] == "string"]

# Integers: ASCII digits, optionally grouped by thousands commas, optionally ending in '.0'.
_INTEGER_SHAPE = r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.0)?\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_sheet_integer(cell: Column, sql_type: str) -> Column:
    digits = F.regexp_replace(F.regexp_replace(cell, ",", ""), r"\.0\z", "")
    return F.when(cell.rlike(_INTEGER_SHAPE), digits.try_cast(sql_type))


def parse_sheet_date(cell: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone, else null."""
    def part(start: int, length: int) -> Column:
        return F.substring(cell, start, length).try_cast("int")

    stamp = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                     F.substring(cell, 18, 2).try_cast("decimal(8,6)"))
    return F.when(cell.rlike(_DATE_SHAPE), stamp)


def type_cell(column: str, cell: Column) -> Column:
    """The typed value of one sheet cell for a history column."""
    kind = _TYPES[column]
    if kind in ("bigint", "int"):
        return parse_sheet_integer(cell, kind)
    if kind == "double":
        return decimal_to_double(cell)
    if kind == "timestamp_ntz":
        return parse_sheet_date(cell)
    if column in ("listed", "code"):
        return cell
    return F.when(cell != F.lit("Unlisted"), cell).when(cell.isNull(), F.lit(None))


def blank_code(code: Column) -> Column:
    return code.isNull() | (strip_ws(code) == F.lit(""))


def typed_sheet(sheet: DataFrame) -> DataFrame:
    """The sheet in the history schema plus ``seq`` (= sheet_row), blank-code rows left out.

    Duplicate codes are kept; ``seq`` records sheet order for keep-first.
    """
    return (sheet.filter(~blank_code(F.col("code")))
                 .select(*[type_cell(c, F.col(SHEET_COLUMN_FOR[c])).cast(_TYPES[c]).alias(c)
                           for c in HISTORY_COLUMNS],
                         F.col("sheet_row").cast("bigint").alias("seq")))


def blank_code_rows(sheet: DataFrame) -> DataFrame:
    """Quarantine: rows without a code, whole."""
    return sheet.filter(blank_code(F.col("code"))).withColumn("reason", F.lit("blank_code"))


def cell_problems(sheet: DataFrame) -> DataFrame:
    """Every cell that typing turns into a null, and every blank code.

    Columns: sheet_row, column (the sheet's header name), problem, cell.
    ``problem`` is ``blank_code``, ``null_marker`` (an empty or ``Unlisted``
    number or date cell, or an ``Unlisted`` text cell) or ``unparsed``.
    """
    entries = []
    for c in HISTORY_COLUMNS:
        name = SHEET_COLUMN_FOR[c]
        cell = F.col(name)
        if c == "code":
            problem = F.when(blank_code(cell), F.lit("blank_code"))
        elif c in NUMBER_COLUMNS or c in DATE_COLUMNS:
            problem = (F.when(cell.isin(*NULL_MARKERS), F.lit("null_marker"))
                        .when(cell.isNotNull() & type_cell(c, cell).isNull(), F.lit("unparsed")))
        elif c == "listed":
            continue
        else:
            problem = F.when(cell == F.lit("Unlisted"), F.lit("null_marker"))
        entries.append(F.struct(F.lit(name).alias("column"), problem.alias("problem"), cell.alias("cell")))
    return (sheet.select("sheet_row", F.explode(F.array(*entries)).alias("e"))
                 .filter(F.col("e.problem").isNotNull())
                 .select("sheet_row", "e.column", "e.problem", "e.cell"))


def unparsed_cells(sheet: DataFrame) -> DataFrame:
    """Quarantine: cells of kept rows that hold text which does not parse."""
    return (cell_problems(sheet.filter(~blank_code(F.col("code"))))
            .filter(F.col("problem") == "unparsed"))


def _typed_sql(c: str) -> str:
    """Reference SQL (DuckDB) expression typing the sheet cell of history column ``c``."""
    src = SHEET_COLUMN_FOR[c]
    kind = _TYPES[c]
    if kind in ("bigint", "int"):
        sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
        return (f"CASE WHEN regexp_full_match({src}, '([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\\.0)?') "
                f"THEN TRY_CAST(regexp_replace(replace({src}, ',', ''), '\\.0$', '') AS {sql_type}) END")
    if kind == "double":
        return (f"CASE WHEN regexp_full_match({src}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({src} AS DOUBLE) END")
    if kind == "timestamp_ntz":
        return (f"CASE WHEN regexp_full_match({src}, "
                f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN try_strptime({src}, '%Y-%m-%d %H:%M:%S') END")
    if c in ("listed", "code"):
        return src
    return f"CASE WHEN {src} = 'Unlisted' THEN NULL ELSE {src} END"


_BLANK_CODE_SQL = "(code IS NULL OR regexp_replace(code, '^\\s+|\\s+$', '', 'g') = '')"

# Reference SQL (DuckDB): the sheet in the history schema, blank-code rows left out.
TYPED_SHEET_SQL = ("typed_sheet AS (SELECT " + ", ".join(f"{_typed_sql(c)} AS {c}" for c in HISTORY_COLUMNS)
                   + f", sheet_row AS seq FROM sheet_history WHERE NOT {_BLANK_CODE_SQL})")

# Reference SQL (DuckDB) of the load_sheet_history job.
LOAD_SHEET_HISTORY_SQL = f"WITH {TYPED_SHEET_SQL} SELECT * FROM typed_sheet"


def _cell_errors_sql() -> str:
    typed = ", ".join(f"{_typed_sql(c)} AS typed_{c}" for c in NUMBER_COLUMNS + DATE_COLUMNS)
    parts = []
    for c in HISTORY_COLUMNS:
        src = SHEET_COLUMN_FOR[c]
        if c == "code":
            cond = f"CASE WHEN {_BLANK_CODE_SQL} THEN 'blank_code' END"
        elif c in NUMBER_COLUMNS or c in DATE_COLUMNS:
            cond = (f"CASE WHEN {src} IN ('', 'Unlisted') THEN 'null_marker' "
                    f"WHEN {src} IS NOT NULL AND typed_{c} IS NULL THEN 'unparsed' END")
        elif c == "listed":
            continue
        else:
            cond = f"CASE WHEN {src} = 'Unlisted' THEN 'null_marker' END"
        parts.append(f"SELECT sheet_row, '{src}' AS \"column\", {cond} AS problem, {src} AS cell FROM cells")
    return (f"WITH cells AS (SELECT *, {typed} FROM sheet_history), problems AS ("
            + " UNION ALL ".join(parts) + ") SELECT * FROM problems WHERE problem IS NOT NULL")


# Reference SQL (DuckDB) of the sheet_cell_errors job.
SHEET_CELL_ERRORS_SQL = _cell_errors_sql()
