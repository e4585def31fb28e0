"""Parse report-style spreadsheets, stored as one row per cell, into monthly sales.

Each sheet is named after its year. Its header is the first row that mentions January. Data lines start two
rows below the header, with a trade code in column 0, a label in column 1 and then one value per month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.months import parse_month_label
from tillscope.functions.numbers import null_to_zero, parse_number
from tillscope.functions.text import trimmed
from tillscope.operators.mapping import map_industry
from tillscope.settings import ANALYSIS_WINDOW, MonthRange
from tillscope.skew import skew_join
from tillscope.storage import materialize

_CODE_COLUMN = 0
_LABEL_COLUMN = 1
_FIRST_VALUE_COLUMN = 2
_HEADER_TO_DATA_OFFSET = 2


def detect_sheet_layouts(
    cells: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Detect ``header_row`` and ``months`` (each month column's index and month) for every sheet with a header.

    Jobs that both parse and validate their sheets should materialize this once and pass it as ``layouts``.
    """
    key_cols = _sheet_key(cells)
    text = F.col("cell_text")
    mentions_january = text.rlike("(?i)jan")
    mentions_year = (F.col("col_no") >= _FIRST_VALUE_COLUMN) & text.contains(
        F.col("sheet")
    )
    month = F.struct("col_no", parse_month_label(text).alias("date"))
    return (
        _filter_year_sheets(cells, window)
        .filter(mentions_year | mentions_january)
        .groupBy(*key_cols, "row_no")
        .agg(
            F.bool_or(mentions_january).alias("mentions_january"),
            F.collect_list(F.when(mentions_year, month)).alias("months"),
        )
        .filter("mentions_january")
        .groupBy(*key_cols)
        .agg(
            F.min("row_no").alias("header_row"),
            F.min_by("months", "row_no").alias("months"),
        )
    )


def audit_sheet_headers(
    cells: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
    layouts: DataFrame | None = None,
) -> DataFrame:
    """Report each year sheet's header row, status, and counts of month columns and unparseable labels.

    Columns with unparseable labels would be dropped during a load.
    """
    month_count = null_to_zero(F.array_size("months"))
    unparsed_count = null_to_zero(
        F.array_size(F.filter("months", lambda month: month["date"].isNull()))
    )
    key_cols = _sheet_key(cells)
    year_sheets = _filter_year_sheets(cells, window).select(*key_cols).distinct()
    return year_sheets.join(
        layouts or detect_sheet_layouts(cells, window), key_cols, "left"
    ).select(
        *key_cols,
        "header_row",
        month_count.cast("long").alias("month_columns"),
        unparsed_count.cast("long").alias("unparsed_labels"),
        F.when(F.col("header_row").isNull(), "no_header")
        .when(month_count == 0, "no_month_columns")
        .otherwise("ok")
        .alias("status"),
    )


def faulty_sheets(
    cells: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
    layouts: DataFrame | None = None,
) -> DataFrame:
    """Return the year sheets that produce no rows because they lack a header or month columns."""
    return (
        audit_sheet_headers(cells, window, layouts)
        .filter(F.col("status") != "ok")
        .select(*_sheet_key(cells), "status")
    )


def extract_sheet_lines(
    cells: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
    layouts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per data line below the header that has a code and at least one numeric month value."""
    key_cols = _sheet_key(cells)
    col_no = F.col("col_no")
    text = F.col("cell_text")
    rows = (
        _filter_year_sheets(cells, window)
        .groupBy(*key_cols, "row_no")
        .agg(F.map_from_entries(F.collect_list(F.struct(col_no, text))).alias("texts"))
        .withColumns(
            {
                "naics": F.try_element_at("texts", F.lit(_CODE_COLUMN)),
                "kind_of_business": F.try_element_at("texts", F.lit(_LABEL_COLUMN)),
            }
        )
        .filter(F.col("naics").isNotNull())
    )
    has_number = F.exists(
        "months",
        lambda month: parse_number(
            F.try_element_at("texts", month["col_no"])
        ).isNotNull(),
    )
    is_below_header = F.col("row_no") >= F.col("header_row") + _HEADER_TO_DATA_OFFSET
    layouts = layouts or detect_sheet_layouts(cells, window)
    return skew_join(rows, layouts.hint("shuffle_hash"), key_cols).filter(
        is_below_header & has_number
    )


def extract_sheet_values(
    cells: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Return one row per data line and month column, with nulls for month labels or values that cannot be parsed."""
    return _unpivot_months(extract_sheet_lines(cells, window)).select(
        *_sheet_key(cells),
        "row_no",
        "col_no",
        "naics",
        "kind_of_business",
        "date",
        "sales_amount",
    )


def aggregate_sheet_levels(
    cells: DataFrame,
    crosswalk: DataFrame,
    window: MonthRange = ANALYSIS_WINDOW,
    only_lines: Column | None = None,
    layouts: DataFrame | None = None,
) -> DataFrame:
    """Sum sales by sheet, month and industry, returning zero where all of an industry's values are suppressed.

    Both parent and child codes are included, which can double count. :func:`measure_double_counting` measures
    the effect, and ``only_lines``, a predicate on ``naics``, ``kind_of_business`` or ``row_no``, can prevent it.
    """
    lines = extract_sheet_lines(cells, window, layouts)
    if only_lines is not None:
        lines = lines.filter(only_lines)
    values = _unpivot_months(_map_and_filter_industry(lines, crosswalk)).filter(
        F.col("date").isNotNull()
    )
    return values.groupBy(*_sheet_key(cells), "date", "industry").agg(
        null_to_zero(F.sum("sales_amount")).alias("sales_amount")
    )


def measure_double_counting(
    cells: DataFrame, crosswalk: DataFrame, window: MonthRange = ANALYSIS_WINDOW
) -> DataFrame:
    """Compare each total from :func:`aggregate_sheet_levels` with the total of its *primary* lines only.

    A line is primary if its code is all digits, is the first occurrence of that code in the sheet, and has
    no shorter all-digit code in the sheet as a prefix.
    """
    key_cols = _sheet_key(cells)
    lines = materialize(extract_sheet_lines(cells, window))
    flagged_lines = lines.join(
        _find_primary_lines(lines, key_cols), [*key_cols, "row_no"], "left"
    )
    values = _unpivot_months(_map_and_filter_industry(flagged_lines, crosswalk)).filter(
        F.col("date").isNotNull()
    )
    # A header may contain duplicate months, so count lines per column before summing across columns.
    column_totals = values.groupBy(*key_cols, "date", "industry", "col_no").agg(
        F.sum("sales_amount").alias("reported_amount"),
        F.sum(F.when(F.col("is_primary"), F.col("sales_amount"))).alias(
            "primary_amount"
        ),
        F.count("*").alias("line_count"),
        F.count_if("is_primary").alias("primary_lines"),
    )
    reported_total = null_to_zero(F.sum("reported_amount"))
    primary_total = null_to_zero(F.sum("primary_amount"))
    return column_totals.groupBy(*key_cols, "date", "industry").agg(
        reported_total.alias("reported_amount"),
        primary_total.alias("primary_amount"),
        F.try_divide(reported_total, primary_total).alias("inflation"),
        F.max("line_count").alias("line_count"),
        F.max("primary_lines").alias("primary_lines"),
    )


def _sheet_key(cells: DataFrame) -> list[str]:
    """Return a sheet's key columns. Cells unpacked from landed files have a ``file_id``; pre-unpacked cells do not."""
    return [
        name
        for name in ("file_id", "market_id", "file_name", "sheet")
        if name in cells.columns
    ]


def _filter_year_sheets(cells: DataFrame, window: MonthRange) -> DataFrame:
    return cells.filter(F.col("sheet").isin([str(year) for year in window.years]))


def _find_primary_lines(lines: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the sheet key and ``row_no`` of each primary line, with ``is_primary`` set to true."""
    code = F.col("code")
    first_occurrences = (
        lines.withColumn("code", trimmed("naics"))
        .filter(code.rlike(r"\A[0-9]{3,}\z"))
        .groupBy(*key_cols, "code")
        .agg(F.min("row_no").alias("row_no"))
    )
    # In lexicographic order, a code's descendants immediately follow it and all sort before the code
    # with "~" appended. A running maximum therefore avoids a pairwise comparison of codes.
    preceding_codes_window = (
        Window.partitionBy(*key_cols, F.substring(code, 1, 3))
        .orderBy(code)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    descendant_upper_bound = F.coalesce(
        F.max(F.concat(code, F.lit("~"))).over(preceding_codes_window), F.lit("")
    )
    return first_occurrences.select(
        *key_cols, "row_no", (code > descendant_upper_bound).alias("is_primary")
    ).filter("is_primary")


def _map_and_filter_industry(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    return map_industry(lines, crosswalk).filter(F.col("industry").isNotNull())


def _unpivot_months(lines: DataFrame) -> DataFrame:
    exploded = lines.select("*", F.inline("months"))
    return exploded.withColumn(
        "sales_amount", parse_number(F.try_element_at("texts", F.col("col_no")))
    )
