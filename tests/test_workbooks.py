"""Worksheet regions, the index reshape and the spending table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edulake.operators.shape import SchemaMismatchError, year_suffix_names
from edulake.plans import workbooks
from edulake.sources.sheets import column_number, layout, read_sheet_region


def test_column_letters():
    assert [column_number(c) for c in ("A", "B", "Z", "AA", "CA", "CI", "CT")] == [1, 2, 26, 27, 79, 87, 98]
    assert layout(["a", "b", "c"], "B", "CA:CB") == {"a": 2, "b": 79, "c": 80}


def test_two_columns_renamed_to_one_year_is_an_error():
    with pytest.raises(SchemaMismatchError):
        year_suffix_names(["Rede", "IDEB_2017", "Projecao_2017"])
    assert year_suffix_names(["Rede", "IDEB_2017", "IDEB_2019", "Projecao_2021"]) == {"IDEB_2017": "2017", "IDEB_2019": "2019", "Projecao_2021": "2021"}


def test_region_keeps_rows_without_cells_and_skips_trailing_blanks(spark):
    # Made-up sheet for the test: banner row 1, data rows 3 and 5 (row 4 has no cells),
    # footer row 6, then a styled blank cell in row 8 that must not count as the last row.
    cells = [
        ("w", 0, 1, 1, "A1", "banner"),
        ("w", 0, 3, 2, "B3", "Estadual"), ("w", 0, 3, 3, "C3", "4.5"),
        ("w", 0, 3, 3, "C3", "4.5"),
        ("w", 0, 5, 2, "B5", "Municipal"),
        ("w", 0, 6, 1, "A6", "Fonte"),
        ("w", 0, 8, 1, "A8", None),
    ]
    df = spark.createDataFrame(cells, "workbook string, sheet int, row_num int, col_num int, cell_ref string, value string")
    rows = read_sheet_region(df, {0: {"Rede": 2, "Score": 3}}, skip_top=2, skip_bottom=1).orderBy("row_num").collect()
    assert [(r.row_num, r.Rede, r.Score) for r in rows] == [(3, "Estadual", "4.5"), (4, None, None), (5, "Municipal", None)]


def test_index_long_has_three_rows_per_sheet_row(spark, sf001):
    silver = workbooks.index_sheets_silver(spark, sf001)
    gold = workbooks.index_long(silver)
    assert gold.count() == 3 * silver.count()
    assert sorted(r.Ano for r in gold.select("Ano").distinct().collect()) == ["2017", "2019", "2021"]


def test_spending_share_that_is_not_a_number_stops_the_job(spark, sf0001):
    cells = spark.read.parquet(f"{sf0001}/sheet_cells.parquet")
    # Made-up damage for the test: one share cell of the spending sheet holds text.
    broken = cells.withColumn(
        "value", F.when(F.col("workbook").startswith("gastos/") & (F.col("cell_ref") == "B8"), F.lit("abc")).otherwise(F.col("value"))
    )
    with pytest.raises(Exception):
        workbooks.spending_gold(workbooks.spending_region(broken)).collect()
    assert workbooks.spending_gold(workbooks.spending_region(cells)).count() > 0
