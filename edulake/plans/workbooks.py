"""Index and spending workbooks: worksheet regions to long and wide tables.

Quality index (``IDEB``): every index workbook (path under ``indice/``) has three
sheets, one per school level. Each sheet is read without header: 10 banner rows, then
one row per network (name in column B, 12 scores), then 3 footer rows. Layers:

* ``bronze/index_sheets`` - region rows of every sheet, scores as numbers, partitioned by sheet;
* ``silver/index_levels`` - the rows tagged with their school level, the three kept scores;
* gold ``IDEB`` - one row per network, level and kept score column, ``Ano`` the column's year.

Spending (``Investimentos``): each spending workbook (path under ``gastos/``) has one
sheet: 7 banner rows, one row per year (columns A:H), 58 footer rows. Layers:

* ``bronze/spending_sheet`` - region rows, as text;
* gold ``Investimentos`` - ``Ano`` as midnight of 1 January (strict) and seven shares
  of GDP rounded to one decimal.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.functions.scalars import round_measures, to_real, year_to_timestamp
from edulake.lake import BRONZE, SILVER, default_lake
from edulake.operators.shape import rename_year_suffix, unpivot_years
from edulake.plans.job import JobContext, JobSpec, run_job
from edulake.sinks.layers import overwrite_layer, read_path
from edulake.sources.raw import read_raw
from edulake.sources.sheets import layout, read_sheet_region, workbooks_under

# -- quality index --------------------------------------------------------------------------

INDEX_PREFIX = "indice/"
INDEX_SKIP_TOP, INDEX_SKIP_BOTTOM = 10, 3
SCORE_NAMES = (
    "IDEB_2013", "IDEB_2015", "IDEB_2017", "IDEB_2019",
    "Projecao_2007", "Projecao_2009", "Projecao_2011", "Projecao_2013",
    "Projecao_2015", "Projecao_2017", "Projecao_2019", "Projecao_2021",
)
INDEX_NAMES = ("Rede", *SCORE_NAMES)
# Sheet position -> columns: network name in B, scores in CI:CT (sheet 0) or CA:CL (sheets 1, 2).
INDEX_LAYOUTS = {
    0: layout(INDEX_NAMES, "B", "CI:CT"),
    1: layout(INDEX_NAMES, "B", "CA:CL"),
    2: layout(INDEX_NAMES, "B", "CA:CL"),
}
# Sheet position -> school level.
INDEX_LEVELS = {0: "Fundamental_Anos_Iniciais", 1: "Fundamental_Anos_Finais", 2: "Ensino_Médio"}
INDEX_KEPT = ("Rede", "IDEB_2017", "IDEB_2019", "Projecao_2021")
IDEB_GOLD = "IDEB"


def index_region_text(cells: DataFrame) -> DataFrame:
    """Region rows of every index sheet, stored text per named column."""
    return read_sheet_region(workbooks_under(cells, INDEX_PREFIX), INDEX_LAYOUTS, INDEX_SKIP_TOP, INDEX_SKIP_BOTTOM)


def index_region_numbers(cells: DataFrame) -> DataFrame:
    """Region rows with scores as numbers; a missing cell or text such as '-' or 'ND' gives null."""
    text = index_region_text(cells)
    return text.withColumns({c: to_real(c) for c in SCORE_NAMES})


def level_of_sheet():
    """The school level of a sheet position, as a literal-map lookup."""
    pairs = [x for sheet, level in INDEX_LEVELS.items() for x in (F.lit(sheet), F.lit(level))]
    return F.try_element_at(F.create_map(*pairs), F.col("sheet"))


def tag_levels(rows: DataFrame, columns=INDEX_KEPT) -> DataFrame:
    """Tag every sheet's rows with its school level; the sheets stay stacked in one pass."""
    scoped = rows.filter(F.col("sheet").isin(list(INDEX_LEVELS)))
    return scoped.select(*[F.col(c) for c in columns], level_of_sheet().alias("Nivel_Escolaridade"))


def index_long(silver: DataFrame) -> DataFrame:
    """Kept score columns renamed to their year, then unpivoted: ``Ano`` (text) and ``Valor``."""
    renamed = rename_year_suffix(silver)
    years = [c for c in renamed.columns if c.isdigit()]
    return unpivot_years(renamed, ["Nivel_Escolaridade", "Rede"], years, "Ano", "Valor").select(
        "Nivel_Escolaridade", "Rede", "Ano", F.col("Valor").cast("double").alias("Valor")
    )


def quality_index_body(ctx: JobContext, inputs: Mapping[str, DataFrame]) -> DataFrame:
    bronze = ctx.write_layer(index_region_numbers(inputs["sheet_cells"]), BRONZE, "index_sheets", partition_by=["sheet"])
    silver = ctx.write_layer(tag_levels(bronze), SILVER, "index_levels")
    return ctx.publish(index_long(silver), IDEB_GOLD)


QUALITY_INDEX = JobSpec("quality_index", ("sheet_cells",), quality_index_body, IDEB_GOLD)


def quality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index scores per school level, network and year (published as ``IDEB``)."""
    gold, _ = run_job(spark, QUALITY_INDEX, {"sheet_cells": read_raw(spark, data_dir, "sheet_cells")}, default_lake(spark))
    return gold


def index_sheets_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three index sheets of every workbook, tagged with their school level and stacked."""
    lake = default_lake(spark)
    regions = index_region_numbers(read_raw(spark, data_dir, "sheet_cells"))
    regions = read_path(spark, overwrite_layer(regions, lake, BRONZE, "index_regions", partition_by=["sheet"]), lake.fmt)
    return read_path(spark, overwrite_layer(tag_levels(regions), lake, SILVER, "index_sheets"), lake.fmt)


def sheet_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet 0 of every index workbook as region rows of stored text."""
    cells = workbooks_under(read_raw(spark, data_dir, "sheet_cells"), INDEX_PREFIX)
    rows = read_sheet_region(cells, {0: INDEX_LAYOUTS[0]}, INDEX_SKIP_TOP, INDEX_SKIP_BOTTOM)
    return rows.select("workbook", "row_num", *INDEX_NAMES)


def index_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index row as 12 rows of (score column, value); null values are kept."""
    rows = tag_levels(index_region_numbers(read_raw(spark, data_dir, "sheet_cells")), INDEX_NAMES)
    return unpivot_years(rows, ["Nivel_Escolaridade", "Rede"], list(SCORE_NAMES), "Medida", "Valor")


def index_gap_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each network's observed 2019 score against its projected 2019 target."""
    rows = index_region_numbers(read_raw(spark, data_dir, "sheet_cells"))
    level = level_of_sheet()
    obs, meta = F.col("IDEB_2019"), F.col("Projecao_2019")
    return rows.select(
        "workbook",
        "sheet",
        "row_num",
        level.alias("Nivel_Escolaridade"),
        "Rede",
        obs.alias("observado_2019"),
        meta.alias("meta_2019"),
        (obs - meta).alias("gap"),
        (obs >= meta).alias("met"),
    )


# -- spending -------------------------------------------------------------------------------

SPENDING_PREFIX = "gastos/"
SPENDING_SKIP_TOP, SPENDING_SKIP_BOTTOM = 7, 58
SPENDING_MEASURES = ("Todos_niveis", "Ed.Basica", "Ed.Infantil", "E.F.Anos_Iniciais", "E.F.Anos_Finais", "Ensino_Medio", "Ed.Superior")
SPENDING_LAYOUT = {0: layout(("Ano", *SPENDING_MEASURES), "A:H")}
SPENDING_GOLD = "Investimentos"


def spending_region(cells: DataFrame) -> DataFrame:
    """Region rows of every spending workbook, stored text per column."""
    return read_sheet_region(workbooks_under(cells, SPENDING_PREFIX), SPENDING_LAYOUT, SPENDING_SKIP_TOP, SPENDING_SKIP_BOTTOM)


def strict_real(c: str):
    """Text to double; null stays null, any other unreadable text stops the job."""
    value = to_real(F.col(f"`{c}`"))
    bad = F.col(f"`{c}`").isNotNull() & value.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"not a number in {c}: "), F.col(f"`{c}`"))).cast("double")).otherwise(value)


def spending_gold(region: DataFrame) -> DataFrame:
    return region.select(
        year_to_timestamp("Ano").alias("Ano"),
        *[round_measures(strict_real(m)).alias(m) for m in SPENDING_MEASURES],
    )


def education_spending_body(ctx: JobContext, inputs: Mapping[str, DataFrame]) -> DataFrame:
    bronze = ctx.write_layer(spending_region(inputs["sheet_cells"]), BRONZE, "spending_sheet")
    return ctx.publish(spending_gold(bronze), SPENDING_GOLD)


EDUCATION_SPENDING = JobSpec("education_spending", ("sheet_cells",), education_spending_body, SPENDING_GOLD)


def education_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly education spending as shares of GDP, rounded to one decimal (``Investimentos``)."""
    gold, _ = run_job(spark, EDUCATION_SPENDING, {"sheet_cells": read_raw(spark, data_dir, "sheet_cells")}, default_lake(spark))
    return gold


def spending_sheet_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region rows of every spending workbook, as stored text: year in A, seven shares in B:H."""
    region = spending_region(read_raw(spark, data_dir, "sheet_cells"))
    return region.select("workbook", "row_num", *[F.col(f"`{c}`") for c in ("Ano", *SPENDING_MEASURES)])


def spending_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct year texts of the spending regions and their timestamps (strict)."""
    region = spending_region(read_raw(spark, data_dir, "sheet_cells"))
    return region.select(F.col("Ano").alias("raw")).distinct().select("raw", year_to_timestamp("raw").alias("value"))


def spending_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct share texts of the spending regions and their one-decimal rounding."""
    region = spending_region(read_raw(spark, data_dir, "sheet_cells"))
    texts = region.select(F.explode(F.array(*[F.col(f"`{m}`") for m in SPENDING_MEASURES])).alias("raw"))
    return texts.filter(F.col("raw").isNotNull()).distinct().select("raw", round_measures(F.col("raw").try_cast("double")).alias("value"))


def index_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each network's change in observed index score from 2017 to 2019, per school level.

    ``change`` and ``improved`` are null when either score is missing or not a number.
    """
    rows = index_region_numbers(read_raw(spark, data_dir, "sheet_cells"))
    before, after = F.col("IDEB_2017"), F.col("IDEB_2019")
    return rows.select(
        "workbook",
        "sheet",
        "row_num",
        level_of_sheet().alias("Nivel_Escolaridade"),
        "Rede",
        before.alias("ideb_2017"),
        after.alias("ideb_2019"),
        (after - before).alias("change"),
        (after > before).alias("improved"),
    )
