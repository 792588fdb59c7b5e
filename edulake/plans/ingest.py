"""Ingesting delimited census files: regional shards and yearly vintages.

* ``teacher_shard_bronze`` reads the regional teacher files of every census year by
  header name into one bronze table partitioned by file (year x region), the union per
  year and across years being the partitioned table itself.
* ``reconcile_shards`` checks, per census year, that the regional files add up to the
  unified table, in one grouped job.
* ``vintage_bronze`` reads yearly files whose layouts drift, writes each vintage as read,
  and aligns every vintage to the current layout batch by batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edulake.datasets import higher_ed as he
from edulake.functions.scalars import file_region, file_year
from edulake.lake import BRONZE, CHECKS, SILVER, Lake
from edulake.operators.quality import reconcile_counts
from edulake.operators.shape import SchemaMismatchError, rename_for_vintage
from edulake.sinks.layers import append_layer, overwrite_layer, read_layer
from edulake.sources.delimited import files_by_header, read_by_header

# Columns of the school-census teacher files (every column but the file name), in file order.
TEACHER_FILE_COLUMNS = (
    "NU_ANO_CENSO", "ID_DOCENTE", "NU_IDADE_REFERENCIA", "NU_IDADE", "TP_SEXO", "TP_COR_RACA", "TP_NACIONALIDADE",
    "TP_ZONA_RESIDENCIAL", "TP_ESCOLARIDADE", "TP_SITUACAO_CURSO_1", "CO_AREA_CURSO_1", "CO_CURSO_1", "IN_LICENCIATURA_1",
    "TP_SITUACAO_CURSO_2", "CO_AREA_CURSO_2", "CO_CURSO_2", "IN_LICENCIATURA_2", "TP_SITUACAO_CURSO_3", "CO_AREA_CURSO_3",
    "CO_CURSO_3", "IN_LICENCIATURA_3", "IN_ESPECIALIZACAO", "IN_MESTRADO", "IN_DOUTORADO", "IN_POS_NENHUM",
    "TP_TIPO_DOCENTE", "ID_TURMA", "CO_ENTIDADE", "CO_UF", "CO_MUNICIPIO",
)
SHARD_KEYS = ("regiao", "ano_arquivo")


def teacher_shards(spark: SparkSession, root: str, files: Sequence[str]) -> DataFrame:
    """The regional teacher files, values bound by header name, with region and year from the path."""
    raw = read_by_header(spark, root, files, layout=TEACHER_FILE_COLUMNS)
    return raw.select(
        file_region("source_file").alias("regiao"),
        file_year("source_file").alias("ano_arquivo"),
        *TEACHER_FILE_COLUMNS,
    )


def teacher_shard_bronze(spark: SparkSession, root: str, files: Sequence[str], lake: Lake) -> DataFrame:
    """Write the shards to bronze, one partition per file, and return the stacked table."""
    overwrite_layer(teacher_shards(spark, root, files), lake, BRONZE, "teacher_shard_files", partition_by=list(SHARD_KEYS))
    return read_layer(spark, lake, BRONZE, "teacher_shard_files").select(*SHARD_KEYS, *TEACHER_FILE_COLUMNS)


def reconcile_shards(
    spark: SparkSession, root: str, files: Sequence[str], lake: Lake, union_files: Sequence[str] | None = None
) -> DataFrame:
    """Per census year of the file paths: the files' row counts against the unified table.

    Bronze holds every file; the unified (silver) table is the union of ``union_files``
    (all files by default). One grouped job compares the two.
    """
    bronze = teacher_shard_bronze(spark, root, files, lake)
    chosen = list(union_files) if union_files is not None else list(files)
    keys = [(file_region(F.lit(f)), file_year(F.lit(f))) for f in chosen]
    keep = None
    for region, year in keys:
        cond = (F.col("regiao") == region) & (F.col("ano_arquivo") == year)
        keep = cond if keep is None else keep | cond
    unified_src = bronze.filter(keep if keep is not None else F.lit(False))
    overwrite_layer(unified_src, lake, SILVER, "teacher_shards_unified", partition_by=["ano_arquivo"])
    unified = read_layer(spark, lake, SILVER, "teacher_shards_unified")
    counts = reconcile_counts(bronze, unified, "ano_arquivo").withColumnRenamed("ano_arquivo", "year")
    overwrite_layer(counts, lake, CHECKS, "teacher_shard_counts")
    return read_layer(spark, lake, CHECKS, "teacher_shard_counts").select(
        F.col("year").cast("int").alias("year"), "expected", "actual", "ok"
    )


def vintage_bronze(
    spark: SparkSession, root: str, files: Sequence[str], ds: he.HigherEdDataset, lake: Lake
) -> DataFrame:
    """Yearly files of a higher-education dataset, aligned to the current layout.

    Each vintage is written to bronze as read (its own columns, all text), then renamed
    to the current layout and written into the aligned table as a batch: rerunning a
    vintage replaces its batch. A current-layout column missing from a file is an error.
    """
    by_vintage: dict[int, list[str]] = {}
    for f in files:
        year = _year_of(f)
        by_vintage.setdefault(year, []).append(f)
    for vintage, members in sorted(by_vintage.items()):
        headers = files_by_header(spark, root, members)
        if len(headers) != 1:
            raise SchemaMismatchError(f"vintage {vintage} files disagree on their header: {sorted(headers)}")
        raw = read_by_header(spark, root, members)
        overwrite_layer(raw, lake, BRONZE, f"{ds.name}_vintage_{vintage}")
        as_read = read_layer(spark, lake, BRONZE, f"{ds.name}_vintage_{vintage}")
        aligned = rename_for_vintage(as_read, ds.renames.get(vintage, {}), list(ds.layout))
        batch = aligned.select(F.lit(vintage).cast(T.IntegerType()).alias("vintage"), *ds.layout)
        append_layer(batch, lake, BRONZE, f"{ds.name}_files_aligned", batch_col="vintage")
    return read_layer(spark, lake, BRONZE, f"{ds.name}_files_aligned").select("vintage", *ds.layout)


def _year_of(path: str) -> int:
    import re

    m = re.search(r"(?:19|20)\d{2}", path)
    if not m:
        raise ValueError(f"no year in file path {path}")
    return int(m.group(0))


def union_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack same-layout frames by column name, keeping repeated rows (see ``union_all``)."""
    from edulake.operators.shape import union_all

    return union_all(frames)
