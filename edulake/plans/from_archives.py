"""The gold table of school teachers, straight from downloaded archives.

The archives hold the census files of one year or more, some of them inside further archives. All
files that end in ``.CSV`` are read (see :mod:`edulake.sources.archived_files`), and their rows go through
the same bronze, silver and gold layers as :mod:`edulake.plans.school_teachers` writes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from edulake.datasets import school
from edulake.lake import Lake
from edulake.plans.ingest import TEACHER_FILE_COLUMNS
from edulake.plans.job import run_job
from edulake.plans.school_teachers import SCHOOL_TEACHERS
from edulake.sources.archived_files import read_archived_files


def teachers_from_archives(archives: str, course_codes: DataFrame, lake: Lake) -> DataFrame:
    """Read all archives below the folder ``archives``, and publish their decoded teachers in ``lake``.

    The path of a file, archive included, must name its census year and region.
    """
    spark = course_codes.sparkSession
    census = read_archived_files(spark, archives, f"{lake.path('landing', 'school_archives')}-{uuid.uuid4().hex}", columns=TEACHER_FILE_COLUMNS)
    gold, _ = run_job(spark, SCHOOL_TEACHERS, {"teacher_census": census, "course_codes": course_codes}, lake)
    return gold.select(*school.TEACHER_COLUMNS.values())
