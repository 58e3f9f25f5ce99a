"""The jobs: functions of ``(spark, data_dir, ...)`` that return DataFrames.

Modules group them by stage of the workflow: ``ingest``, ``profiling``,
``outliers``, ``correlation``, ``calendar``, ``transforms``, ``splits``,
``trials``, ``features``, ``submission`` and ``models``. Beside the code, a
module keeps DuckDB reference SQL (``<JOB>_SQL``) for jobs whose result SQL
can state over the stored tables.
"""
