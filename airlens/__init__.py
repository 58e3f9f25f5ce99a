"""airlens: PySpark jobs for sparse, dated air-quality sensor readings.

The package turns satellite column readings at ground sites, paired with a
ground-level fine-particle target (``pm2_5``), into profiles, outlier and
calendar features, imputed model-ready tables, reproducible splits and folds,
and fitted, tuned and applied regression models.

Layout:

* ``sources``   -- readers and writers: raw tables, clean views, holiday
  calendars, trial logs, fold exports.
* ``functions`` -- column expressions (calendar fields, cleaning, rounding,
  the inverse normal CDF).
* ``operators`` -- DataFrame-to-DataFrame operators and fitted state:
  exact quantiles, ranks, profiles, outliers, correlation, imputation,
  encoders, holiday joins, trial summaries, models.
* ``plans``     -- the jobs a data team runs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- incremental scoring of newly arriving rows.
"""

__version__ = "0.1.0"
