"""panelcast: feature engineering and short-horizon forecasting on panels of timestamped readings.

The library works on tables of readings from many entities (here: queue times of theme-park rides),
joins them to covariates and calendars, cleans and profiles them, derives features, screens them,
backtests regression models and blends predictions. Every step is a Spark DataFrame plan.

Sub-packages:

- ``sources``: declared schemas, readers and writers.
- ``functions``: scalar ``Column -> Column`` feature expressions.
- ``operators``: relational building blocks (cleaning, joins, windows, profiling, fitted transforms,
  splits, screening, models, ensembles).
- ``plans``: the named jobs, each a function of ``(spark, table_dir)`` returning a DataFrame.
- ``streaming``: the incremental form of the reading-feed cleaner.
"""

__version__ = "0.1.0"
