"""Property-sale price trends on Apache Spark.

The package reads raw transaction lines (pipe-delimited Latin-1 text files, or a
Parquet table holding the same lines), cleans locale-formatted names, numbers and
dates, keeps the sales that are representative, and computes the exact median
price per square metre and the sales volume for each department, municipality
and year.  From the resulting trend store it ranks municipalities by price growth
and returns their price histories.

Sub-packages:

* ``functions``  - Column -> Column expressions (parsing, normalising, rounding).
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, rules,
  medians, pivots, rankings, audits).
* ``sources``    - text-folder reader, raw-lines table, trend store reader/writers.
* ``plans``      - end-to-end jobs over a folder of tables, and the loaders.
* ``streaming``  - Structured Streaming versions of the loaders and of the
  dashboard answers.

No Spark session is created on import.
"""

from price_trends.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
