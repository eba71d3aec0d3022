"""kerbside: food-truck point-of-sale and weather analytics on Apache Spark.

The package turns staged point-of-sale extracts and daily weather history into
harmonized order lines, loyalty metrics, city-level weather-and-sales series and
an incrementally maintained weather-and-sales table.  Every dataset is declared
with the DataFrame API so that Catalyst plans the joins, pushes filters into the
Parquet scans and prunes columns.

Layout:
    sources/    reading tables and staged CSV files, typed loads
    functions/  column expressions (unit conversions, dates, rounding)
    operators/  reusable relational building blocks (joins, merge, reshape)
    plans/      the datasets themselves, as DataFrame -> DataFrame functions
    streaming/  change feeds and the incremental refresh
    jobs        one runnable job per dataset, taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
