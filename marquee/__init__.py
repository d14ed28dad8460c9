"""marquee: a Spark-native warehouse for film and television catalogue dumps.

The package turns landed tab-separated catalogue dumps into raw text tables,
cleans them into typed tables with real NULLs, and publishes analytical views,
data-quality reports, ratings-history tables and co-credit graph measures, all
as DataFrame plans that Catalyst optimises and Spark executes in parallel.

Layout:

* ``functions`` - column expressions (placeholders, strict numbers, id checks,
  list splitting, title normalisation, path parsing).
* ``sources``   - readers and writers: catalogue tables, delimited dumps,
  landing-folder listings, mirror index pages.
* ``operators`` - DataFrame-to-DataFrame transformations.
* ``plans``     - jobs of ``(spark, root)`` that read the catalogue tables under
  ``root`` and return a result DataFrame, plus the warehouse (tables, views,
  parameterised SQL, full refresh).
* ``streaming`` - Structured Streaming jobs over landing folders.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
