"""chartwise: health-record conversion and hospital operations reporting on Spark.

The package is a set of plain functions over DataFrames:

* ``sources``   - table access, the tolerant crosswalk CSV loader and CSV sinks;
* ``functions`` - column expressions: run-time literals, packed date-times,
  recoding rule sets, pivot-name building;
* ``operators`` - reusable DataFrame -> DataFrame building blocks (tree
  flattening, identifier attachment, latest-row selection, ordered merges,
  pivots, graph resolution);
* ``plans``     - the reports and conversions built from them;
* ``streaming`` - incremental versions of the conversion and feed summaries.
"""

__version__ = "0.1.0"
