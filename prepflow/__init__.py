"""prepflow: data preparation, feature engineering, model training and audit alerting on Spark.

The library is a set of DataFrame-to-DataFrame functions, Column expressions and Spark ML
stages.  Nothing here creates or reconfigures a SparkSession; every function receives the
DataFrames (or the folder holding the input tables) it works on.

Subpackages:

* ``sources``   - readers and writers (Parquet, CSV, catalog tables, topics, outboxes).
* ``functions`` - Column expressions (audit-event parsing, calendar and log features).
* ``operators`` - relational, statistical, cleaning, scaling, encoding and model operators.
* ``plans``     - the end-to-end jobs and the named queries built from the operators.
* ``streaming`` - Structured Streaming versions of the alert and scoring jobs.
"""

__version__ = "0.1.0"
