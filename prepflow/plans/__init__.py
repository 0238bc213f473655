"""The jobs and named queries, one function of (spark, folder) per query."""
