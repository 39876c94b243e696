"""staysense: length-of-stay preparation, classification and monitoring on Spark.

The package is organised by role:

- ``sources``   read stay extracts, raw extract files and model tables with declared schemas
- ``functions`` column expressions (code-list tokens, buckets, classes, hash splits, intervals)
- ``operators`` DataFrame-to-DataFrame steps and Spark ML estimators
- ``plans``     end-to-end batch jobs, each a function of ``(spark, tables_dir)``
- ``streaming`` Structured Streaming jobs with checkpointed, restartable progress
"""

__version__ = "0.1.0"
