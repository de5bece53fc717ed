"""quarry: Spark-native data jobs for text, link graphs, points, tables, models and streams.

Every job is written with the DataFrame, SQL, MLlib and Structured Streaming APIs so that
Catalyst plans it and the work runs on the executors.  The package is organised as:

- ``quarry.sources``   readers, writers and the shared-folder helpers;
- ``quarry.functions`` column expressions (parsing, tokenising, geometry, time);
- ``quarry.operators`` reusable DataFrame -> DataFrame operators;
- ``quarry.plans``     the named jobs over the project's tables, each ``job(spark, data_dir)``;
- ``quarry.streaming`` file-stream replay, running totals, windowed counts and scoring.
"""

__version__ = "0.1.0"
