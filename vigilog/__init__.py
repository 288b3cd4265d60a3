"""vigilog: batch and streaming processing of online-banking authentication and activity logs on Spark.

The package is organised by role:

- ``sources``   readers for record streams, broker topics, typed JSON stream tables, JDBC tables and catalogs;
- ``functions`` Column-level helpers (JSON reading with the producers' parser rules, text and time formats);
- ``operators`` DataFrame -> DataFrame transforms: validation, risk scoring, activity flags, record builders,
                summaries, de-duplication;
- ``sinks``     line-file, time-partitioned, rolling, console and keyed-publish writers;
- ``streaming`` event-time watermark analysis and helpers for running restartable streaming queries;
- ``plans``     complete jobs and reports wired from the pieces above, each taking a session and a folder of tables.

Every operator is a plain Column/DataFrame expression, so the same code runs on batch DataFrames and on
streaming DataFrames.
"""

__version__ = "0.1.0"
