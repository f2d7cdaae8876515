"""Spark jobs for the quarterly accounting filings of health-plan operators.

The package turns raw filing archives, landed ledger lines and the operator
registry into a consolidated claims ledger, per-operator expense summaries,
integrity-checked warehouse tables and analytical reports. Every job is a
DataFrame plan that Spark partitions and shuffles; Python only runs inside
tasks where a file format needs it (URL fetches and ZIP output).

Layout:

* ``functions``  column expressions (tax ids, registrations, amounts, periods)
* ``sources``    table, CSV and filing-member readers; CSV and ZIP writers
* ``operators``  reusable DataFrame operators (joins, ids, checks, graphs)
* ``plans``      the jobs and reports, each callable as ``job(spark, data_dir)``
* ``streaming``  incremental versions of the ingestion jobs
"""

__version__ = "0.1.0"
