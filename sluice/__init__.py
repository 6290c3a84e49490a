"""sluice: a PySpark library of composable ETL operators and jobs.

Operators are lazy ``DataFrame -> DataFrame`` functions (``sluice.operators``);
column expressions live in ``sluice.functions``; readers and writers in
``sluice.sources``; end-to-end batch jobs in ``sluice.plans``; continuous
ingestion in ``sluice.streaming``.
"""

__version__ = "0.1.0"
