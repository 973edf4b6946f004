"""tarmac: airline booking data and table normalization on Apache Spark.

The package turns raw booking rows into passenger, flight, seat-reservation
and check-in tables, answers the operational reports over them, and audits
any wide table against declared keys and functional dependencies before
splitting it into normalized tables.

Layout:

* ``functions``  column expressions (parsing, labels, check-in lead times)
* ``sources``    readers and writers (parquet tables, spreadsheet rows, CSV,
                 code lists, the table catalog)
* ``operators``  DataFrame -> DataFrame building blocks (gap-free ids, seat
                 allocation, dependency checks, keyed row edits)
* ``plans``      the jobs a data team runs: cleaning, the reservation build,
                 reports, normalization, ad-hoc SQL
* ``streaming``  Structured Streaming ingestion of arriving booking files
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
