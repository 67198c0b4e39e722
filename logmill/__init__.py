"""logmill: web access-log reports and app telemetry on Spark.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column``
functions.  Batch jobs and streaming queries share the same transforms, and
input/output stays at the edges (``logmill.sources``).

Subpackages
-----------
functions   column expressions: log times, content ids, IPv4 numbers,
            calendar buckets, JSON field rules
operators   DataFrame transforms: parsing, enrichment, reports, events
sources     readers and writers: text logs, Parquet tables, TSV, JDBC
plans       end-to-end jobs over a folder of tables
streaming   Structured Streaming counters, archive and landing
"""

SITE_PREFIX = "http://www.learnhub.example/"
