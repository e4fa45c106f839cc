"""feedlake: social-post feed ingestion and reporting on Apache Spark.

Three related feeds describe every post: the post itself (``pin``), where and
when it was posted (``geo``) and a profile of its author (``user``).  They arrive
as JSON messages archived from topics, as REST-proxy request bodies or as raw
records of record streams.  feedlake cleans them with one set of column
expressions shared by batch and Structured Streaming jobs, keeps cleaned and
merged tables, and reports on categories, followers, sign-ups and delivery
quality.

Sub-packages:

* ``functions``  - Column -> Column expressions (parsing, cleaning, encoding).
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, latest row
  per key, weighted medians, top-per-group, ordered scans, global ranks).
* ``sources``    - readers and writers: topic archive, JSON/CSV/JDBC, envelopes.
* ``plans``      - the queries and batch jobs, one function per result.
* ``streaming``  - Structured Streaming ingest, replay and stateful jobs.
"""

__version__ = "0.1.0"
