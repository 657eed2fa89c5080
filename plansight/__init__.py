"""plansight: planning-portal analytics as Spark DataFrame jobs.

The package turns captured council planning-portal pages into tables:
search results, application records, public comments, cleaned and parsed
addresses, distances and summary reports.  Every job is a function from
DataFrames to a DataFrame; the only Python code that runs inside tasks is
the HTML parse of captured pages, batched through Arrow.

Layout:

* ``sources``   - table readers with declared schemas, and sinks.
* ``functions`` - column expressions (text, postcodes, dates, URLs,
  distances) and the HTML parse used inside tasks.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs that read a folder of tables and return
  the result of one named query.
* ``streaming`` - Structured Streaming versions of the ingest and
  monitoring jobs.
"""

__version__ = "0.1.0"
