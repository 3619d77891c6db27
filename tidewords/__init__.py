"""tidewords: trending terms and text search over short public posts, on Spark.

The package is a set of plain ``DataFrame -> DataFrame`` operators plus the jobs
built from them:

* ``sources``    reading posts, raw JSON lines, stop words and request tables;
                 storing sketches, filters and the search index as tables.
* ``functions``  column expressions: word splitting, tokenizing, bucket hashing.
* ``operators``  Count-Min sketch, Bloom filter, top-k, entity extraction,
                 document store, postings and search, keyword tracking.
* ``plans``      the batch jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  the Structured Streaming jobs.
"""

__version__ = "0.1.0"
