"""reelstar: batch ETL, star schema and reporting for a film catalogue on PySpark.

The package loads delivered film files into typed staging tables, builds a star
schema (movie, person, date and time dimensions around a ratings fact table),
answers dashboard questions over it, and keeps the catalogue current from
change feeds.  Every job is a function from DataFrames to DataFrames; only the
``sources`` modules touch storage.

Subpackages:

* ``sources``    -- table readers, delimited-file loading, landing-line parsing, publishing
* ``functions``  -- column expressions: value bands, calendar and clock parts, exact means
* ``operators``  -- reusable operators: distributed surrogate keys, key audits, graphs,
                    similarity search, type-2 history
* ``plans``      -- the film jobs: star schema, dashboard reports, catalogue analytics,
                    models, the full ETL job
* ``streaming``  -- Structured Streaming jobs over the rating feed and the landing area
"""

__version__ = "0.1.0"
