"""pitwall: a motor-racing analytics pipeline on Apache Spark.

The package turns the live-timing feeds (meetings, sessions, drivers, position
events, laps, weather) and the archival results provider into a star schema,
championship summaries, data-quality checks and dashboard exports.  Every
transformation is a function from DataFrames to DataFrames; only the sinks and
the whole-pipeline plans trigger Spark actions.

Layout:

* ``schemas``    -- declared Spark schemas of the feeds and models.
* ``functions``  -- reusable column expressions (dates, points, dict text).
* ``sources``    -- readers and writers: feed tables, CSV landing, versioned
                    tables, raw API responses, JDBC and CSV exports.
* ``operators``  -- the relational work: ingest filters, models, summaries,
                    reports, history, archival flattening, quality checks.
* ``plans``      -- whole jobs composed from the operators.
* ``streaming``  -- Structured Streaming versions of the live-timing views.
"""

__version__ = "0.1.0"
