"""adstar: ad-banner interaction events into a query-ready star schema, on Spark.

The package cleans raw event feeds (units, banner names and sizes, category
paths, countries and cities, lenient numbers and timestamps) and loads them,
insert-only and safely under replay, into user, location, banner, content and
calendar dimensions plus a day-partitioned fact table.  It also ships the
reports and repairs a data team runs over the feed and the warehouse.

Layout:

* ``adstar.functions`` - ``Column -> Column`` cleaning and key rules.
* ``adstar.sources``   - typed reads of feeds, JSON payloads and warehouse storage.
* ``adstar.operators`` - ``DataFrame -> DataFrame`` building blocks: cleaning,
  dimension and fact loads, repairs, sessions.
* ``adstar.plans``     - complete jobs and reports over a folder of tables.
* ``adstar.streaming`` - loads and running reports over files landing in a folder.
"""

__version__ = "0.1.0"
