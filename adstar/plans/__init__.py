"""Jobs over a folder of tables; every job is a function of ``(spark, tables_dir)``.

* ``warehouse_reports`` - analytics over the star schema.
* ``cleaning_reports``  - the cleaning rules on the distinct raw values, and the cleaned feed.
* ``feed_reports``      - API call health, feed dirt, replays, late arrivals, heavy keys.
* ``loads``             - dimension and fact loads, replays, rebuild, staging, calendar.
* ``repairs``           - integrity checks and repairs of the warehouse.
* ``duckdb_rules``      - the cleaning and key rules as DuckDB SQL, for reference queries.
"""
