"""kmpost: bulk railway facility search and mileage location on Apache Spark.

The library turns raw map snapshots (tagged nodes, track polylines, station route
counts) into searchable tables and answers whole tables of requests with joins:
facility search by name or code, and the mapped markers nearest a kilometre of a
line. Every job is a DataFrame plan made of built-in Spark expressions.
"""

__version__ = "0.1.0"
