"""hirelake: a Spark-native job-posting lake.

Feeds of job postings land as raw NDJSON (Bronze), are typed and reduced to one
row per posting (Silver), merged by content and matched to roles (Gold), and
answered by reports. Every step is a DataFrame -> DataFrame function; I/O sits at
the edges and takes any URI Spark can read or write.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
