"""paddock: a Spark-native motor-racing results warehouse.

Dated weekly batches of eight raw feeds (circuits, races, constructors,
drivers, results, pit stops, lap times, qualifying) are cleaned, upserted
into partitioned Parquet tables, joined into reporting tables, and turned
into season standings and long-run dominance rankings.

Sub-packages:

* ``sources``   feed declarations and readers (dated folders, feed tables,
                 raw-layer SQL tables)
* ``functions`` column expressions shared by the jobs
* ``operators`` reusable DataFrame operators: cleaning, replay of upserts,
                 ranking, table storage and upserts
* ``plans``     the jobs: ingestion, reports, analyses, quality checks,
                 batch loading and the single-pass replay of all batches
* ``streaming`` catch-up loading of newly arrived batch folders
"""

__version__ = "0.1.0"
