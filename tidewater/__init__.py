"""tidewater: spatiotemporal analytics over ship position reports (AIS) on Spark.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code serves batch tables and Structured Streaming.

Subpackages:

* ``sources``    - reading tables, decoding bus records (JSON, text lines), CSV files
* ``functions``  - column expressions: boxes, grid cells, distances, event time and windows,
                   time text, instant text
* ``operators``  - windowed aggregates, heatmaps, trajectories and reporting gaps, port
                   patterns, stays and turnaround, density clustering and outlier detection
* ``plans``      - named jobs that read tables from a folder and compose operators
* ``streaming``  - stream readers, sinks, per-vessel state carried across micro-batches,
                   metrics
* ``llm``        - preparing text and vector corpora for model training (may be left out)
"""

__all__ = ["schema", "session"]
