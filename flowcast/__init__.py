"""flowcast: short-horizon arrival forecasting from revised estimate feeds, on Spark.

The library turns raw feed rows (revised arrival estimates from two feeds and
actual runway movements) into dense 15-minute count series, a 22-feature
table, boosted-tree models per site and a filled request template.

Layout:

- ``functions``: column expressions (time parsing, cycle arithmetic, request IDs).
- ``sources``: reading and storing feed tables, request templates and ZIP archives.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``models``: boosted trees with early stopping and a model store.
- ``plans``: end-to-end jobs (ingest, feature table, cross-validation, forecast).
- ``streaming``: Structured Streaming versions of ingest and the latest-estimate state.
- ``queries``: one function per named result, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
