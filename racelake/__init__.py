"""racelake: a Spark-native pipeline and analysis toolkit for endurance-race results.

The package turns raw race-result feeds (free-text distances, times, date ranges and
country codes) into typed, validated rows, builds a star schema with event and athlete
marts, and offers profiling and data-quality queries over the raw and cleaned layers.

Layout:
    functions/  Column -> Column expressions (parsing, keys, names, CSV text)
    operators/  DataFrame -> DataFrame steps (filters, lookups, dimensions, marts, audits)
    sources/    readers for input tables, CSV files and raw CSV text lines
    streaming/  incremental, restart-safe ingestion and layer maintenance
    plans/      composed layers (silver, gold) and ready-to-run jobs
"""

__version__ = "0.1.0"
