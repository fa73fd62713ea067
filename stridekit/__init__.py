"""stridekit: fitness-activity data processing on Apache Spark.

Loads account exports and API pages into normalised tables, validates,
reconciles and repairs them, rolls activities up by athlete, week, month and
gear, renders activities as text for similarity search and coaching, and
keeps it all incremental with Structured Streaming.  Every job is a
DataFrame plan over all athletes at once.
"""

__version__ = "0.1.0"
