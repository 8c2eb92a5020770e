"""patentlens: Spark jobs for patent-impact studies.

The library turns bulk patent tables, recorded multi-persona debates about
patents and the scored test rows of model runs into features, evaluation
metrics and the statistics that compare feature sets.  Every job takes and
returns Spark DataFrames; queries are functions of ``(spark, root)`` where
``root`` is a folder holding one Parquet file per table.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
