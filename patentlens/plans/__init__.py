"""Query functions of the form ``(spark, root) -> DataFrame``."""
