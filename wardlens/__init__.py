"""wardlens: Spark-native analytics for hospital admissions and billing.

The library is a set of DataFrame -> DataFrame operators (``wardlens.operators``),
readers and writers (``wardlens.sources``), column expressions
(``wardlens.functions``), Structured Streaming jobs (``wardlens.streaming``) and
end-to-end jobs over a folder of tables (``wardlens.plans``).
"""

__version__ = "0.1.0"
