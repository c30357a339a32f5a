"""Analytics over question-and-answer site exports on Spark.

Subpackages: ``sources`` (export tables, CSV and exchange files, stores),
``functions`` (column expressions for text and dates), ``operators``
(DataFrame-to-DataFrame steps), ``plans`` (ready-made jobs over a folder of
export tables) and ``streaming`` (the same work on arriving files).
"""
