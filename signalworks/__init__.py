"""signalworks: validated data products, statistics and models on Spark.

Operators are plain functions from DataFrame to DataFrame (usable with
``DataFrame.transform``); ``signalworks.plans`` binds them to landed source
tables and ``signalworks.streaming`` runs the incremental forms.
"""

__version__ = "0.1.0"
