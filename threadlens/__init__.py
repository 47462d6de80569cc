"""threadlens: forum community discovery, thread assembly and comment sentiment on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators and ``Column -> Column``
functions, grouped as:

- ``functions``: native column expressions (sentiment lexicon, categories, vectors, times).
- ``operators``: relational building blocks (de-duplication, thread assembly, discovery,
  activity, reply trees, sketches, similarity, merges, model inference).
- ``sources``: readers and writers (tables, thread JSON, manifests, table contracts).
- ``streaming``: Structured Streaming ingestion of landed thread documents.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
