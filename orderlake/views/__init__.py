"""Ready-made results over a lake folder.

Every function here takes ``(spark, lake_root)`` (plus optional parameters with
defaults) and returns a DataFrame: the named result a data team reads, built
from the operators and plans of this package. ``lake_root`` is a folder holding
one ``<table>.parquet`` dataset per shop table.
"""
