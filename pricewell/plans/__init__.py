"""Query plans: the warehouse models, analytics, checks and extracts.

Every public function of the form ``name(spark, root)`` reads the raw feeds
under ``root`` and returns a lazy DataFrame; the ``*_df`` variants take
DataFrames so that the warehouse build can feed them stored tables.
"""
