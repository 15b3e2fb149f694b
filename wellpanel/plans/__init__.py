"""Jobs over the panel. Each job is a function of DataFrames; the ``*_job`` functions take a
Spark session and a folder of Parquet tables and are the runnable entry points."""
