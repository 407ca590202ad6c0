"""Batch jobs.

Each job takes a SparkSession and the input directory and returns a DataFrame. Jobs that write output also take
``out_dir`` and store their tables there under fixed names; it defaults to a new subdirectory of the shared directory.
"""
