"""Queries bound to the raw feed tables, and whole jobs run from the command line.

``agora.plans.<area>`` modules expose one function per query taking
``(spark, data_dir)``, where ``data_dir`` holds the feed tables as Parquet files.
``agora.plans.jobs`` holds the command-line jobs that read inputs and write text.
"""
