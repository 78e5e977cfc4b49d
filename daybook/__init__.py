"""daybook: a Spark engine that turns daily case-report files into a star schema.

Daily CSV files are typed into a bronze layer, cleansed into a silver
layer and loaded into a gold star schema (date and region dimensions plus a
fact table), with integrity checks, profiling, reports and streaming
ingestion.  See the README for the jobs and how to run them.
"""

__version__ = "0.1.0"
