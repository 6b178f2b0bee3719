"""screenlake: a PySpark library for cancer-screening recall data.

Five patient feeds (details, demographics, risk factors, detections and risk
scores) land as headered CSV files.  The library loads them into a bronze layer
(in full or incrementally with Structured Streaming), types and enriches them
into silver tables, joins and aggregates those into gold tables, and answers
the recall and monitoring questions built on top of them.

Everything is expressed with DataFrame operations so that Catalyst and
adaptive query execution choose the physical plan.
"""

__version__ = "0.1.0"
