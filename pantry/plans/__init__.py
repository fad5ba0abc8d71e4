"""Runnable jobs: each takes a SparkSession and the folder holding the raw feeds.

Jobs read the feeds under their declared schemas, run one report and return
the result as a DataFrame. Jobs whose output is a table (cleaned layers,
ratings, profiles, reports) also write it, as a new snapshot under the
session's workspace, and return what they wrote.
"""
