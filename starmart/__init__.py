"""starmart: a PySpark library that turns a music app's raw JSON activity log and song
catalogue into a star schema (one song-play fact, four dimensions) and reports on it.

Layout:
  functions/  column expressions: text cleaning, type conversion, calendar parts
  sources/    readers for raw files and tables, JSON loaders, the table store
  operators/  DataFrame-to-DataFrame building blocks: staging, star tables, keys, sequences
  plans/      complete jobs and reports over the log and catalogue
  streaming/  Structured Streaming jobs over arriving log files
"""

__version__ = "0.1.0"
