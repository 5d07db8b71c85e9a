"""Structured Streaming jobs: incremental ingest and running revenue totals.

Report files land in a folder as Parquet files of report lines, each file
holding whole report files (every line of a ``source_file`` together). The
jobs read the landing folder as a file stream, so progress lives in a
checkpoint folder and a stopped job resumes where it left off; outputs are
written exactly once.
"""

__all__ = [
]
