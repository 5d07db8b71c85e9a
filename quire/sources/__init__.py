"""Sources: declared schemas, line-table readers and the ingest steps.

Raw report lines arrive as tables of one row per report line (with the file
path and line position kept). The ``ingest_*`` functions turn them into the
typed sales, catalog and rate tables that every report is built on.
"""
