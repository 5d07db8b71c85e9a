"""quire: book sales and royalty analytics on Apache Spark.

The library turns a publisher's raw sales sources (print distributor
reports, e-book royalty workbooks, a books-in-print catalog, direct sales,
an author sheet and exchange rates) into typed Spark tables and management
reports: title and product-line performance, year pivots, distribution
statistics, author royalty statements and a revenue run-rate dashboard.

Every operator is a plain ``DataFrame -> DataFrame`` function with explicit
parameters, so Catalyst sees one declarative plan per report.
"""

__version__ = "0.1.0"
