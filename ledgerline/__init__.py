"""ledgerline: order-revenue and late-order reports on Spark.

The library reads buyers, purchase orders and order lines from Parquet, computes
revenue per order and late orders per priority with the DataFrame API, and
exports the ordered results as CSV, text, Excel workbooks and paginated PDF.
Reports run as batch jobs or on demand from a Structured Streaming feed of JSON
requests that is decoded, routed and answered with one outcome per request.

Subpackages:

- ``sources``: declared table schemas, typed reads and input validation.
- ``functions``: column expressions (discounted price, display text, request
  JSON decoding and encoding).
- ``operators``: filters, joins, aggregations, row numbering at scale,
  pagination and data-quality profiles.
- ``plans``: the reports themselves and the queries built on them.
- ``sinks``: CSV, text, workbook and PDF writers that run on executors, and
  the publisher that stages and promotes finished artifacts.
- ``streaming``: the request stream, its router and the report server.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
