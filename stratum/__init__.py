"""stratum: a PySpark toolkit for a layered (bronze, silver, gold) batch warehouse.

Raw CRM and ERP feeds are loaded into typed bronze tables, cleansed and conformed
into silver tables, and published as a gold star schema of customers, products and
sales. Every rule is a Spark ``Column`` expression and every table step a
``DataFrame -> DataFrame`` function, so the work runs distributed and lets Catalyst
push filters and prune columns down to the Parquet scans.

Packages:

- ``stratum.functions``: column rules (text normalisation, code decoding, dates, measures).
- ``stratum.sources``: declared schemas, feed readers, staged sales conversion and
  the line-level feed-file parser.
- ``stratum.operators``: reusable table operators (dense surrogate keys, version
  end dates, skew-aware joins, quality checks, profiles).
- ``stratum.plans``: the warehouse itself: silver and gold builds, warehouse checks,
  reports, and the load jobs with atomic table replacement and a load log.
- ``stratum.streaming``: Structured Streaming versions of the sales and feed loads.
"""

__version__ = "0.1.0"
