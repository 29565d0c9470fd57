"""tillroll: retail back-office analytics and request processing on Apache Spark.

The package turns a shop's tables (stock, orders, invoices, staff and shopper
accounts, sessions, the audit log) and its raw API request log into reports,
integrity checks, and the table changes the requests imply.  Every job is a
function from DataFrames to DataFrames, so Catalyst plans the whole job and the
same code runs on a laptop or a large cluster.

Layout:

* ``sources``   typed loading of the tables and of the request log, exports.
* ``functions`` column expressions shared by many jobs (strict JSON, text, money).
* ``operators`` reusable relational building blocks (last-per-key, ids, running
  sums, order admission).
* ``plans``     the jobs themselves, grouped by business area.
* ``streaming`` Structured Streaming twins of the live views.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
