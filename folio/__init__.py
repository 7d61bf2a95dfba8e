"""folio: a Spark engine for paginated web catalogues.

It turns saved listing and product pages into typed book records with built-in
column expressions, validates each batch, upserts it into a keyed books table,
and answers price, rating and stock questions with saved reports and Spark SQL.
"""

__version__ = "0.1.0"
