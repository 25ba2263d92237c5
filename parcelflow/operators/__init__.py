"""DataFrame operators: record parsing, staging, dimensions, quality and analytics.

Reference SQL (DuckDB dialect) for many of them sits beside the code as
``<name>.sql``; see ``reference_sql``.
"""
