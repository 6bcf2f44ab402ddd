"""cellwright: Spark jobs for wide-column entity data and document collections.

The library reshapes raw key/value cells into tables and back, enriches
company records through joins and existence flags, cleans mixed-format dates
and numbers, applies ordered batches of document changes, and runs filtered
and ranked text search.  Every operator is a DataFrame-in, DataFrame-out
function that Spark plans and executes; no table data passes through the Python driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
