"""podium: marketplace analytics and bulk changes as Spark DataFrame jobs.

Clients buy photo packages from photographers who enrol in sports events.
The library computes revenue and activity figures, open-event matches,
purchase histories, delivery worklists and photo catalogues for every account
at once, and applies validated bulk changes with cascading deletes and
data-quality checks.

Layout:
    sources    declared schemas, typed table loading and writing
    functions  column expressions for the shop's text, number and label rules
    operators  DataFrame operators: catalog, views, metrics, changes, quality
    plans      jobs over a store folder: reports, maintenance, SQL functions
    streaming  incremental ingestion of the request logs
"""

from podium.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
