"""placeweave: gazetteer and civic-information data jobs on Spark.

The package turns raw gazetteer files into six linked place tables
(continents, countries, states, counties, cities, postal codes), fetches
civic-information API responses in resumable, rate-limited batches, flattens
those nested responses into one row per public official, and publishes the
results as CSV, JSON lines, database tables, property-graph files and RDF.

Everything is expressed as DataFrame transformations so that Catalyst plans
the joins, aggregations and scans; Python runs only inside the fetch step,
where a task has to talk to a remote service.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
