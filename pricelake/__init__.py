"""pricelake: price-bar curation, indicators and direction models as Spark DataFrame jobs.

Every operator is a function from DataFrame to DataFrame (usable with ``df.transform``) that
covers all symbols of its input at once.  ``pricelake.plans`` wires operators into the jobs and
reports that read the delivered tables; ``pricelake.streaming`` runs the same logic on streams.
"""

__version__ = "0.1.0"
