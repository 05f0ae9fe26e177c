"""A Spark engine for professional-license registries.

It lands differently shaped state license feeds, conforms them to one record,
keys and deduplicates licenses, resolves practitioners, publishes license and
practitioner tables, runs data tests, and answers reporting questions. Every
step is a DataFrame transformation built from Spark's own operators.
"""

__version__ = "0.1.0"
