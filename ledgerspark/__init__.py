"""A bank ledger warehouse on Spark: extract loading, daily marts, Form 101 and their audits."""

__version__ = "0.1.0"
