"""Supply-chain security analytics on Apache Spark: package registries, CVE feeds and source repositories."""

__version__ = "0.2.0"
