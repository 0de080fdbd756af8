"""Options for reading and writing ``s3a://`` URIs.

They are passed with each read or write rather than set on the session, so one job can use several stores.
The cluster must provide Hadoop's S3A connector.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible object store. Omit the access and secret keys to use the cluster's credentials."""

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    max_connections: int | None = None
    timeout_ms: int | None = None
    read_ahead: str | None = None

    def options(self) -> dict[str, str]:
        """Return the S3A options for a Spark reader or writer."""
        settings = {
            "fs.s3a.endpoint": self.endpoint,
            "fs.s3a.access.key": self.access_key,
            "fs.s3a.secret.key": self.secret_key,
            "fs.s3a.connection.maximum": self.max_connections,
            "fs.s3a.connection.timeout": self.timeout_ms,
            "fs.s3a.readahead.range": self.read_ahead,
            # A cached client would keep the settings of whichever read or write came first.
            "fs.s3a.impl.disable.cache": "true",
        }
        return {
            name: str(value) for name, value in settings.items() if value is not None
        }

    def scan_parquet(self, spark: SparkSession, uri: str) -> DataFrame:
        """Read Parquet files from this store. For CSV, pass :meth:`options` to ``scan_csv``."""
        return spark.read.options(**self.options()).parquet(uri)
