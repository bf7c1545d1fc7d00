"""S3-compatible object storage for the lake. Requires the hadoop-aws jar."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillhouse.sources.filesystem import configure_storage
from tillhouse.sources.lake import Lake

# Maps each `ObjectStore` field to its environment variable.
_ENV_VARS = {
    "endpoint": "TILLHOUSE_S3_ENDPOINT",
    "access_key": "TILLHOUSE_S3_ACCESS_KEY",
    "secret_key": "TILLHOUSE_S3_SECRET_KEY",
    "path_style": "TILLHOUSE_S3_PATH_STYLE",
    "bronze_bucket": "TILLHOUSE_BRONZE_BUCKET",
    "silver_bucket": "TILLHOUSE_SILVER_BUCKET",
    "marts_bucket": "TILLHOUSE_MARTS_BUCKET",
}


@dataclass(frozen=True)
class ObjectStore:
    """An S3 endpoint with one bucket per layer.

    There are no default credentials: without keys, the connector falls back to the host's
    credentials or IAM role. TLS is used unless the endpoint starts with http://.
    """

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: str = "true"
    bronze_bucket: str = "raw"
    silver_bucket: str = "silver"
    marts_bucket: str = "marts"

    def __post_init__(self) -> None:
        if (self.access_key is None) != (self.secret_key is None):
            raise ValueError("give both the access key and the secret key, or neither")
        if self.path_style not in ("true", "false"):
            raise ValueError(
                f"path-style access must be true or false, not {self.path_style!r}"
            )

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> ObjectStore | None:
        """Build a store from environment variables, or return None if no endpoint is set."""
        kwargs = {
            name: environment[key]
            for name, key in _ENV_VARS.items()
            if environment.get(key)
        }
        return cls(**kwargs) if "endpoint" in kwargs else None

    @property
    def buckets(self) -> tuple[str, str, str]:
        return self.bronze_bucket, self.silver_bucket, self.marts_bucket

    def hadoop_settings(self) -> dict[str, str]:
        """Return per-bucket S3A settings, which do not affect other buckets."""
        settings = {
            "endpoint": self.endpoint,
            "path.style.access": self.path_style,
            "connection.ssl.enabled": (
                "false" if self.endpoint.startswith("http://") else "true"
            ),
        }
        if self.access_key is not None:
            settings |= {"access.key": self.access_key, "secret.key": self.secret_key}
        return {
            f"fs.s3a.bucket.{bucket}.{key}": value
            for bucket in self.buckets
            for key, value in settings.items()
        }

    def open_lake(self, spark: SparkSession, prefix: str = "") -> Lake:
        """Configure the session for this store and return a lake backed by its buckets."""
        configure_storage(spark, self.hadoop_settings())
        return Lake(
            spark, *(f"s3a://{bucket}/{prefix}".rstrip("/") for bucket in self.buckets)
        )
