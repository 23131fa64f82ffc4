"""Access to a bucket in an S3-compatible object store."""

from dataclasses import dataclass, field

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from epitally.storage.filesystem import get_hadoop_settings, resolve


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for a single bucket.

    Defaults to Amazon S3 if no `endpoint` is set, and to the cluster's credentials if no key pair
    is set. `tls=False` disables encryption in transit and is intended for private networks.
    """

    bucket: str
    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    tls: bool = True

    def __post_init__(self) -> None:
        if not self.bucket or "/" in self.bucket:
            raise ValueError(f"{self.bucket!r} is not a bucket name")
        if self.endpoint and "://" in self.endpoint:
            raise ValueError(
                "give the endpoint as host or host:port, and choose the scheme by tls"
            )
        if bool(self.access_key) != bool(self.secret_key):
            raise ValueError("give both keys of the key pair, or neither")

    @classmethod
    def from_session(cls, spark: SparkSession) -> "ObjectStore | None":
        """Build a store from the session config, or return None if no bucket is configured.

        Reads bucket, endpoint, access.key, secret.key and tls under `spark.epitally.store.`.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(f"spark.epitally.store.{name}", None)

        if not get_setting("bucket"):
            return None
        setting_names = ("bucket", "endpoint", "access.key", "secret.key")
        return cls(*map(get_setting, setting_names), tls=get_setting("tls") != "false")

    def settings(self) -> dict[str, str]:
        """Return the per-bucket S3A settings, which do not affect other buckets in the session."""
        options = {"connection.ssl.enabled": str(self.tls).lower()}
        if self.endpoint:
            options["endpoint"] = f"{'https' if self.tls else 'http'}://{self.endpoint}"
            options["path.style.access"] = "true"
        if self.access_key:
            options["access.key"] = self.access_key
            options["secret.key"] = self.secret_key
        return {
            f"fs.s3a.bucket.{self.bucket}.{name}": value
            for name, value in options.items()
        }

    def connect(self, spark: SparkSession) -> str:
        """Apply the bucket's S3A settings to `spark` and return the bucket's root path."""
        for name, value in self.settings().items():
            spark.conf.set(name, value)
        return f"s3a://{self.bucket}"


def resolve_bucket_root(
    spark: SparkSession,
    bucket: str,
    endpoint: str | None = None,
    access_key: str | None = None,
    secret_key: str | None = None,
    tls: bool = True,
) -> str:
    """Return the root path of `bucket`, either a bucket name or a directory on any file system."""
    if "/" in bucket and not (endpoint or access_key or secret_key):
        return bucket
    return ObjectStore(bucket, endpoint, access_key, secret_key, tls).connect(spark)


def resolve_arrow_location(
    spark: SparkSession, path: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve an existing path to an Arrow file system and path for direct I/O on executors."""
    scheme, _, rest = resolve(spark, path).partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, key = rest.removeprefix("//").partition("/")
    if scheme in ("s3", "s3a"):
        options = get_arrow_s3_options(spark, authority)
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = arrow_fs.resolve_s3_region(authority)
        return arrow_fs.S3FileSystem(**options), f"{authority}/{key}"
    filesystem, root = arrow_fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return filesystem, f"{root.rstrip('/')}/{key}"


def get_arrow_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Convert the session's S3A settings for a bucket to Arrow `S3FileSystem` arguments."""
    settings = get_hadoop_settings(spark, "fs.s3a.")
    settings |= get_hadoop_settings(spark, f"fs.s3a.bucket.{bucket}.")
    scheme, _, endpoint = settings.get("endpoint", "").rpartition("://")
    tls_enabled = settings.get("connection.ssl.enabled", "true") == "true"
    options = {
        "endpoint_override": endpoint,
        "scheme": scheme or ("https" if tls_enabled else "http"),
        "region": settings.get("endpoint.region"),
        "access_key": settings.get("access.key"),
        "secret_key": settings.get("secret.key"),
        "session_token": settings.get("session.token"),
    }
    return {name: value for name, value in options.items() if value}
