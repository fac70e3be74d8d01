"""Access storage from executor tasks using the same endpoint, region and credentials as Spark."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import SparkSession

from tarnflow.session import register_module_by_value
from tarnflow.sources.filesystem import StorePath

register_module_by_value(__name__)

# Maps Hadoop's fs.s3a settings to PyArrow option names.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


@dataclass(frozen=True)
class Store:
    """A serializable folder URI and connection options that can be sent to executors."""

    uri: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def shares_spark_settings(self) -> bool:
        """Return whether tasks are guaranteed the same access as Spark. Other stores need their own PyArrow config."""
        return urlsplit(self.uri).scheme in ("file", "s3a")

    def open(self) -> tuple[FileSystem, str]:
        """Return a PyArrow filesystem and the folder's path within it."""
        parsed_uri = urlsplit(self.uri)
        if parsed_uri.scheme == "s3a":
            return S3FileSystem(**self.options), unquote(
                parsed_uri.netloc + parsed_uri.path
            )
        return FileSystem.from_uri(self.uri)


def store_at(spark: SparkSession, root: str) -> Store:
    """Create a `Store` for a folder from the session's configuration."""
    folder = StorePath(spark, root)
    parsed_uri = urlsplit(folder.uri())
    return Store(
        folder.uri(),
        (
            s3_options(folder.setting, parsed_uri.netloc)
            if parsed_uri.scheme == "s3a"
            else {}
        ),
    )


def s3_options(get_setting: Callable[[str], str | None], bucket: str) -> dict[str, str]:
    """Convert Hadoop settings for an S3-compatible bucket to PyArrow options. Per-bucket settings take precedence."""

    def resolve_setting(name: str) -> str | None:
        return get_setting(f"fs.s3a.bucket.{bucket}.{name}") or get_setting(
            f"fs.s3a.{name}"
        )

    options = {
        option: resolve_setting(name)
        for name, option in _S3_OPTIONS.items()
        if resolve_setting(name)
    }
    return options | {
        "scheme": (
            "http" if resolve_setting("connection.ssl.enabled") == "false" else "https"
        )
    }
