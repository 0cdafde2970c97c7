"""Turning an address and the session's Hadoop settings into a file system that tasks can use.

Python tasks have no Hadoop client. So mounts are resolved beforehand, and the endpoint and credentials
that the session would use are handed to the matching ``pyarrow.fs`` class.
"""

import posixpath
from functools import partial

from pyarrow import fs

from tallymill.errors import UnsupportedFileSystemError
from tallymill.sources.folders import Location

Connector = partial[fs.FileSystem]


def get_connector(location: Location) -> tuple[Connector, str]:
    """Return a picklable way to open the file system behind ``location``, and its path there."""
    missing = []
    while (
        location.is_mounted
        and not location.exists()
        and location.parent is not location
    ):
        missing.append(location.hadoop_path.getName())
        location = location.parent
    path = (
        location.file_system.resolvePath(location.hadoop_path)
        if location.is_mounted
        else location.hadoop_path
    )
    address = path.toUri()
    plain_path = posixpath.join(address.getPath(), *reversed(missing))
    return get_connector_from_parts(
        address.getScheme(), address.getAuthority() or "", plain_path, location.settings
    )


def get_connector_from_parts(
    scheme: str, authority: str, path: str, settings
) -> tuple[Connector, str]:
    """Like ``connector_for``, from the parts of an address that is no mount and a Hadoop configuration."""

    def setting(*keys: str) -> str | None:
        # getPassword also looks into Hadoop's credential providers.
        values = (
            settings.get(key) or "".join(settings.getPassword(key) or ())
            for key in keys
        )
        return next(filter(None, values), None)

    if scheme == "file":
        return partial(fs.LocalFileSystem), path
    if scheme == "hdfs":
        options = dict(settings.getValByRegex(r"^(dfs|hadoop\.security|ipc\.client)\."))
        return (
            partial(fs.HadoopFileSystem, f"hdfs://{authority}", 0, extra_conf=options),
            path,
        )
    if scheme in ("s3", "s3a", "s3n"):
        names = {
            "access_key": "access.key",
            "secret_key": "secret.key",
            "session_token": "session.token",
        }
        names |= {
            "endpoint_override": "endpoint",
            "region": "endpoint.region",
            "role_arn": "assumed.role.arn",
        }
        options = {
            name: setting(f"fs.s3a.bucket.{authority}.{key}", f"fs.s3a.{key}")
            for name, key in names.items()
        }
        protocol = (
            "http" if setting("fs.s3a.connection.ssl.enabled") == "false" else "https"
        )
        return partial(fs.S3FileSystem, scheme=protocol, **options), authority + path
    if scheme in ("abfs", "abfss"):
        container, _, host = authority.partition("@")
        key = setting(f"fs.azure.account.key.{host}", "fs.azure.account.key")
        return (
            partial(fs.AzureFileSystem, host.partition(".")[0], account_key=key),
            container + path,
        )
    if scheme == "gs":
        return (
            partial(fs.GcsFileSystem, project_id=setting("fs.gs.project.id")),
            authority + path,
        )
    raise UnsupportedFileSystemError(
        f"{scheme}://{authority}{path} is not on one file system that tasks can reach."
    )
