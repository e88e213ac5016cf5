"""File access for executor-side writers and readers.

Python workers cannot use the JVM's Hadoop client, so artifacts are written
through ``pyarrow.fs``, which speaks to local disks, HDFS and object stores.
Writes are staged: bytes go to a temporary name that is moved onto the final
name only when complete, so a reader never sees a partial object and a retried
task simply replaces its own output.

Spark's ``s3a://`` paths are opened with the session's own object-store settings,
which ``session.share_store_settings`` puts into the environment of the Python
workers.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyarrow import fs as pafs

COPY_CHUNK = 8 << 20

# Hadoop's object-store settings and the environment variables that carry them to workers.
STORE_SETTINGS = {
    "fs.s3a.access.key": "AWS_ACCESS_KEY_ID",
    "fs.s3a.secret.key": "AWS_SECRET_ACCESS_KEY",
    "fs.s3a.session.token": "AWS_SESSION_TOKEN",
    "fs.s3a.endpoint": "AWS_ENDPOINT_URL",
    "fs.s3a.endpoint.region": "AWS_REGION",
    "fs.s3a.connection.ssl.enabled": "LEDGERLINE_STORE_TLS",
}


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and path for a URI or a local path."""
    scheme, found, rest = uri.partition("://")
    if found and scheme in ("s3a", "s3n", "s3"):
        return _object_store(), rest
    if found:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def _object_store() -> pafs.FileSystem:
    """The object store of the session's settings; keys not set there come from the host."""
    options = {}
    if os.environ.get("AWS_ACCESS_KEY_ID"):
        options = {"access_key": os.environ["AWS_ACCESS_KEY_ID"],
                   "secret_key": os.environ.get("AWS_SECRET_ACCESS_KEY"),
                   "session_token": os.environ.get("AWS_SESSION_TOKEN")}
    endpoint = os.environ.get("AWS_ENDPOINT_URL")
    if endpoint:
        scheme, found, host = endpoint.rpartition("://")
        tls = os.environ.get("LEDGERLINE_STORE_TLS", "true").lower() != "false"
        options |= {"endpoint_override": host.rstrip("/"),
                    "scheme": scheme if found else "https" if tls else "http"}
    return pafs.S3FileSystem(region=os.environ.get("AWS_REGION") or "us-east-1", **options)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def size_of(uri: str) -> int | None:
    fs, path = resolve(uri)
    info = fs.get_file_info(path)
    return info.size if info.type == pafs.FileType.File else None


def exists(uri: str) -> bool:
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def _listed(uri: str, kind: pafs.FileType) -> list[str]:
    fs, path = resolve(uri)
    if fs.get_file_info(path).type != pafs.FileType.Directory:
        return []
    infos = fs.get_file_info(pafs.FileSelector(path, recursive=False))
    return [join(uri, n) for n in sorted(i.base_name for i in infos if i.type == kind)]


def list_files(uri: str) -> list[str]:
    """Files directly inside folder ``uri``, sorted by name."""
    return _listed(uri, pafs.FileType.File)


def list_folders(uri: str) -> list[str]:
    """Folders directly inside folder ``uri``, sorted by name."""
    return _listed(uri, pafs.FileType.Directory)


def read_bytes(uri: str) -> bytes:
    fs, path = resolve(uri)
    with fs.open_input_stream(path) as f:
        return f.read()


def unique_name(uri: str) -> str:
    """A new name that ends like the object's own."""
    return f".tmp-{uuid.uuid4().hex}-{uri.rstrip('/').rsplit('/', 1)[-1]}"


def _temporary_name(final_uri: str, staging: str | None) -> str:
    name = unique_name(final_uri)
    if staging:
        return join(staging, name)
    return join(final_uri.rsplit("/", 1)[0], name)


def promote(tmp_uri: str, final_uri: str) -> None:
    """Move a finished temporary object onto its final name, replacing it.

    When the two lie on different file systems or disks, the object is first
    copied to a temporary name beside the final one.
    """
    source, tmp = resolve(tmp_uri)
    target, final = resolve(final_uri)
    target.create_dir(final.rsplit("/", 1)[0], recursive=True)
    if source == target:
        try:
            source.move(tmp, final)
            return
        except OSError as error:
            if "cross-device" not in str(error).lower():
                raise
    _, beside = resolve(_temporary_name(final_uri, None))
    pafs.copy_files(tmp, beside, source_filesystem=source, destination_filesystem=target)
    target.move(beside, final)
    source.delete_file(tmp)


def write_chunks(final_uri: str, chunks: Iterable[bytes], staging: str | None = None) -> int:
    """Write ``chunks`` as one object at ``final_uri`` via a temporary name.

    ``staging`` holds the temporary object when given (a folder of this run),
    otherwise it sits beside the final name until it is moved.  Returns the
    number of bytes written.
    """
    tmp_uri = _temporary_name(final_uri, staging)
    fs, tmp = resolve(tmp_uri)
    fs.create_dir(tmp.rsplit("/", 1)[0], recursive=True)
    written = 0
    with fs.open_output_stream(tmp) as out:
        for chunk in chunks:
            if chunk:
                out.write(chunk)
                written += len(chunk)
    promote(tmp_uri, final_uri)
    return written


def stream_file(uri: str) -> Iterable[bytes]:
    """The bytes of ``uri`` in chunks, without loading it whole."""
    fs, path = resolve(uri)
    with fs.open_input_stream(path) as f:
        while True:
            chunk = f.read(COPY_CHUNK)
            if not chunk:
                return
            yield chunk


def remove_run_folder(uri: str) -> None:
    """Delete a staging folder that this run created (never user paths)."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.Directory:
        fs.delete_dir(path)


def remove_object(uri: str) -> None:
    """Delete an object that this run created, if it is there."""
    fs, path = resolve(uri)
    if fs.get_file_info(path).type == pafs.FileType.File:
        fs.delete_file(path)
