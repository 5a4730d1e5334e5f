"""Web archives: pages written as WARC records and read back in one sequential pass.

Each record is a gzip member of its own.  A page whose content was already stored
becomes a *revisit* record, which refers to the page that holds the content.

Tasks write archives straight to a shared folder under names that no other
attempt uses, and report them in a manifest.  Only archives in the manifest are
read, so one that a lost or repeated task left behind does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.runtime import saved_table, shared_path

# An archive is closed once it holds this many bytes.
ARCHIVE_BYTES = 256 << 20
_READ_BYTES = 256 << 10
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_ID = "<urn:page:{}>"


class Record(NamedTuple):
    """One record as read; ``intact`` tells whether its content fits the stored digests."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes
    intact: bool


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_lines(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def encode_record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """A gzip member with the page's response, or with a revisit of ``refers_to`` where that is given."""
    http = _header_lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _RECORD_ID.format(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": _RECORD_ID.format(refers_to) if revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_header_lines("WARC/1.1", head)) + packer.compress(block + b"\r\n\r\n") + packer.flush()


class _Members:
    """Reads a stream of gzip members, inflating no more than is asked for."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed, self.plain, self.member = stream, b"", bytearray(), None

    def next_member(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        if self.member is not None and (self.plain or self._inflate()):
            raise ValueError("a record is longer than its Content-Length says")
        self.packed = self.packed or self.stream.read(_READ_BYTES)
        self.member = zlib.decompressobj(31)
        return bool(self.packed)

    def _inflate(self) -> bool:
        """Inflate a little more; false at the end of the member."""
        while not self.member.eof:
            self.packed = self.packed or self.stream.read(_READ_BYTES)
            if not self.packed:
                raise ValueError("the archive ends inside a record")
            plain = self.member.decompress(self.packed, _READ_BYTES)
            self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if plain:
                self.plain += plain
                return True
        return False

    def head(self) -> tuple[str, dict[str, str]]:
        """The first line and the named fields up to the next empty line."""
        seen = 0
        while (end := self.plain.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(self.plain)
            if not self._inflate():
                raise ValueError("a record ends inside its header")
        first, *lines = self.plain[:end].decode("utf-8", "replace").split("\r\n")
        del self.plain[: end + 4]
        return first, {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def take(self, size: int) -> bytes:
        while len(self.plain) < size:
            if not self._inflate():
                raise ValueError("a record is shorter than its Content-Length says")
        data = bytes(self.plain[:size])
        del self.plain[:size]
        return data


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order; only one is in memory at a time.

    A record whose digests don't fit its content comes with ``intact`` false.
    Broken framing raises ``ValueError``.
    """
    members = _Members(stream)
    while members.next_member():
        version, headers = members.head()
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        block = members.take(int(headers["content-length"]))
        if members.take(4) != b"\r\n\r\n":
            raise ValueError("a record doesn't end where its Content-Length says")
        http, _, payload = block.partition(b"\r\n\r\n")
        fields = (line.partition(":") for line in http.decode("utf-8", "replace").split("\r\n")[1:])
        checked = {"warc-block-digest": block} | ({"warc-payload-digest": payload} if headers["warc-type"] == "response" else {})
        intact = all(headers.get(name) in (None, f"sha1:{sha1_base32(data)}") for name, data in checked.items())
        yield Record(headers, {name.lower(): value.strip() for name, _, value in fields}, payload, intact)


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per page to a new shared folder and return its manifest: ``folder, archive, records``.

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, the one
    with the largest ``page_id`` stores it and the others revisit it.  Null
    content counts as empty; a null ``page_id`` never stores content that another
    page has.  Repeated rows are written each, and an empty table gives an empty
    manifest.
    """
    folder = shared_path(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = _open_folder(folder)
        store.create_dir(top, recursive=True)
        out, name, records = None, "", 0
        for batch in batches:
            for page_id, url, html, holder in zip(batch["page_id"], batch["url"], batch["html"], batch["holder"], strict=True):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{top}/{name}", compression=None)
                out.write(encode_record(page_id, url, html.encode(), holder if holder != page_id else None, date))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"folder": [folder], "archive": [name], "records": [records]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"folder": [folder], "archive": [name], "records": [records]})

    # As text, a missing id stays apart from every number in pandas.
    content = pages.select(F.col("page_id").cast("string"), "url", F.coalesce("html", F.lit("")).alias("html"), F.col("page_id").alias("id"))
    content = content.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    shared = content.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
    shared = shared.agg(F.max("id").cast("string").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder")
    # Saved, so that Spark can split the pages of very frequent content on joining.
    shared = saved_table(shared, "shared-content")
    rows = content.join(shared, "digest", "left").select("page_id", "url", "html", "holder")
    return saved_table(rows.mapInPandas(write, "folder string, archive string, records long"), "archive-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """The records of all archives in a manifest.

    ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload,
    intact``: size and digest are those of the full content, also for revisits,
    whose own payload is empty.
    """

    def page(urn: str | None) -> str | None:
        found = urn and re.fullmatch(r"<urn:page:(-?\d+)>", urn)
        return found[1] if found else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder, archive in zip(batch["folder"], batch["archive"], strict=True):
                store, top = _open_folder(folder)
                with store.open_input_stream(f"{top}/{archive}", compression=None) as stream:
                    rows, held = [], 0
                    for headers, http, payload, intact in read_records(stream):
                        ids = page(headers.get("warc-record-id")), page(headers.get("warc-refers-to"))
                        digest = headers["warc-payload-digest"].removeprefix("sha1:")
                        size = int(http["content-length"])
                        rows.append((ids[0], headers.get("warc-target-uri"), headers["warc-type"], ids[1], size, digest, payload, intact))
                        held += len(payload) + 500
                        if held > 4 << 20:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=columns)

    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "intact"]
    # As many tasks as archives: by their few manifest rows, Spark would merge them all into one.
    found = manifest.repartition(max(1, manifest.count())).mapInPandas(
        read,
        "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, "
        "payload binary, intact boolean",
    )
    return found.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})
