"""Web archives: write pages as WARC records, read them back, and merge their capture index.

Archives are written by Spark's text writer with the record separator of the format, so tasks
commit them like any other output and they can lie in any store. A record whose payload was
archived before becomes a ``revisit`` of the first one.

The capture index is merged externally. Each task that reads archives sorts its captures into a
run; runs are dealt out by ranges of (URL key, time, page), and each range merges its pieces of
all runs with a loser tree. A URL with very many captures spreads over several ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skysentry.session import scratch_path, stored

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n\r\n"
_CAPTURE = (
    "page_id long, url string, url_key string, captured_at string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, record_offset long"
)


def base32_sha1(text: Column) -> Column:
    """SHA-1 of a text's UTF-8 bytes in upper-case base32, as archives write it."""

    def letters(digest: Column) -> Column:
        # 5 hexadecimal digits are 20 bits, which are 4 letters.
        numbers = F.transform(F.sequence(F.lit(0), F.lit(7)), lambda k: F.conv(F.substring(digest, 1 + 5 * k, F.lit(5)), 16, 10).cast("int"))
        bits = F.flatten(F.transform(numbers, lambda n: F.transform(F.sequence(F.lit(15), F.lit(0), F.lit(-5)), lambda shift: F.call_function("shiftright", n, shift).bitwiseAND(31))))
        return F.array_join(F.transform(bits, lambda n: F.substring(F.lit(_BASE32), n + 1, F.lit(1))), "")

    # The digest is bound to a variable, so it is computed once and not once per letter.
    return F.transform(F.array(F.sha1(text.cast("binary"))), letters)[0]


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels reversed, then the path and query, all in lower case."""
    plain = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(www\d*\.)?|#.*$", ""))
    host = F.regexp_extract(plain, r"^[^/?:]*", 0)
    rest = F.regexp_replace(plain, r"^[^/?:]*(:\d+)?", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def with_record_types(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with the size and digest of their payload and what kind of record they become.

    Among pages with equal payloads of at least ``least_bytes`` bytes the one with the smallest
    id is the response and the others revisit it. Pages without capture times are dated by their
    id, a second apart, so that captures of a URL keep the order of the ids.
    """
    payload = F.coalesce("html", F.lit(""))
    if "captured_at" not in pages.columns:
        pages = pages.withColumn("captured_at", F.timestamp_seconds("page_id"))
    captured = F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))).alias("captured_at")
    described = pages.select("page_id", "url", captured, payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    first = described.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    # Only digests with copies need a partner; the others stay out of the join's build side.
    repeated = first.filter("copies > 1").select("payload_digest", "first_id")
    revisits = F.col("first_id") != F.col("page_id")
    return described.join(repeated, "payload_digest", "left").select(
        "page_id", "url", "captured_at", "html", "payload_bytes", "payload_digest",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("first_id")).alias("refers_to"),
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, records_per_file: int = 5000) -> None:
    """Write one WARC record per page below ``path``; a null payload is empty.

    ``pages`` has page_id, url, html and, if known, captured_at (timestamp). A revisit record names the page
    it refers to and carries its payload all the same, so every archive can be read on its own.
    """
    typed = with_record_types(pages, least_bytes)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    clean = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", clean)).otherwise(""),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(F.col("refers_to").isNotNull(), line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\n"),
        "html",
    )
    typed.select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file).text(path, lineSep=_END, compression="gzip")


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, headers and payload of each record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        headers = dict(x.split(": ", 1) for x in archive[at:body].decode().split("\r\n")[1:] if x)
        end = body + int(headers["Content-Length"])
        yield at, headers, archive[body:end]
        at = end + 4


def _read_run(files: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import base64
    import gzip
    import hashlib

    page = lambda name: int(number) if (number := name.removeprefix("<urn:page:").removesuffix(">")) else None
    for batch in files:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            rows = []
            for at, h, payload in records(gzip.decompress(content)):
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if h["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(f"{path}: the payload at {at} does not match its digest")
                refers = h.get("WARC-Refers-To")
                rows.append((page(h["WARC-Record-ID"]), h.get("WARC-Target-URI"), h["WARC-Date"], h["WARC-Type"], page(refers) if refers else None, len(payload), digest, path, at))
            frame = pd.DataFrame(rows, columns=["page_id", "url", "captured_at", "record_type", "refers_to", "payload_bytes", "payload_digest", "archive", "record_offset"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_captures(spark, path: str) -> DataFrame:
    """One row per record of the archives below ``path``, with its digest checked."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    fields = _CAPTURE.replace("url_key string, ", "")
    return files.mapInPandas(_read_run, fields).withColumn("url_key", url_key(F.col("url")))


class LoserTree:
    """Merges sorted runs; each inner node keeps the loser of its match, so one path is replayed per row."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self._runs = runs
        self._heads = [next(run, None) for run in runs]
        self._losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._replay(run)

    def _beats(self, a: int, b: int) -> bool:
        if self._heads[a] is None or self._heads[b] is None:
            return self._heads[b] is None and self._heads[a] is not None
        return self._heads[a] < self._heads[b]

    def _replay(self, winner: int) -> None:
        node = (winner + len(self._runs)) // 2
        while node > 0:
            if self._losers[node] == -1:  # the first to arrive waits for its rival
                self._losers[node] = winner
                return
            if self._beats(self._losers[node], winner):
                winner, self._losers[node] = self._losers[node], winner
            node //= 2
        self._losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self._runs and self._heads[self._losers[0]] is not None:
            run = self._losers[0]
            yield self._heads[run]
            self._heads[run] = next(self._runs[run], None)
            self._replay(run)


def _merge_range(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pieces = [b for b in batches if len(b)]
    if not pieces:
        return
    rows = pd.concat(pieces, ignore_index=True)
    keys = [*zip(rows["url_key"], rows["captured_at"], rows["page_id"].fillna(-1), range(len(rows)), strict=True)]
    # The pieces of the runs arrive one after another; a key below the one before it starts the next piece.
    starts = [0, *(k for k in range(1, len(keys)) if keys[k][:3] < keys[k - 1][:3]), len(keys)]
    order = [key[3] for key in LoserTree([iter(keys[i:j]) for i, j in zip(starts, starts[1:], strict=False)])]
    merged = rows.iloc[order].reset_index(drop=True)
    yield merged.assign(position=merged.index)


def merge_index(captures: DataFrame) -> DataFrame:
    """Captures in one global order of URL key, time and page: by (``range``, ``position``).

    Equal keys keep any order among themselves. An empty input gives an empty index.
    """
    runs = stored(captures.sortWithinPartitions("url_key", "captured_at", "page_id"), "capture-runs")
    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id").withColumn("range", F.spark_partition_id())
    return ranges.mapInPandas(_merge_range, f"range int, position long, {_CAPTURE}")


def archived_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive pages below the checkpoint folder, read the archives back and return their merged index."""
    spark = pages.sparkSession
    path = scratch_path(spark, "archives")
    write_archives(pages, path, least_bytes)
    return merge_index(read_captures(spark, path))
