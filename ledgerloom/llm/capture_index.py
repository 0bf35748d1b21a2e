"""A two-level index that maps URLs to record locations in web archives.

Captures are globally sorted by a reversed-host key, so each domain's records are contiguous. Each
sorted shard is stored as independently compressed blocks, alongside a sparse block directory with
one line per block. A lookup binary-searches the shards, then one directory, then one block, so it
reads only a few kilobytes regardless of the archive size.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substr,
    when,
)

from ledgerloom.llm.columns import let, null_to_empty
from ledgerloom.llm.task_files import Rows, create_file, map_rows, open_file

CAPTURES_PER_BLOCK = 1000

CAPTURE_SCHEMA = "key string, file string, offset long, length long"
_CAPTURE_COLUMNS = ("key", "file", "offset", "length")
_SHARD_SCHEMA = "first_key string, last_key string, shard string"
_PROBE_SCHEMA = "shard string, offset long, length long, low string, high string"

# Skips the scheme and user info, then captures host, port, path and query. Matches any string.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column | str) -> Column:
    """The sort key of a URL: ``https://www.Example.com/A?y&x#z`` gives ``com,example)/a?x&y``.

    Case, scheme, user, usual ports, ``www.``, the order of parameters and the fragment make no
    difference. Null is an empty URL, and text that is no URL still gets a key.
    """

    def extract_group(group: int) -> Column:
        return regexp_extract(lower(null_to_empty(url)), _URL_PATTERN, group)

    query = array_join(sort_array(split(extract_group(4), "&")), "&")
    return concat(
        _reverse_host(extract_group(1)),
        regexp_replace(extract_group(2), "^:(80|443)?$", ""),
        lit(")/"),
        substr(extract_group(3), lit(2)),
        let(query, lambda text: when(text == "", "").otherwise(concat(lit("?"), text))),
    )


def write_index(
    captures: DataFrame, folder: str, block_captures: int = CAPTURES_PER_BLOCK
) -> None:
    """Write an index of ``CAPTURE_SCHEMA`` rows to a new folder.

    Spark commits the shard manifest last, so it never references files from failed tasks.
    """
    sorted_df = captures.select(*_CAPTURE_COLUMNS).orderBy("key", "file", "offset")
    write_shard = partial(_write_shard, folder=folder, block_captures=block_captures)
    map_rows(sorted_df, write_shard, _SHARD_SCHEMA).write.parquet(f"{folder}/shards")


def find_urls(urls_df: DataFrame, folder: str) -> DataFrame:
    """Look up captures by the key of each ``url``, returning each matching capture once."""
    keys_df = urls_df.select(url_key("url").alias("low")).distinct()
    return _find_ranges(keys_df.withColumn("high", col("low")), folder)


def find_domains(domains_df: DataFrame, folder: str) -> DataFrame:
    """Return the distinct captures that belong to any ``domain`` or its subdomains."""
    suffixes_df = domains_df.select(
        "domain", explode(lit([")", ",", ":"])).alias("ending")
    )
    prefix = concat(_reverse_host(lower(null_to_empty("domain"))), "ending")
    lower_bounds_df = suffixes_df.select(prefix.alias("low")).distinct()
    ranges_df = lower_bounds_df.withColumn(
        "high", concat("low", lit(_MAX_UNICODE_CHAR))
    )
    return _find_ranges(ranges_df, folder).distinct()


def _reverse_host(host: Column) -> Column:
    return array_join(
        reverse(split(regexp_replace(host, r"^www\.|\.$", ""), r"\.")), ","
    )


def _find_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures in each key range from ``low`` to ``high``, inclusive.

    The shard manifest has one row per task that wrote the index. Probes are repartitioned by block
    before reading because a single key can span many blocks.
    """
    manifest_df = ranges.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{folder}/shards"
    )
    search = partial(
        _generate_probes,
        folder=folder,
        shards=sorted(map(tuple, manifest_df.collect())),
    )
    probes_df = map_rows(ranges.orderBy("low"), search, _PROBE_SCHEMA)
    partitioned_df = probes_df.repartition("shard", "offset").sortWithinPartitions(
        "shard", "offset"
    )
    return map_rows(
        partitioned_df, partial(_read_blocks, folder=folder), CAPTURE_SCHEMA
    )


def _write_shard(captures: Rows, folder: str, block_captures: int) -> Rows:
    entries = map(itemgetter(*_CAPTURE_COLUMNS), captures)
    blocks = iter(lambda: list(islice(entries, block_captures)), [])
    first_block = next(blocks, None)
    if first_block is None:
        return
    shard = uuid4().hex
    with (
        create_file(f"{folder}/{shard}.blocks.gz") as data_file,
        create_file(f"{folder}/{shard}.directory") as directory_file,
    ):
        for block in chain([first_block], blocks):
            compressed = gzip.compress(_to_json_lines(block), 6, mtime=0)
            directory_file.write(
                _to_json_lines(
                    [(block[0][0], block[-1][0], data_file.tell(), len(compressed))]
                )
            )
            data_file.write(compressed)
    yield {"first_key": first_block[0][0], "last_key": block[-1][0], "shard": shard}


def _generate_probes(ranges: Rows, folder: str, shards: Sequence[tuple]) -> Rows:
    @lru_cache(maxsize=2)
    def load_directory(shard: str) -> list[list]:
        with open_file(f"{folder}/{shard}.directory") as file:
            return _from_json_lines(file.read())

    for key_range in ranges:
        for _, _, shard in _find_overlapping_spans(shards, **key_range):
            for _, _, offset, length in _find_overlapping_spans(
                load_directory(shard), **key_range
            ):
                yield {"shard": shard, "offset": offset, "length": length, **key_range}


def _find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted ``(first_key, last_key, ...)`` spans for those overlapping a range."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return spans[start : bisect_right(spans, high, key=itemgetter(0))]


def _read_blocks(probes: Rows, folder: str) -> Rows:
    for shard, shard_probes in groupby(probes, itemgetter("shard")):
        with open_file(f"{folder}/{shard}.blocks.gz") as file:
            for (offset, length), block_probes in groupby(
                shard_probes, itemgetter("offset", "length")
            ):
                entries = _from_json_lines(
                    gzip.decompress(file.read_at(length, offset))
                )
                keys = [entry[0] for entry in entries]
                for low, high in map(itemgetter("low", "high"), block_probes):
                    matches = entries[bisect_left(keys, low) : bisect_right(keys, high)]
                    yield from (
                        dict(zip(_CAPTURE_COLUMNS, entry, strict=True))
                        for entry in matches
                    )


def _to_json_lines(entries: Sequence[Sequence]) -> bytes:
    return "".join(f"{json.dumps(entry)}\n" for entry in entries).encode()


def _from_json_lines(data: bytes) -> list[list]:
    return json.loads(b"[" + b",".join(data.splitlines()) + b"]")
