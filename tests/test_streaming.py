"""Streaming jobs give the same final result however the feed is batched or restarted."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartwright import jobs
from cartwright.sources.tables import read_table
from cartwright.streaming import carts as cart_stream
from cartwright.streaming import lapses
from cartwright.streaming.runner import landing_stream
from tests.conftest import normalize, sf_dir


def _land(folder: str, table: str, scale: str, pieces: int) -> list[str]:
    """Split a landed table into ``pieces`` files in landing order (fetched_at)."""
    data = pq.read_table(f"{sf_dir(scale)}/{table}.parquet")
    order = data.sort_by([("fetched_at", "ascending")])
    size = -(-order.num_rows // pieces)
    files = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(order.slice(i * size, size), path)
        os.utime(path, (1_600_000_000 + i,) * 2)  # streams take files in this order
        files.append(path)
    return files


def _stream(spark, folder, table, scale):
    schema = read_table(spark, sf_dir(scale), table).schema
    return landing_stream(spark, folder, schema, "part-*.parquet", files_per_batch=1)


CASES = {
    "dedup": (cart_stream.dedup_carts, cart_stream.read_ingested),
    "ingest": (cart_stream.ingest_carts, cart_stream.read_ingested),
    "hourly": (cart_stream.hourly_cart_counts, cart_stream.read_hourly),
    "lapses": (lapses.lapsed_customers, lapses.read_alerts),
    "units": (cart_stream.running_product_units, cart_stream.read_product_units),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_restart_and_batching_do_not_change_results(spark, case):
    start, read = CASES[case]
    scale = "odd"
    whole_in, whole_out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(whole_in, "carts", scale, 1)
    start(_stream(spark, whole_in, "carts", scale), whole_out)
    expected = normalize(read(spark, whole_out).collect())

    staged, landing, out = tempfile.mkdtemp(), tempfile.mkdtemp(), tempfile.mkdtemp()
    files = _land(staged, "carts", scale, 6)
    for path in files[:3]:
        shutil.copy2(path, landing)
    start(_stream(spark, landing, "carts", scale), out)
    for path in files[3:]:
        shutil.copy2(path, landing)
    start(_stream(spark, landing, "carts", scale), out)
    assert normalize(read(spark, out).collect()) == expected
    start(_stream(spark, landing, "carts", scale), out)
    assert normalize(read(spark, out).collect()) == expected


def test_quality_monitor_counts_every_arrival(spark):
    scale = "odd"
    landing, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(landing, "carts", scale, 4)
    users = read_table(spark, sf_dir(scale), "users")
    products = read_table(spark, sf_dir(scale), "products")
    cart_stream.quality_monitor(_stream(spark, landing, "carts", scale), users, products, out)
    rows = cart_stream.read_quality(spark, out).collect()
    assert sum(r.rows for r in rows) == pq.read_table(f"{sf_dir(scale)}/carts.parquet").num_rows


FOLDER_JOBS = [
    jobs.stream_cart_ingest,
    jobs.stream_carts_after_price_delivery,
    jobs.stream_dedup_carts,
    jobs.stream_hourly_cart_counts,
    jobs.stream_lapsed_customers,
    jobs.stream_payload_ingest,
    jobs.stream_quality_monitor,
    jobs.stream_running_product_units,
]


@pytest.fixture(scope="module")
def landed_both_ways():
    """The same made-up tables as single files and as folders of two files."""
    def at(day: int) -> datetime:
        return datetime(2020, 1, 1) + timedelta(days=day)

    line = pa.struct([("productId", pa.int64()), ("quantity", pa.int64())])
    cart = pa.schema([("id", pa.int64()), ("userId", pa.int64()), ("date", pa.string()), ("products", pa.list_(line)),
                      ("__v", pa.int64()), ("fetched_at", pa.timestamp("us"))])
    price = '{"id": %d, "title": "Cup", "price": 2.5, "category": "home"}'
    tables = {
        "carts": pa.Table.from_pylist([
            {"id": n, "userId": n % 3, "date": at(40 * n).isoformat() + "Z", "products": [{"productId": n % 2, "quantity": 2}],
             "__v": 0, "fetched_at": at(40 * n)} for n in range(8)], cart),
        "payload_lines": pa.table({
            "line_id": range(8), "source": ["products"] * 8, "fetched_at": pa.array([at(40 * n) for n in range(8)], pa.timestamp("us")),
            "body": [price % (n % 2) for n in range(8)]}),
        "users": pa.table({"id": [0, 1]}),
        "products": pa.table({"id": [0, 5]}),
    }
    files, folders = tempfile.mkdtemp(), tempfile.mkdtemp()
    for name, table in tables.items():
        pq.write_table(table, f"{files}/{name}.parquet")
        os.mkdir(f"{folders}/{name}.parquet")
        half = table.num_rows // 2
        for number, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, f"{folders}/{name}.parquet/part-{number}.parquet")
    return files, folders


@pytest.mark.parametrize("job", FOLDER_JOBS, ids=lambda job: job.__name__)
def test_tables_can_be_files_or_folders(spark, landed_both_ways, job):
    from_files, from_folders = (normalize(job(spark, path).collect()) for path in landed_both_ways)
    assert from_files and from_folders == from_files
