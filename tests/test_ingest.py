"""Ingest and load: flattening, cleaning, staged CSV, typed loads, payloads, interchange, merge."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartwright import jobs
from cartwright.operators.clean import clean_dataset, standardize_columns
from cartwright.operators.flatten import flatten_records
from cartwright.operators.merge import merge_by_id
from cartwright.plans import ingest, quality
from cartwright.schemas import TABLES
from cartwright.sources import staged
from tests.conftest import sf_dir

LOAD_TIME = datetime(2024, 1, 1, 6, 0, 0)


def _csv_fields(text: str) -> list:
    """Reference splitter for the bulk load's CSV dialect, written out by hand."""
    fields, i, n = [], 0, len(text)
    while True:
        j = i
        while j < n and text[j] in " \t":
            j += 1
        if j < n and text[j] == '"':
            k, buf = j + 1, []
            while k < n:
                if text[k] == '"':
                    if k + 1 < n and text[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    k += 1
                    break
                buf.append(text[k])
                k += 1
            value = "".join(buf)
            while k < n and text[k] != ",":
                k += 1
        else:
            k = j
            while k < n and text[k] != ",":
                k += 1
            value = text[j:k].rstrip(" \t")
        fields.append(None if value in ("NULL", "null", "None", "") else value)
        if k >= n:
            return fields
        i = k + 1


def test_flatten_opens_structs_at_any_depth(spark):
    df = spark.createDataFrame([(1, ((2,),), [1, 2])], "id long, a struct<b: struct<c: long>>, xs array<long>")
    flat = flatten_records(df)
    assert sorted(flat.columns) == ["a_b_c", "id", "xs"]
    assert flat.collect()[0].asDict() == {"id": 1, "xs": [1, 2], "a_b_c": 2}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flatten_users_keeps_every_row_with_structs_opened(spark, scale):
    rows = pq.read_table(f"{sf_dir(scale)}/users.parquet").to_pylist()

    def opened(u):
        a, g, nm = u["address"] or {}, (u["address"] or {}).get("geolocation") or {}, u["name"] or {}
        return (u["id"], u["email"], u["username"], u["password"], u["phone"], u["__v"], g.get("lat"), g.get("long"),
                a.get("city"), a.get("street"), a.get("number"), a.get("zipcode"), nm.get("firstname"),
                nm.get("lastname"))
    out = jobs.flatten_users(spark, sf_dir(scale))
    assert out.columns == [
        "id", "email", "username", "password", "phone", "__v", "address_geolocation_lat",
        "address_geolocation_long", "address_city", "address_street", "address_number", "address_zipcode",
        "name_firstname", "name_lastname"]
    assert Counter(tuple(r) for r in out.collect()) == Counter(opened(u) for u in rows)


def test_standard_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["  Unit Price ($) ", "userId", "rating.rate", "__v"])
    assert standardize_columns(df).columns == ["unit_price_", "userid", "ratingrate", "__v"]
    with pytest.raises(ValueError):
        standardize_columns(spark.createDataFrame([(1, 2)], ["a.b", "ab"]))


def test_cleaning_drops_exact_repeats_and_empty_rows_only(spark):
    df = spark.createDataFrame([(1, 2.0), (1, 2.0), (1, 3.0), (None, None), (None, 5.0)], "id long, price double")
    out = clean_dataset(df)
    assert Counter(tuple(r) for r in out.collect()) == Counter([(1, 2.0), (1, 3.0), (None, 5.0)])
    again = clean_dataset(out)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in out.collect())


def test_clean_datasets_counts(spark):
    stats = {r.dataset: r for r in jobs.clean_datasets(spark, sf_dir("odd")).collect()}
    for name in ("products", "users", "carts"):
        rows = pq.read_table(f"{sf_dir('odd')}/{name}.parquet").to_pylist()
        distinct = {json.dumps(r, sort_keys=True, default=str) for r in rows}
        s = stats[name]
        assert s.rows_in == len(rows)
        assert s.repeats_removed == len(rows) - len(distinct)
        assert s.rows_out == s.rows_in - s.repeats_removed - s.empty_removed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_staged_csv_matches_reference_splitter(spark, scale):
    records = pq.read_table(f"{sf_dir(scale)}/staged_records.parquet").to_pylist()
    widths = {r["file"]: len(_csv_fields(r["record"].decode("utf-8", "replace")))
              for r in records if r["record_no"] == 0}
    expected = []
    for r in records:
        if r["record_no"] == 0:
            continue
        fields = _csv_fields(r["record"].decode("utf-8", "replace"))
        width = widths[r["file"]]
        fields = (fields + [None] * width)[:width]
        expected += [(r["file"], r["record_no"], i + 1, v) for i, v in enumerate(fields)]
    actual = [tuple(r) for r in jobs.scan_staged_csv(spark, sf_dir(scale)).collect()]
    assert Counter(actual) == Counter(expected)


def test_staged_dialect_cases(spark):
    # Made-up staged records covering quoting, trimming, null tokens and field counts.
    header = b"a,b,c"
    rows = [
        (1, "t_clean/x.csv", 0, header),
        (2, "t_clean/x.csv", 1, b'"a ""q"", b",  x  ,"  sp  "'),
        (3, "t_clean/x.csv", 2, b'"line\nbreak",NULL,""'),
        (4, "t_clean/x.csv", 3, b"only"),
        (5, "t_clean/x.csv", 4, b"1,2,3,4,5"),
        (6, "t_clean/x.csv", 5, b"\xffbad,None,null"),
    ]
    df = spark.createDataFrame(rows, "record_id long, file string, record_no long, record binary")
    got = {(r.record_no, r.position): r.value for r in staged.scan_staged_csv(df).collect()}
    assert got[(1, 1)] == 'a "q", b' and got[(1, 2)] == "x" and got[(1, 3)] == "  sp  "
    assert got[(2, 1)] == "line\nbreak" and got[(2, 2)] is None and got[(2, 3)] is None
    assert got[(3, 1)] == "only" and got[(3, 2)] is None and got[(3, 3)] is None
    assert [got[(4, i)] for i in (1, 2, 3)] == ["1", "2", "3"] and (4, 4) not in got
    assert got[(5, 1)] == "�bad" and got[(5, 2)] is None and got[(5, 3)] is None


def _load(spark, table, records):
    cols = TABLES[table].names
    df = spark.createDataFrame(
        [("f", i + 1, *r) for i, r in enumerate(records)],
        ", ".join(["file string", "record_no long"] + [f"`{c}` string" for c in cols]))
    return {r.record_no: r for r in ingest.load_table(df, TABLES[table], LOAD_TIME).collect()}


def test_typed_load_products_accepts_and_rejects(spark):
    long_title = "x" * 501
    got = _load(spark, "products", [
        ("1", "Bag", "1.005", None, "bags", None, "4.5", "3.0"),
        ("2", "Bag", "abc", None, None, None, None, None),
        ("3", "Bag", None, None, None, None, None, None),
        ("4", "Bag", "5", None, None, None, "10.0", None),
        ("5", long_title, "5", None, None, None, None, None),
        ("6", "Bag", "100000000", None, None, None, None, None),
    ])
    assert got[1].accepted and got[1].price == Decimal("1.01") and got[1].rating_count == 3
    assert got[1].created_at == LOAD_TIME and got[1].reasons == []
    for n in (2, 3, 4, 5, 6):
        assert not got[n].accepted and got[n].reasons and got[n].id is None and got[n].created_at is None


def test_typed_load_carts_dates_and_lines(spark):
    got = _load(spark, "carts", [
        ("1", "7", "2020-03-02T23:00:00-05:00", "[{'productId': 1, 'quantity': 4}]", "0"),
        ("2", "7", "2020-03-02 23:00:00.000Z", "[]", None),
        ("3", "7", "yesterday", "[]", "0"),
        ("4", "7", "2020-03-02T23:00:00Z", "{'productId': 1, 'quantity': 4}", "0"),
        ("5", "7", "2020-03-02T23:00:00Z", "[1, 2]", "0"),
        ("6", "7", "2020-03-02T23:00:00Z", "[{'productId': None, 'quantity': 4}]", "0"),
        ("7", "99999", "2020-03-02T23:00:00Z", '[{"productId": 2, "quantity": 1}]', "0"),
    ])
    assert got[1].accepted and got[1].date == datetime(2020, 3, 2, 23, 0, 0)
    assert [tuple(x) for x in got[1].products] == [(1, 4)]
    assert got[2].accepted and got[2].products == [] and got[2]["__v"] is None
    assert got[7].accepted
    for n in (3, 4, 5, 6):
        assert not got[n].accepted


@pytest.mark.parametrize("name", ["products", "users", "carts"])
def test_staged_load_partitions_every_record(spark, name):
    records = pq.read_table(f"{sf_dir('odd')}/staged_records.parquet").to_pylist()
    data = [r for r in records if r["file"].startswith(f"{name}_clean/") and r["record_no"] > 0]
    loaded = ingest.staged_load(spark.read.parquet(f"{sf_dir('odd')}/staged_records.parquet"), TABLES[name], LOAD_TIME)
    counts = loaded.agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")).first()
    assert counts.a + counts.r == len(data) and counts.a > 0 and counts.r > 0


def _status(body: str, source: str) -> tuple[str, int | None]:
    """Reference outcome of one payload line using Python's strict JSON parser."""
    schema = {
        "products": {"id": int, "title": str, "price": (int, float), "description": str, "category": str,
                     "image": str, "rating": {"rate": (int, float), "count": int}},
        "users": {"id": int, "email": str, "username": str, "password": str, "phone": str, "__v": int,
                  "address": {"geolocation": {"lat": str, "long": str}, "city": str, "street": str,
                              "number": int, "zipcode": str},
                  "name": {"firstname": str, "lastname": str}},
        "carts": {"id": int, "userId": int, "date": str, "products": [{"productId": int, "quantity": int}],
                  "__v": int},
    }[source]
    try:
        value = json.loads(body.strip())
    except ValueError:
        return "malformed", None
    if not isinstance(value, dict):
        return "malformed", None

    def fits(v, t):
        if v is None:
            return True
        if isinstance(t, dict):
            return isinstance(v, dict) and all(fits(v.get(k), s) for k, s in t.items())
        if isinstance(t, list):
            return isinstance(v, list) and all(isinstance(e, dict) and fits(e, t[0]) or e is None for e in v)
        if t is int or t == (int, float):
            return isinstance(v, t) and not isinstance(v, bool)
        return isinstance(v, t)
    ok = all(fits(value.get(k), t) for k, t in schema.items())
    record_id = value.get("id") if isinstance(value.get("id"), int) else None
    return ("parsed" if ok else "partial"), record_id


def test_field_drift_counts(spark):
    expected_keys = {
        "products": ["id", "title", "price", "description", "category", "image", "rating"],
        "users": ["id", "email", "username", "password", "phone", "__v", "address", "name"],
        "carts": ["id", "userId", "date", "products", "__v"],
    }
    counts = Counter()
    for r in pq.read_table(f"{sf_dir('sf0.01')}/payload_lines.parquet").to_pylist():
        try:
            value = json.loads(r["body"].strip())
        except ValueError:
            continue
        if not isinstance(value, dict):
            continue
        for key in set(value) - set(expected_keys[r["source"]]):
            counts[(r["source"], key, "unexpected")] += 1
        for key in set(expected_keys[r["source"]]) - set(value):
            counts[(r["source"], key, "missing")] += 1
    actual = {(r.source, r.key, r.kind): r.lines for r in jobs.payload_field_drift(spark, sf_dir("sf0.01")).collect()}
    assert actual == dict(counts)


def test_csv_interchange_round_trip(spark):
    rows = pq.read_table(f"{sf_dir('odd')}/carts.parquet").to_pylist()
    back = jobs.csv_interchange(spark, sf_dir("odd")).collect()

    def key(r):
        return (r["id"], r["userId"], r["date"], json.dumps(r["products"]), r["__v"], r["fetched_at"])
    got = Counter((r.id, r.userId, r.date,
                   json.dumps(None if r.products_json is None else json.loads(r.products_json)), r["__v"], r.fetched_at)
                  for r in back)
    assert got == Counter(key(r) for r in rows)


def test_written_csv_keeps_every_text(spark, scratch_dir):
    from cartwright.sources.staged import read_csv, read_raw_csv, write_csv

    # Made-up texts that CSV could confuse.
    texts = [None, "", " ", " a ", "null", "NULL", "\\N", '"', 'a"b', "a,b", "a\nb", "a\r\nb", "\r", "\\", "é"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)] + [(None, None, None)],
                               "id long, a string, b string")
    path = f"{scratch_dir}/texts"
    assert write_csv(df, path) == len(texts) + 1
    want = Counter(map(tuple, df.collect()))
    assert Counter(map(tuple, read_csv(spark, path, df.schema).collect())) == want
    raw = Counter((None if r.id is None else int(r.id), r.a, r.b) for r in read_raw_csv(spark, path).collect())
    assert raw == want


def test_merge_is_batch_independent(spark):
    carts = spark.read.parquet(f"{sf_dir('odd')}/carts.parquet")
    whole = merge_by_id(None, carts)
    halves = merge_by_id(merge_by_id(None, carts.where("month(fetched_at) <= 6")), carts.where("month(fetched_at) > 6"))
    twice = merge_by_id(halves, carts.where("month(fetched_at) > 6"))

    def as_set(df):
        return {(r.id, r.fetched_at, r["__v"]) for r in df.collect()}
    assert as_set(whole) == as_set(halves) == as_set(twice)
    best = {}
    for r in pq.read_table(f"{sf_dir('odd')}/carts.parquet").to_pylist():
        rank = (r["fetched_at"], -1 if r["__v"] is None else r["__v"])
        if r["id"] not in best or rank > best[r["id"]]:
            best[r["id"]] = rank
    assert {(i, f, v) for i, f, v in as_set(whole)} == {(i, f, None if v == -1 else v) for i, (f, v) in best.items()}


def test_defaults_fill_columns_left_out_of_a_load(spark):
    cols = [c for c in TABLES["carts"].names if c != "__v"]
    df = spark.createDataFrame([("f", 1, "1", "7", "2020-01-01T00:00:00Z", "[]")],
                               ", ".join(["file string", "record_no long"] + [f"`{c}` string" for c in cols]))
    row = ingest.load_table(df, TABLES["carts"], LOAD_TIME).collect()[0]
    assert row.accepted and row["__v"] == 0 and row.created_at == LOAD_TIME


def test_line_lists_may_have_further_text_fields(spark):
    texts = {
        "[{'productId': 1, 'quantity': 4, 'min_quantity': '2'}]": [(1, 4)],
        '[{"productId": 1, "quantity": 4, "superproductId": "7"}]': [(1, 4)],
        "[{'productId': 1, 'quantity': '4'}]": None, "[{'productId': '1', 'quantity': 4}]": None}
    carts = spark.createDataFrame([("f", i, str(i), "1", "2020-01-01T00:00:00Z", text, "0") for i, text in enumerate(texts)],
                                  "file string, record_no long, id string, userid string, date string, products string, __v string")
    got = ingest.load_table(carts, TABLES["carts"], LOAD_TIME).orderBy("record_no").collect()
    assert [r.products and [tuple(line) for line in r.products] for r in got] == list(texts.values())


def test_loads_stamp_the_time_of_the_run_or_a_given_one(spark):
    before = ingest.load_time()
    stamps = {r.created_at for r in jobs.load_carts(spark, sf_dir("sf0.001")).where("accepted").collect()}
    assert len(stamps) == 1 and before <= stamps.pop() <= before + timedelta(hours=1)
    given = jobs.load_summary(spark, sf_dir("sf0.001"), LOAD_TIME).collect()
    assert {(r.first_loaded, r.last_loaded) for r in given} == {(LOAD_TIME, LOAD_TIME)}


def test_load_summary_and_key_audit_of_a_small_shop(spark):
    later = LOAD_TIME + timedelta(hours=2)
    products = spark.createDataFrame([(1, LOAD_TIME), (2, later), (2, later), (None, later)], "id long, created_at timestamp_ntz")
    users = spark.createDataFrame(
        [(1, "a@x", "ann", LOAD_TIME), (2, "a@x", "Ann", LOAD_TIME), (3, "A@x", "ann", LOAD_TIME), (3, None, None, LOAD_TIME)],
        "id long, email string, username string, created_at timestamp_ntz")
    carts = spark.createDataFrame([(1, 1), (2, 8), (3, 8), (3, 9), (4, None)], "id long, userid long").withColumn(
        "created_at", F.lit(None).cast("timestamp_ntz"))
    assert [tuple(r) for r in quality.load_summary(products, users, carts.limit(0)).collect()] == [
        ("PRODUCTS", 4, LOAD_TIME, later), ("USERS", 4, LOAD_TIME, LOAD_TIME), ("CARTS", 0, None, None)]
    assert sorted(map(tuple, quality.audit_keys(products, users, carts).collect())) == [
        ("carts", "id", "3", 2), ("carts", "userid", "8", 2), ("carts", "userid", "9", 1), ("products", "id", "2", 2),
        ("users", "email", "a@x", 2), ("users", "id", "3", 2), ("users", "username", "ann", 2)]


def test_long_csv_is_split_into_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "notes")
    df = spark.createDataFrame([(n, f"first\nsecond {n}") for n in range(10)], "id long, note string").coalesce(1)
    assert staged.write_csv(df, path, file_rows=3) == 10
    back = staged.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert max(back.groupBy(F.input_file_name()).count().toPandas()["count"]) == 3
