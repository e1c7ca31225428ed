"""Run-log jobs, the stream monitor's restart behaviour, catalog upserts and GeoParquet export."""

import glob
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rastergrid.functions import crs, geometry
from rastergrid.operators import catalog, requests
from rastergrid.operators import cells as lookup
from rastergrid.plans import pipeline
from rastergrid.plans import queries as Q
from rastergrid.sources import geoparquet, sinks
from rastergrid.streaming import runlog_status

from .compare import duck
from rastergrid.plans import reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def work_items(spark, root):
    return {(r.request_id, r.chunk_ref, r.year) for r in Q.ingest_work_items(spark, root).collect()}


def test_work_items_match_reference_squares(spark, root):
    con = duck(root)
    sql = reference_sql.load("ingest_resume")
    items_sql = sql[: sql.index("), a AS")] + ") SELECT request_id, chunk_ref, year FROM items"
    want = {tuple(r) for r in con.execute(items_sql).fetchall()}
    assert work_items(spark, root) == want


def test_chunk_grid_squares(spark):
    # Made-up requests for the test.
    df = spark.createDataFrame(
        [(1, "530000,180000,540000,190000", "2024", None, None, "t", None),
         (2, "530000,180000,550000,200000", "2024", 10000, None, "t", None),
         (3, "530500,180500,531500,181000", "2024, 2024,2023", 1000, None, None, "s3://b/p"),
         (4, "535100,185100,535200,185200", "2024", 5000, None, "t", None)],
        "request_id long, bounds string, years string, chunk_size int, resampling string, table_name string, output_path string",
    )
    valid = requests.valid_requests(df)
    got = {}
    for r in requests.chunk_grid(valid).collect():
        got.setdefault(r.request_id, set()).add(r.chunk_ref)
    assert got[1] == {"TQ38"}
    assert got[2] == {"TQ38", "TQ39", "TQ48", "TQ49"}
    assert got[3] == {"TQ3080", "TQ3180"}
    assert got[4] == {"TQ38NE"}
    row = requests.chunk_grid(valid).where("request_id = 1").first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f, row.pixels) == (10.0, 0.0, 530000.0, 0.0, -10.0, 190000.0, 1000)
    items = requests.work_items(valid).where("request_id = 3").collect()
    assert sorted((r.chunk_ref, r.year) for r in items) == [("TQ3080", 2023), ("TQ3080", 2024), ("TQ3180", 2023), ("TQ3180", 2024)]


def test_run_summary_law_and_values(spark, root):
    log = pd.read_parquet(f"{root}/ingest_log.parquet").drop_duplicates("run_id")
    items = work_items(spark, root)
    got = {r.request_id: r for r in Q.ingest_run_summary(spark, root).collect()}
    for rid, r in got.items():
        assert r.done + r.failed + r.running + r.untried == r.items
        mine = [k for k in items if k[0] == rid]
        assert r.items == len(mine)
        a = log[log.request_id == rid]
        assert r.attempts == len(a)
        done = rows = 0
        for k in mine:
            g = a[(a.chunk_ref == k[1]) & (a.year == k[2])]
            if g.status.isin(["succeeded", "no_tiles", "no_data"]).any():
                done += 1
                ok = g[g.status == "succeeded"].sort_values(["started_at", "run_id"])
                if len(ok) and not pd.isna(ok.iloc[-1].rows_written):
                    rows += int(ok.iloc[-1].rows_written)
        assert (r.done, r.rows_written) == (done, rows)


def test_duplicate_work(spark, root):
    v = {r.request_id: r for r in Q.ingest_request_validation(spark, root).collect() if r.valid}
    sub = pd.read_parquet(f"{root}/ingest_requests.parquet").set_index("request_id")["submitted_at"]
    by = {}
    for rid, ref, year in work_items(spark, root):
        by.setdefault((v[rid].destination, ref, year), set()).add(rid)
    want = {k: (len(s), min(s, key=lambda x: (sub[x], x))) for k, s in by.items() if len(s) >= 2 and k[0] is not None}
    got = {(r.destination, r.chunk_ref, r.year): (r.requests, r.first_request) for r in Q.ingest_duplicate_work(spark, root).collect()}
    assert got == want


def _log_schema(spark, root):
    return spark.read.parquet(f"{root}/ingest_log.parquet").schema


def test_stream_restart_matches_batch(spark, root):
    table = pq.read_table(f"{root}/ingest_log.parquet").sort_by("logged_at")
    work = tempfile.mkdtemp(prefix="rg-stream-")
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    bounds = np.linspace(0, table.num_rows, 7).astype(int)
    schema = _log_schema(spark, root)

    def drop(i):
        part = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if part.num_rows:
            pq.write_table(part, f"{src}/part-{i}.parquet")

    for i in range(3):
        drop(i)
    runlog_status.run_status_stream(spark, src, schema, out, ck, max_files_per_trigger=1)
    for i in range(3, 6):
        drop(i)
    # A restart resumes from the checkpoint and sees only the new files.
    got = runlog_status.run_status_stream(spark, src, schema, out, ck, max_files_per_trigger=1)
    want = runlog_status.batch_status(spark.read.parquet(f"{root}/ingest_log.parquet"))
    key = ["window_start", "status"]
    g = sorted(tuple(r) for r in got.select(*key, "attempts", "rows_written", "late").collect())
    w = sorted(tuple(r) for r in want.select(*key, "attempts", "rows_written", "late").collect())
    assert g == w


def test_stream_status_rules(spark, root):
    log = pd.read_parquet(f"{root}/ingest_log.parquet").drop_duplicates("run_id")
    ev = log["finished_at"].fillna(log["started_at"])
    late = log["logged_at"] > ev + pd.Timedelta(hours=6)
    log = log.assign(w=ev.dt.floor("h").dt.tz_localize(None), late=late)
    want = {}
    for (w, status), g in log.groupby(["w", "status"]):
        kept = g[~g.late]
        want[(w.to_pydatetime(), status)] = (len(kept), int(kept.rows_written.fillna(0).sum()), int(g.late.sum()))
    got = {(r.window_start, r.status): (r.attempts, r.rows_written, r.late)
           for r in runlog_status.batch_status(spark.read.parquet(f"{root}/ingest_log.parquet")).collect()}
    assert got == want


def test_catalog_upsert_laws(spark, root):
    stac = spark.read.parquet(f"{root}/stac_items.parquet")
    month = F.date_format("updated", "yyyy-MM")
    months = sorted(r[0] for r in stac.select(month).distinct().collect())
    thirds = [months[i::3] for i in range(3)]
    results = []
    for order in (thirds, thirds[::-1]):
        target = tempfile.mkdtemp(prefix="rg-upsert-") + "/t"
        for ms in order:
            catalog.upsert_batch(spark, target, stac.where(month.isin(ms)))
        catalog.upsert_batch(spark, target, stac.where(month.isin(order[0])))
        results.append(sorted(tuple(r) for r in catalog.read_current(spark, target).collect()))
    assert results[0] == results[1]
    pdf = pd.read_parquet(f"{root}/stac_items.parquet")
    mx = pdf.groupby("id")["updated"].max()
    assert len(results[0]) == len(mx)
    assert {r[0]: r[1] for r in results[0]} == {k: v.to_pydatetime().replace(tzinfo=None) for k, v in mx.items()}


def test_geo_export_round_trip(spark, root):
    cells = spark.read.parquet(f"{root}/cell_embeddings.parquet").limit(200)
    path = tempfile.mkdtemp(prefix="rg-geo-") + "/out"
    manifest = geoparquet.geo_export(cells, path, 4326).collect()
    assert sum(r.rows for r in manifest) == 200
    files = glob.glob(f"{path}/part-*.parquet")
    assert len(files) == len(manifest)
    md = geoparquet.read_geo_metadata(files[0])
    assert md["columns"]["geometry"]["crs"]["id"]["code"] == 4326
    back = geoparquet.geo_import(spark, path)
    assert back.schema["geometry"].metadata["srid"] == 4326
    src = {(r.bng_ref, r.year): bytes(r.geometry) for r in cells.collect()}
    for r in back.collect():
        ring = geometry.parse_wkb(bytes(r.geometry))[0][0]
        orig = geometry.parse_wkb(src[(r.bng_ref, r.year)])[0][0]
        lon, lat = crs.transform_points(orig[0::2], orig[1::2], 27700, 4326)
        assert np.allclose(ring[0::2], lon, atol=1e-9) and np.allclose(ring[1::2], lat, atol=1e-9)
    with pytest.raises(ValueError):
        plain = tempfile.mkdtemp(prefix="rg-plain-") + "/p"
        cells.write.parquet(plain)
        geoparquet.geo_import(spark, plain)


def test_table_sinks(spark, root):
    cells = spark.read.parquet(f"{root}/cell_embeddings.parquet").where("bng_ref IS NOT NULL AND year IS NOT NULL")
    rows = cells.count()
    name = "cells_" + os.path.basename(root).replace(".", "_")
    folder = tempfile.mkdtemp(prefix="rg-sinks-")
    for _ in range(2):
        pipeline.write_cells(cells, table_name=name)
        pipeline.write_cells(cells, output_path=f"{folder}/appended")
    assert spark.table(name).count() == spark.read.parquet(f"{folder}/appended").count() == 2 * rows
    with pytest.raises(ValueError):
        pipeline.write_cells(cells)

    sinks.cluster_rewrite(cells, f"{folder}/clustered", files=4)
    ranges = []
    for f in glob.glob(f"{folder}/clustered/*.parquet"):
        part = pd.read_parquet(f, columns=["year", "bng_ref"])
        keys = list(part.itertuples(index=False, name=None))
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(before[1] < after[0] for before, after in zip(ranges, ranges[1:]))

    ref, year = ranges[0][0][1], ranges[0][0][0]
    found = lookup.cell_lookup(spark.read.parquet(f"{folder}/clustered"), [year], [ref])
    assert found.count() == cells.where((F.col("year") == year) & (F.col("bng_ref") == ref)).count() > 0
