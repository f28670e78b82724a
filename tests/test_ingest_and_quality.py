"""Feed store laws, request ordinals and quality reports against brute-force pandas versions."""

import tempfile

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowcast import queries as q
from flowcast.operators import quality
from flowcast.sources.feeds import FEEDS, RUNWAYS

TOKENS = {"NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "<NA>"}
SUFFIX = {"tfm_track": "TFM_track_data_set", "tbfm_track": "TBFM_data_set", "runways": "runways_data_set"}


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/odd"


def _daily_pandas(data_dir, table):
    df = pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()
    name = df["member"].str.rsplit("/", n=1).str[-1]
    pat = r"^[^_]+_(\d{4}-\d{2}-\d{2})\." + SUFFIX[table] + r"\.csv$"
    date = pd.to_datetime(name.str.extract(pat)[0], format="%Y-%m-%d", errors="coerce")
    return df[date.notna()]


def _sorted(rows):
    return sorted(tuple(r) for r in rows)


def test_request_ordinal_is_template_position(spark, data_root):
    d = f"{data_root}/sf0.001"
    ids = pq.read_table(f"{d}/request_template.parquet").column("id").to_pylist()
    got = {r["id"]: r["ordinal"] for r in q.decoded_requests(spark, d).collect()}
    assert [got[i] for i in ids] == list(range(len(ids)))


def test_file_catalog_matches_pandas(spark, small):
    got = {(r["feed"], r["member"]): (r["row_count"], r["is_daily"]) for r in q.feed_file_catalog(spark, small).collect()}
    for spec in FEEDS:
        df = pq.read_table(f"{small}/{spec.table}.parquet").to_pandas()
        daily = set(_daily_pandas(small, spec.table)["member"])
        for member, n in df.groupby(["archive", "member"]).size().items():
            assert got[(spec.feed, member[1])] == (n, member[1] in daily)


def test_missing_profile_matches_pandas(spark, small):
    got = {(r["feed"], r["split"], r["column_name"]): r for r in q.raw_missing_profile(spark, small).collect()}
    for spec in FEEDS:
        df = _daily_pandas(small, spec.table)
        split = df["archive"].str.startswith("test/").map({True: "test", False: "train"})
        for col in [c for c in df.columns if c not in ("archive", "member")]:
            for s in ("train", "test"):
                cells = df.loc[split == s, col]
                if len(cells) == 0:
                    continue
                r = got[(spec.feed, s, col)]
                assert r["n_rows"] == len(cells)
                assert r["n_null"] == int(cells.isna().sum())
                assert r["n_empty"] == int((cells == "").sum())
                assert r["n_token"] == int(cells.isin(TOKENS).sum())


def test_repeated_rows_match_pandas(spark, small):
    got = q.repeated_feed_rows(spark, small)
    for spec in FEEDS:
        con = duckdb.connect()
        daily = _daily_pandas(small, spec.table)
        con.register("daily", daily)
        cols = ", ".join(f'"{c}"' for c in daily.columns)
        sql = f"SELECT count(*) AS n FROM daily GROUP BY {cols} HAVING count(*) >= 2"
        want = sorted(n for (n,) in con.execute(sql).fetchall())
        assert sorted(r["copies"] for r in got.filter(F.col("feed") == spec.feed).collect()) == want


def test_quarantined_cells_are_junk_only(spark, small):
    rows = q.time_parse_quarantine(spark, small).collect()
    assert rows, "the odd tables hold junk time cells"
    for r in rows:
        assert r["raw_value"] not in TOKENS and r["raw_value"] != ""


def test_only_rows_with_a_repeated_hash_are_compared_in_full(spark):
    day = "QAAA/QAAA_2022-09-01.runways_data_set.csv"
    times = [("a", None), (None, "a"), ("b", None), ("b", None)]  # nulls don't count in a hash, but tell rows apart
    rows = [("f", *t, "train/a.zip", day) for t in times]
    table = spark.createDataFrame(rows, "gufi string, timestamp string, acid string, archive string, member string")
    found = quality.repeated_feed_rows([(RUNWAYS, table)])
    assert [tuple(r) for r in found.collect()] == [("runways", "QAAA", day, "f", 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
