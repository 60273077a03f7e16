"""Streaming jobs equal their batch results across batch sizes and restarts."""

import os
import tempfile

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import sales as S
from shelfcast.operators import signals as G
from shelfcast.sources.tables import read_table
from shelfcast.streaming import sales as SS


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_sales_ingest_resumes_without_loss_or_double_count(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = read_table(spark, data_dir, "unit_sales")
    # Split the records into four arrival files by recorded_at quartile.
    ranked = raw.withColumn("part", F.ntile(4).over(Window.orderBy("recorded_at", "record_id")))
    landing = tempfile.mkdtemp(prefix="landing-")
    staging = tempfile.mkdtemp(prefix="staging-")
    for part in range(1, 5):
        ranked.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(
            f"{staging}/part{part}")
    work = tempfile.mkdtemp(prefix="stream-")
    log_root, checkpoint = f"{work}/log", f"{work}/checkpoint"

    def land(part):
        src = [f for f in os.listdir(f"{staging}/part{part}") if f.endswith(".parquet")][0]
        os.link(f"{staging}/part{part}/{src}", f"{landing}/part{part}.parquet")

    land(1)
    land(2)
    SS.ingest_stream(spark, landing, log_root, checkpoint, max_files=1)
    # The job stops here; two more files arrive and it restarts from its checkpoint.
    land(3)
    land(4)
    streamed = SS.ingest_stream(spark, landing, log_root, checkpoint, max_files=1)
    batch = S.clean_sales(raw)
    cols = ["date", "store_id", "sku_id", "segment_id", "record_id", "units_sold", "recorded_at"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    # A replay of the same input changes nothing.
    again = SS.ingest_stream(spark, landing, log_root, checkpoint, max_files=2)
    assert _rows(again, cols) == _rows(batch, cols)


def test_rolling_spikes_match_brute_force(spark):
    # Made-up signal rows for the test: two SKUs, a repeated row and a null volume.
    rows = [("2024-01-01", "A", "social", 10.0, "s"), ("2024-01-01", "A", "social", 10.0, "s"),
            ("2024-01-05", "A", "search", 20.0, "w"), ("2024-01-09", "A", "social", 300.0, "s"),
            ("2024-01-10", "A", "social", None, "s"), ("2024-01-16", "A", "social", 500.0, "s"),
            ("2024-01-02", "B", "social", 5.0, "s"), ("2024-01-20", "B", "social", 7.0, "s")]
    df = spark.createDataFrame(rows, "date string, sku_id string, signal_type string, volume double, source string") \
        .withColumn("date", F.to_date("date"))
    got = {(r.sku_id, str(r.window_end)): (r.recent_mean, r.prior_mean, r.is_spike)
           for r in G.rolling_spikes(df).collect()}
    pdf = pd.DataFrame(rows, columns=["date", "sku_id", "signal_type", "volume", "source"]).drop_duplicates()
    pdf["date"] = pd.to_datetime(pdf["date"])
    want = {}
    for sku, g in pdf.groupby("sku_id"):
        vals = g.dropna(subset=["volume"])
        for d in pd.date_range(g["date"].min(), g["date"].max()):
            rec = vals[(vals["date"] > d - pd.Timedelta(days=7)) & (vals["date"] <= d)]["volume"]
            pri = vals[(vals["date"] > d - pd.Timedelta(days=14)) & (vals["date"] <= d - pd.Timedelta(days=7))]["volume"]
            if len(rec) and len(pri):
                r, p = rec.mean(), pri.mean()
                want[(sku, str(d.date()))] = (r, p, bool(r > 1.5 * p and r > 100))
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k][0] - want[k][0]) < 1e-9 and abs(got[k][1] - want[k][1]) < 1e-9
        assert got[k][2] == want[k][2]
