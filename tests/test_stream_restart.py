"""Streams that stop with their session go on in the next one and end at the batch result."""

import glob
import os
import subprocess
import sys

from pyspark.sql import functions as F

import shelfcast
from shelfcast.operators import sales as S
from shelfcast.plans import inventory
from shelfcast.sources.tables import read_table

JOBS = """
import sys
from shelfcast.plans import streams
from shelfcast.session import build_session
tables, warehouse, out = sys.argv[1:]
spark = build_session("local[4]", shuffle_partitions=4, **{"spark.sql.warehouse.dir": warehouse})
for job in (streams.incremental_sales_ingest, streams.streaming_daily_totals, streams.streaming_risk_register):
    job(spark, tables).write.parquet(f"{out}/{job.__name__}")
spark.stop()
"""


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_streams_resume_in_a_new_session(spark, data_root, tmp_path):
    source, tables, warehouse = os.path.join(data_root, "odd"), str(tmp_path / "tables"), str(tmp_path / "warehouse")
    raw = read_table(spark, source, "unit_sales")
    read_table(spark, source, "stock_positions").write.parquet(f"{tables}/stock_positions.parquet")
    late = F.pmod(F.xxhash64("record_id"), F.lit(3)) == 0
    for session, part in enumerate((raw.where(~late), raw.where(late))):
        part.write.mode("append").parquet(f"{tables}/unit_sales.parquet")
        subprocess.run([sys.executable, "-c", JOBS, tables, warehouse, str(tmp_path / f"out{session}")],
                       check=True, cwd=os.path.dirname(os.path.dirname(shelfcast.__file__)))
    clean = S.clean_sales(raw)
    want = {
        "incremental_sales_ingest": clean,
        "streaming_daily_totals": clean.groupBy("date").agg(F.sum("units_sold").alias("units"),
                                                            F.count("*").alias("records")),
        "streaming_risk_register": inventory.risk_register(spark, tables),
    }
    for job, batch in want.items():
        got = spark.read.parquet(str(tmp_path / "out1" / job))
        assert _rows(got) == _rows(batch.select(*got.columns)), job
    quarantine = sorted(glob.glob(f"{warehouse}/incremental_sales_ingest/*/quarantine/v=*"))[-1]
    assert spark.read.parquet(quarantine).count() == S.quarantine(raw).count() > 0
