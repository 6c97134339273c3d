"""Builders of small raw-event tables for tests."""

from __future__ import annotations

import csv
import io
from datetime import datetime

from cartlens.schemas import RAW_FIELDS

RAW_SCHEMA = ", ".join(f"{f} string" for f in RAW_FIELDS) + ", source_file string, file_modified_at timestamp"


def raw_rows(spark, text: str, source_file: str, landed: str = "2024-03-01 00:00:00"):
    """Raw-table rows from CSV text with a header line, as the ingest would store them."""
    reader = csv.reader(io.StringIO(text.strip("\n")))
    next(reader)
    when = datetime.fromisoformat(landed)
    rows = [tuple((v if v != "" else None) for v in r) + (source_file, when) for r in reader]
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Two landing files of a made-up shop; the second arrives after the first refresh.
FILE_A = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2024-01-06 10:00:00 UTC,view,1,10,home.kitchen.pan,Acme,9.99,1,s1
2024-01-06 10:01:00 UTC, CART ,1,10,home.kitchen.pan,ACME,9.99,1,s1
2024-01-06 10:05:00 UTC,purchase,1,10,home.kitchen.pan,acme,9.99,1,s1
2024-01-31 23:59:00 UTC,cart,2,,,,9.995,2,s2
2024-02-05 08:00:00 UTC,view,3,30,toys,bolt,50,3,s3
2024-02-05 08:00:00 UTC,cart,4,40,audio.headset,bolt,100,3,s3
2024-02-05 08:00:00 UTC,cart,4,40,audio.headset,bolt,100,3,s3
2024-02-06 12:00:00 UTC,purchase,3,30,toys,bolt,50,4,s4
2024-02-06 12:00:00,view,3,30,toys,bolt,50,5,s5
2024-02-06 12:00:00 UTC,signup,3,30,toys,bolt,50,5,s5
2024-02-06 12:00:00 UTC,view,12.0,30,toys,bolt,50,5,s5
2024-02-06 12:00:00 UTC,view,3,30,toys,bolt,50,x,s5
2024-02-06 12:00:00 UTC,view,3,30,toys,bolt,50,5,
2024-02-06 12:00:00 UTC,view,3,30,toys,bolt,0.004,5,s5
2024-02-06 12:00:00 UTC,,3,30,toys,bolt,-1,5,s5
"""

FILE_B = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2024-02-01 00:01:00 UTC,purchase,2,,,,10.00,2,s2
2024-02-05 08:10:00 UTC,remove_from_cart,4,40,audio.headset,bolt,100,3,s3
"""


def golden_raw(spark, with_late: bool = True):
    a = raw_rows(spark, FILE_A, "a.csv", "2024-02-07 00:00:00")
    if not with_late:
        return a
    return a.unionByName(raw_rows(spark, FILE_B, "b.csv", "2024-02-10 00:00:00"))
