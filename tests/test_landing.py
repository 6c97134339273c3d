import csv
import io
import os
import time

from pyspark.sql import functions as F

from cartlens.schemas import RAW_FIELDS
from cartlens.sources import landing

HEADER = ",".join(RAW_FIELDS)

# Made-up landing files: byte-order mark, CRLF endings, quoting, short and long lines, a bad header.
FILES = {
    "f1.csv": ("﻿" + HEADER + "\r\n"
               "2024-01-01 00:00:00 UTC,view,1,2,\"a,b\",\"x \"\"q\"\" y\",3,4,s\r\n"
               "short,line\r\n"
               "2024-01-01 00:00:01 UTC, CART ,1,2,c,d,3.5,4,s,extra,more\r\n"
               "\r\n"),
    "f2.csv": HEADER + "\n2024-01-02 00:00:00 UTC,purchase,1,,,,3,4,s\n2024-01-02 00:00:00 UTC,purchase,1,,,,3,4,s\n",
    "f3.csv": "event_type,event_time,product_id,category_id,category_code,brand,price,user_id,user_session\nx,y,1,2,3,4,5,6,7\n",
    "f4.csv": HEADER + ",referrer\nq,w,e,r,t,y,u,i,o,p\n",
}


def expected_rows(files):
    out = []
    for name, text in files.items():
        lines = text.replace("\r\n", "\n").split("\n")
        if lines[0].lstrip("﻿") != HEADER:
            continue
        for line in lines[1:]:
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            fields = (fields + [None] * 9)[:9]
            out.append(tuple(f if f != "" else None for f in fields) + (name,))
    return sorted(out, key=repr)


def write_files(folder, files, start=1_700_000_000):
    os.makedirs(folder, exist_ok=True)
    for i, (name, text) in enumerate(files.items()):
        path = os.path.join(folder, name)
        with open(path, "wb") as f:
            f.write(text.encode("utf-8"))
        os.utime(path, (start + i, start + i))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def brute_field_count(line):
    return len(next(csv.reader(io.StringIO(line))))


def test_malformed_lines_and_headers_match_brute_force(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/landing_lines.parquet")
    got = {(r.file_name, r.line_no): r.field_count for r in landing.malformed_landing_lines(lines).collect()}
    expect = {}
    for r in lines.filter("line_no > 1").collect():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text and brute_field_count(text) != 9:
            expect[(r.file_name, r.line_no)] = brute_field_count(text)
    assert got == expect
    checks = {r.file_name: r for r in landing.validate_landing_headers(lines).collect()}
    firsts = {r.file_name: r.line for r in lines.filter("line_no = 1").collect()}
    for name, line in firsts.items():
        header = line.removeprefix("﻿").removesuffix("\r").split(",")
        assert checks[name].header_ok == (header == list(RAW_FIELDS))
        assert checks[name].has_bom == line.startswith("﻿")
        assert checks[name].missing_columns == [c for c in RAW_FIELDS if c not in header]


def test_quoted_commas_count_once(spark):
    df = spark.createDataFrame([('a,"b,c",d',), ('"x ""y"", z",1',), ("a,,b",)], "line string")
    got = [r[0] for r in df.select(landing.csv_field_count(F.col("line"))).collect()]
    assert got == [3, 2, 3]
