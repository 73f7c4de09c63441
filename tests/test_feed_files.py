import os
import re
import tempfile

from lotprice.sources.feed_files import accepted_readings, duplicate_files, parsed_lines, read_feed_files

HEADER = ("ID,SystemCodeNumber,Capacity,Occupancy,VehicleType,TrafficConditionNearby,"
          "QueueLength,IsSpecialDay,LastUpdatedDate,LastUpdatedTime")
OTHER = ("SystemCodeNumber,LastUpdatedDate,LastUpdatedTime,Occupancy,Capacity,QueueLength,"
         "TrafficConditionNearby,VehicleType,IsSpecialDay,ID")
WIDE = ("ID,SystemCodeNumber,Capacity,Latitude,Longitude,Occupancy,VehicleType,"
        "TrafficConditionNearby,QueueLength,IsSpecialDay,LastUpdatedDate,LastUpdatedTime")

# Made-up delivered files with the damage the feed is known to carry.
FILES = {
    "a.csv": ["﻿" + HEADER + "\r",
              "1,QNX0000001,100,50,car,low,0,0,04-03-2025,08:00:00\r",
              '2,"QNX0000002 (temp, level 2)",100,12.0,"car",low,0,0,04-03-2025,08:00:00\r',
              "\r",
              "3,QNX0000003,100,NaN,car,High,,0,4-3-2025,8:0:0\r",
              "4,QNX0000004,100,5,car,low,0,0,04-03-2025\r",
              "5,QNX0000005,100,5x,car,low,0,0,04-03-2025,08:00:00\r",
              ",QNX0000006,100,5,car,low,0,0,04-03-2025,08:00:00\r",
              "7,QNX0000007,100,5,car,low,0,0,04-03-2025,08:00:00,extra\r",
              '8,"QNX0000008,100,5,car,low,0,0,04-03-2025,08:00:00\r'],
    "b.csv": [OTHER, "QNX0000001, 04-03-2025,08:00:00,50,100,0,low,car,0,9", ""],
    "c.csv": [WIDE, "10,QNX0000010,100,52.1,-1.2,40,truck,average,3,1,05-03-2025,09:00:00"],
}
FILES["a_resent.csv"] = list(FILES["a.csv"])


def lines_frame(spark):
    rows = [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def split(text):
    return [m if not m.startswith('"') else m[1:-1] if m.endswith('"') and len(m) > 1 else m[1:]
            for m in re.findall(r',("[^"]*(?:"|$)|[^,]*)', "," + text)]


def brute_force():
    quarantine, accepted = {}, {}
    for f in sorted(FILES):
        ls = [line.lstrip("﻿").removesuffix("\r") for line in FILES[f]]
        names = split(ls[0])
        for n, text in enumerate(ls[1:], start=2):
            if text == "":
                continue
            fields = split(text)
            if len(fields) != len(names):
                quarantine[(f, n)] = "field_count"
                continue
            m = dict(zip(names, fields))
            ints = [m.get(c) for c in ("ID", "Capacity", "Occupancy", "QueueLength", "IsSpecialDay")]
            ok = all(v in (None, "", "NaN") or re.match(r"^-?\d+(\.0+)?$", v) for v in ints)
            if not ok or m["ID"] in ("", "NaN"):
                quarantine[(f, n)] = "bad_integer"
                continue
            rid = int(m["ID"].split(".")[0])
            accepted.setdefault(rid, (f, n, m))
    return quarantine, accepted


def test_quarantine_and_accept(spark):
    parsed = parsed_lines(lines_frame(spark))
    got_q = {(r.file_name, r.line_no): r.reason
             for r in parsed.where("reason IS NOT NULL").collect()}
    exp_q, exp_a = brute_force()
    assert got_q == exp_q
    acc = {r.ID: r for r in accepted_readings(parsed).collect()}
    assert set(acc) == set(exp_a)
    assert acc[2].SystemCodeNumber == "QNX0000002 (temp, level 2)" and acc[2].Occupancy == 12
    assert acc[3].Occupancy is None and acc[3].QueueLength is None
    assert acc[3].TrafficConditionNearby == "High"
    assert acc[9].LastUpdatedDate == " 04-03-2025" and acc[9].Capacity == 100
    assert acc[10].Occupancy == 40 and acc[1].file_name == "a.csv"


def test_duplicate_files(spark):
    got = {r.file_name: r.duplicate_of for r in duplicate_files(lines_frame(spark)).collect()}
    assert got == {"a_resent.csv": "a.csv"}


def test_lines_of_files_read_in_blocks_keep_their_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {"long.csv": [f"line {n}" * (n % 5) for n in range(400)], "short.csv": ["one", "", "three"]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write("\n".join(lines) + "\n")
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        read = read_feed_files(spark, folder)
        assert read.rdd.getNumPartitions() > 1
        got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert got == {(name, n): line for name, lines in texts.items() for n, line in enumerate(lines, 1)}
