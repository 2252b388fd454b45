"""CSV export round trip, display names, insert-overwrite by name, page files read back as page rows."""

import os

import pytest

from indicator_mart.config import RECORD_FIELDS
from indicator_mart.operators import export

SLICE = "locationid string, locationname string, stateabbr string, statedesc string, totalpopulation int, data_value double"


def test_csv_round_trip_keeps_hard_values(spark, tmp_path):
    # Made-up rows: a name with a comma and a quote, padding, a NULL value, a leading-zero id.
    rows = [("01001", 'Lee, "Old" County', "AL", "Alabama", 100, 12.5),
            ("02002", "  Padded  ", "AK", "Alaska", None, None),
            ("00003", "", "AZ", "Arizona", 3, 0.0)]
    df = spark.createDataFrame(rows, SLICE).coalesce(1)
    path = os.path.join(str(tmp_path), "slice")
    export.write_csv(export.display_rename(df), path)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8").readline()
    assert header.strip() == "FIPS,County,State,State Name,Population,Prevalence (%)"
    back = export.read_csv(spark, path, "FIPS string, County string, State string, `State Name` string, Population int, `Prevalence (%)` double")
    got = sorted(tuple(r) for r in back.collect())
    assert got == sorted([("01001", 'Lee, "Old" County', "AL", "Alabama", 100, 12.5),
                          ("02002", "  Padded  ", "AK", "Alaska", None, None),
                          ("00003", None, "AZ", "Arizona", 3, 0.0)])


def test_all_slices_come_back_whole_and_in_order(spark, tmp_path):
    # Made-up names that a CSV reader could take apart.
    names = ["a\nb", "a\r\nb", "\r", " pad ", 'q"', '""', '","', "x,y", "\\", '\\"', "#c", "é\t漢", "", None, "'"]
    rows = []
    for year in (2022, 2023, None):
        for measure in ("M", "m", "", "_", "a/b =%", "7", None):
            values = [float("nan"), None, *(float(i % 5) + 0.1 for i in range(13))]
            rows += [(year, measure, f"{i:03}", n, n, "S", i if i % 3 else None, v) for i, (n, v) in enumerate(zip(names, values))] + [(year, measure, "001", "twin", None, None, 1, 3.1)] * 2
    columns = "year int, measureid string, locationid string, locationname string, stateabbr string, statedesc string, totalpopulation int, data_value double"
    export.write_slices(spark.createDataFrame(rows, columns).repartition(5), f"{tmp_path}/all", file_rows=4)
    got = {}
    for r in sorted(export.read_slices(spark, f"{tmp_path}/all").collect(), key=lambda r: r.position):
        got.setdefault((r.year, r.measureid), []).append(tuple(r)[2:])
    last = lambda text: (text is None, text or "")
    want = {}
    for r in sorted(rows, key=lambda r: (r[7] is None, r[7] == r[7], -(r[7] or 0) if r[7] == r[7] else 0, *map(last, r[2:6]))):
        slice_ = want.setdefault(r[:2], [])
        slice_.append((len(slice_) + 1, r[2], r[3] or None, r[4] or None, r[5], r[6], None if r[7] != r[7] else r[7]))
    assert got == want
