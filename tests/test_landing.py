"""Landed CSV: per-line cells, header checks, whole records, upsert."""

import pytest
from pyspark.sql import functions as F
from podium.session import run_dir
from podium.sources.records import parse_records
from podium.sources.tables import read_zone, write_zone

HEADER = "athlete_id,name,height,note"
LINES = [
    '1,"A ""B"" C",180.5,',
    '2,,"",x',
    ' 3 , José ,-5,"line1',
    'line2"',
    "4,short",
    "5,a,b,c,extra",
    '6,"p\\"q",1,"x,y"',
]
WANT = [
    ("1", '"A ""B"" C"', "180.5", None),
    ("2", None, None, "x"),
    (" 3 ", " José ", "-5", "line1"),
    ('line2"', None, None, None),
    ("4", "short", None, None),
    ("5", "a", "b", "c"),
    ("6", 'p"q', "1", "x,y"),
]
CELLS = [4, 4, 4, 1, 2, 5, 4]


def _lines(spark, lines, file_name="t/drop_1.csv"):
    rows = [("t", file_name, 1, HEADER)] + [("t", file_name, i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "table_name string, file_name string, line_no long, line string")


def _scan_quoted(s, i):
    buf = []
    while i < len(s):
        if s[i : i + 2] in ('\\"', '""'):
            buf.append('"')
            i += 2
        elif s[i] == '"':
            return i + 1, buf, True
        else:
            buf.append(s[i])
            i += 1
    return i, buf, False


def split_record(record: str) -> list[str | None]:
    """Cells of one record; empty and "" cells are None."""
    cells: list[str | None] = []
    i, n = 0, len(record)
    while True:
        if i < n and record[i] == '"':
            i, buf, _ = _scan_quoted(record, i + 1)
            j = record.find(",", i)
            j = n if j < 0 else j
            buf.append(record[i:j])
            text = "".join(buf)
        else:
            j = record.find(",", i)
            j = n if j < 0 else j
            text = record[i:j]
        cells.append(text if text != "" else None)
        i = j
        if i >= n:
            return cells
        i += 1


def _brute_records(text):
    """Whole-file reading, character by character."""
    records, cur, inq, i = [], [], False, 0
    while i < len(text):
        c = text[i]
        if inq:
            if c == "\\" and text[i + 1 : i + 2] == '"':
                cur.append('\\"')
                i += 2
                continue
            if c == '"':
                if text[i + 1 : i + 2] == '"':
                    cur.append('""')
                    i += 2
                    continue
                inq = False
            cur.append(c)
        elif c == "\n":
            records.append("".join(cur))
            cur = []
        else:
            if c == '"' and (not cur or cur[-1] == ","):
                inq = True
            cur.append(c)
        i += 1
    if cur:
        records.append("".join(cur))
    return [split_record(r) for r in records]


def test_whole_records_match_a_sequential_reading(spark):
    lines = [
        '1,"first\nhalf",x',
        '2,"a ""q"" and \\" too",y',
        '3,"open, still\nopen\nclosed",z',
        "4,plain,w",
        '5,"""",v',
    ]
    physical = [p for line in lines for p in line.split("\n")]
    got = [list(r) for r in parse_records(_lines(spark, physical), HEADER.split(",")).orderBy("athlete_id").collect()]
    want = [(cells + [None] * 4)[:4] for cells in _brute_records("\n".join(physical) + "\n")]
    assert got == want
    assert got[1][1] == 'a "q" and " too'
    assert got[2][1] == "open, still\nopen\nclosed"


def test_whole_records_do_not_depend_on_chunking(spark):
    from podium.sources.records import records_of_lines

    lines = ['1,"a\nb\nc",x', '2,"p\np",y', "3,z,w", '4,"q', 'q"",still\nopen', 'end",v'] * 3
    physical = [p for line in lines for p in line.split("\n")]
    df = _lines(spark, physical)
    want = sorted(tuple(r) for r in records_of_lines(df, chunk_lines=10_000).collect())
    for size in (1, 2, 3, 5):
        assert sorted(tuple(r) for r in records_of_lines(df, chunk_lines=size).collect()) == want


def test_escapes_count_inside_quotes_only(spark):
    lines = ['1,a\\"b,"x, ""y"" \\" \\z"tail,c', '2,"",,"""only"""', '3,"ends with \\\\",b,c', '4,"a,""b","c\\"",d,"",e', '5,a "b", c,d']
    got = [list(r) for r in parse_records(_lines(spark, lines), HEADER.split(",")).orderBy("athlete_id").collect()]
    assert got == [(cells + [None] * 4)[:4] for cells in _brute_records("\n".join(lines) + "\n")]


def test_a_failed_write_leaves_the_zone_as_it_was(spark):
    path = run_dir(spark, "test-zone")
    write_zone(spark.range(3), path)
    with pytest.raises(Exception):
        write_zone(spark.range(9).select(F.when(F.col("id") > 5, F.raise_error(F.lit("stopped by the test"))).otherwise(F.col("id")).alias("id")), path)
    assert read_zone(spark, path).count() == 3
    write_zone(read_zone(spark, path).where("id > 0"), path)
    assert read_zone(spark, path).count() == 2
