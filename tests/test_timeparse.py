import pytest
from pyspark.sql import functions as F

from gridrollup.functions.timeparse import parse_event_time

CASES = [
    # the two forms producers normally send
    ("2024-01-01T10:15:30.987654", "2024-01-01 10:15:30"),
    ("2024-01-01T10:15:30", "2024-01-01 10:15:30"),
    ("2024-01-01 10:15:30", "2024-01-01 10:15:30"),
    ("2024-01-01T10:15:30Z", "2024-01-01 10:15:30"),
    ("2024-01-01T03:15:30-07:00", "2024-01-01 10:15:30"),
    ("2024-01-31T23:30:00+05:30", "2024-01-31 18:00:00"),
    ("1704104130", "2024-01-01 10:15:30"),
    ("20240101101530", "2024-01-01 10:15:30"),
    ("Mon, 01 Jan 2024 10:15:30 GMT", "2024-01-01 10:15:30"),
    ("Fri, 01 Jan 2024 10:15:30 GMT", "2024-01-01 10:15:30"),  # weekday not checked
    ("01/02/2024 10:15:30", "2024-02-01 10:15:30"),
    ("2024-01-01", "2024-01-01 00:00:00"),
    ("  2024-01-01T10:15:30.5Z \r", "2024-01-01 10:15:30"),
    ("2024-01-01T10:15:59.999999", "2024-01-01 10:15:59"),  # dropped, never rounded
    ("10:15:30", None),
    ("2024", None),
    ("junk", None),
    ("", None),
    ("NaT", None),
    ("2024-02-30", None),
    ("2024-02-30T00:00:00", None),
    ("2024-13-01 00:00:00", None),
    ("20241301000000", None),
    ("31/02/2024 10:00:00", None),
    ("Mon, 01 Foo 2024 10:15:30 GMT", None),
    ("2024-01-01T10:15", None),
    (None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "t string")
    out = df.select("t", F.date_format(parse_event_time("t"), "yyyy-MM-dd HH:mm:ss").alias("p")).collect()
    return {r.t: r.p for r in out}


@pytest.mark.parametrize("text,expected", CASES)
def test_event_time_shapes(parsed, text, expected):
    assert parsed[text] == expected
