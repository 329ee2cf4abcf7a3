from pyspark.sql import functions as F

from gridrollup.functions.messages import decode_messages, encode_readings, explode_lines
from tests.conftest import messages_frame

GOOD = '{"recorded_at": "2024-01-31T23:58:20", "region_id": "NORTH", "asset_type": "WIND", "megawatts": 200, "pool_price_cad": 40.5}'

# Bodies below are made up for the test; several are deliberately malformed.
BODIES = [
    GOOD,                                                                         # 0 plain
    '{"recorded_at":"2024-01-31T23:58:20.5","region_id":"north ","extra":{"a":[1]},"megawatts":"1.5"}',  # 1 unknown field, quoted measure, padded text
    '{"recorded_at": "2024-01-31T23:58:20", "region_id": null, "megawatts": null}',  # 2 nulls and missing fields
    GOOD + "\n" + GOOD.replace("NORTH", "SOUTH"),                                # 3 two lines
    "  \r\n" + GOOD + "\r\n\n",                                                   # 4 blank lines, CR LF, padding
    GOOD + " " + GOOD,                                                            # 5 two objects on one line
    '{"recorded_at": "2024-01-31T23:58:20", "region_id": "NORTH", "megawatts": 1',  # 6 broken JSON
    '{"recorded_at": "2024-01-31T23:58:20", "megawatts": "12 MW"}',              # 7 measure with a unit
    '{"recorded_at": "10:15:30", "megawatts": "n/a"}',                           # 8 bad time wins over bad measure
    '{"recorded_at": 1706745600}',                                                # 9 time as a number
    '{"region_id": "NORTH"}',                                                     # 10 missing time
    None,                                                                         # 11 null body
    "   ",                                                                        # 12 blank body
    '[1, 2]',                                                                     # 13 not an object
    '{"recorded_at": "2024-01-31T23:58:20", "megawatts": true}',                # 14 boolean measure
    '{"recorded_at": "2024-01-31T23:58:20", "megawatts": -3, "pool_price_cad": "-0.25"}',  # 15 negatives
    '{"recorded_at": "2024-01-31T23:58:20", "megawatts": 1, "megawatts": 2}',    # 16 repeated field: last wins
]


def _decoded(spark):
    out = decode_messages(messages_frame(spark, BODIES)).orderBy("msg_offset", "line_no").collect()
    return [(r.msg_offset, r.line_no, r.reject_reason, r.region_id, r.asset_type, r.megawatts,
             r.pool_price_cad, r.recorded_at) for r in out]


def test_decode_rules(spark):
    rows = {(r[0], r[1]): r for r in _decoded(spark)}
    assert rows[(0, 1)][2:7] == (None, "NORTH", "WIND", 200.0, 40.5)
    assert rows[(1, 1)][2:7] == (None, "north ", "", 1.5, 0.0)
    assert rows[(2, 1)][2:7] == (None, "", "", 0.0, 0.0)
    assert rows[(3, 1)][3] == "NORTH" and rows[(3, 2)][3] == "SOUTH"
    assert rows[(4, 1)][2] is None and (4, 2) not in rows
    assert rows[(5, 1)][2] == "bad_json"
    assert rows[(6, 1)][2] == "bad_json"
    assert rows[(7, 1)][2] == "bad_measure"
    assert rows[(8, 1)][2] == "bad_time"
    assert rows[(9, 1)][2] == "bad_time"
    assert rows[(10, 1)][2] == "bad_time"
    assert not any(k[0] in (11, 12) for k in rows)
    assert rows[(13, 1)][2] == "bad_json"
    assert rows[(14, 1)][2] == "bad_measure"
    assert rows[(15, 1)][5:7] == (-3.0, -0.25)
    assert rows[(16, 1)][2] is None and rows[(16, 1)][5] == 2.0
    # rejected lines carry no fields
    assert rows[(7, 1)][3:8] == (None,) * 5
    # whole seconds, fraction dropped
    assert rows[(1, 1)][7].microsecond == 0


def test_lines_of_odd_bodies(spark):
    # Made-up bodies around the edge of what needs no trimming.
    lines = {
        "{}": ["{}"], " {}": ["{}"], "{} ": ["{}"], "{}\n": ["{}"], "{}\r\n \n{}": ["{}", "{}"], "{ \n }": ["{", "}"],
        "{ \r }": ["{ \r }"], "{": ["{"], "}": ["}"], "{}\u2028": ["{}\u2028"], "{} \x0b": ["{}"], "": [], "\n": [], None: [],
    }
    found = {i: [] for i in range(len(lines))}
    for r in explode_lines(messages_frame(spark, list(lines))).orderBy("msg_offset", "line_no").collect():
        found[r.msg_offset].append(r.line)
        assert r.line_no == len(found[r.msg_offset])
    assert list(found.values()) == list(lines.values())


def test_each_line_is_typed_without_repeated_work(spark, capsys):
    decode_messages(messages_frame(spark, BODIES)).explain()
    plan = capsys.readouterr().out
    assert plan.count("TINYINT|SMALLINT") == 2  # one test of the kind for each measure
    assert "EndsWith(value" in plan  # bodies of one object skip the rewrites


def test_encode_decode_round_trip(spark):
    readings = spark.createDataFrame(
        [("2024-01-31 23:58:20.123", "NORTH ", "GAS", 10.126, 20.0),
         ("2024-02-01 00:00:00", "", "wind", -5.5, 999.99),
         ("2024-02-01 00:00:00", "", "wind", -5.5, 999.99)],   # repeats kept
        "t string, region_id string, asset_type string, megawatts float, pool_price_cad float",
    ).select(F.to_timestamp("t").alias("recorded_at"), "region_id", "asset_type",
             F.col("megawatts").cast("float"), F.col("pool_price_cad").cast("float"))
    msgs = encode_readings(readings)
    assert msgs.filter(F.col("key").isNotNull()).count() == 0
    values = [r.value for r in msgs.collect()]
    assert '"recorded_at":"2024-01-31T23:58:20.123000"' in values[0]
    assert '"recorded_at":"2024-02-01T00:00:00"' in values[1]
    back = decode_messages(messages_frame(spark, values)).orderBy("msg_offset").collect()
    src = readings.collect()
    assert len(back) == 3
    for b, s in zip(back, src):
        assert b.reject_reason is None
        assert (b.region_id, b.asset_type) == (s.region_id, s.asset_type)
        assert b.recorded_at == s.recorded_at.replace(microsecond=0)
        assert abs(b.megawatts - round(s.megawatts, 2)) < 1e-3
