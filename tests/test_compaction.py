"""Compaction of the raw stream table on a few made-up micro-batches."""

import json

from gridrollup.functions.messages import decode_messages
from gridrollup.streaming.ingest import RawSink
from tests.conftest import messages_frame


def test_compaction_changes_no_row(spark, scratch):
    def decoded(batch):
        times = ["2024-01-31T23:00:00", "2024-02-01T00:00:00", f"2024-02-01T00:0{batch}:00"]
        bodies = [json.dumps({"recorded_at": t, "region_id": f"R{batch % 2}", "megawatts": batch}) for t in times[batch % 2:]]
        return decode_messages(messages_frame(spark, bodies + bodies[:1]))

    sink, plain = RawSink(f"{scratch}/raw"), RawSink(f"{scratch}/plain")

    def same():
        rows = [sorted(map(tuple, s.read(spark).collect())) for s in (sink, plain)]
        return rows[0] == rows[1] and len(rows[0]) > 0

    sink.compact(spark)  # nothing stored yet
    for batch in range(3):
        for s in (sink, plain):
            s.write(spark, decoded(batch), batch)
    for _ in range(2):
        sink.compact(spark)
        assert same()
    assert {n for numbers in sink._pieces(spark).values() for n in numbers} == {0, 1, 2, -2}
    sink.write(spark, decoded(2), 2)  # a replay of the newest batch
    assert same()
    for batch in (3, 4):
        for s in (sink, plain):
            s.write(spark, decoded(batch), batch)
    assert same()
    sink.compact(spark)
    assert same()
