"""Streamed traffic results with records months late, resends and a restart."""

import pytest

from tests.compare import rows_of
from tests.conftest import data_dir
from vaultwright.streaming import traffic
from vaultwright.operators.conform import conform_traffic

DAY = 86_400_000
START = 1_420_070_400_000  # 2015-01-01

# Made-up deliveries: (customer, milliseconds, device, address, sent, received).
DELIVERIES = [
    [(1, START, "a", "x", 10, None), (1, START + 5, "a", "x", 10, None), (2, START + DAY, "b", "x", 1, 2), (None, START, "c", None, 5, 5)],
    [(1, START + 80 * DAY, "a", "x", 3, 4), (2, START + DAY, "b", "x", 1, 2)],
    [(3, START + 2 * DAY, "b", "y", 7, 7), (1, START + 10, "a", "x", 10, None), (1, START, "a", "x", None, None)],  # 80 days late
    [(2, START + DAY, "b", "y", 1, 2), (3, START - DAY, "b", "y", 9, 9)],
    [(1, START + 400 * DAY, "a", "x", 1, 1), (1, START + 80 * DAY, "a", "x", 3, 4), (2, START + 81 * DAY, "b", "x", 2, 2)],
]


def expected_totals(rows):
    totals = {}
    for user, time, sent, received in {(r[0], (r[1], r[2]), r[4], r[5]) for r in rows}:
        key = (time[0].year, user)
        added = None if sent is None or received is None else sent + received
        known = totals.get(key)
        totals[key] = added if known is None else known + (added or 0)
    return {(*key, total) for key, total in totals.items()}


def expected_hours(rows):
    hours = {}
    for _, time, device, _, sent, received in set(rows):
        hours.setdefault((device, time.replace(minute=0, second=0)), []).append((sent, received))
    def total(values):
        return sum(v for v in values if v is not None) if any(v is not None for v in values) else None
    return {(*key, len(found), total([x for x, _ in found]), total([x for _, x in found])) for key, found in hours.items()}


def typed_rows(df):
    return [tuple(row) for row in df.select("user_id", "time_stamp", "device_id", "device_ip_addr", "bytes_sent", "bytes_received").collect()]


@pytest.fixture(scope="module")
def batches(spark):
    schema = "user_id int, timestamp long, device_id string, device_ip_addr string, bytes_sent long, bytes_received long"
    return [conform_traffic(spark.createDataFrame(rows, schema)) for rows in DELIVERIES]


def test_totals_take_late_records_and_resends_once(batches, spark, scratch):
    for i, batch in enumerate(batches):
        traffic.add_to_totals(batch, i, scratch)
        if i % 2:  # as after a restart
            traffic.add_to_totals(batch, i, scratch)
        so_far = [row for b in batches[: i + 1] for row in typed_rows(b)]
        found = traffic.user_year_totals(spark, scratch).collect()
        assert {tuple(r) for r in found} == expected_totals(so_far) and len(found) == len(expected_totals(so_far))


def test_hours_are_final_once_and_late_records_are_kept_apart(batches, spark, scratch):
    emitted = set()
    for i, batch in enumerate(batches):
        traffic.add_to_hours(batch, i, scratch)
        if i % 2:
            traffic.add_to_hours(batch, i, scratch)
        so_far = [row for b in batches[: i + 1] for row in typed_rows(b)]
        found = traffic.hourly_bytes(spark, scratch).collect()
        assert {tuple(r) for r in found} == expected_hours(so_far) and len(found) == len(expected_hours(so_far))
        final = [tuple(r) for r in traffic.final_hours(spark, scratch).collect()]
        assert emitted <= set(final) and len({r[:2] for r in final}) == len(final)
        emitted = set(final)
    assert len(emitted) == 5  # three hours of the first batch, then two once the last one comes
    assert spark.read.parquet(f"{scratch}/late").count() == 4


def test_five_files_give_the_result_of_one(spark, tmp_path):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/stg_traffic.parquet")
    raw = raw.where(f"timestamp between {START} and {START + 40 * DAY}")
    raw.repartition(5).write.parquet(str(tmp_path / "feeds/stg_traffic.parquet"))
    for add, read, expected in [
        (traffic.add_to_totals, traffic.user_year_totals, expected_totals),
        (traffic.add_to_hours, traffic.hourly_bytes, expected_hours),
    ]:
        base = str(tmp_path / add.__name__)
        for _ in range(2):  # the second run finds nothing new
            traffic.stream_traffic(spark, str(tmp_path / "feeds"), base, add, files_per_batch=1)
        assert rows_of(tuple(r) for r in read(spark, base).collect()) == rows_of(expected(typed_rows(conform_traffic(raw))))
