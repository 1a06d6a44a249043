"""The bucketed keyed scan must equal a plain per-key scan, whatever the bucketing."""

import random

from pyspark.sql import functions as F

from wardflow.operators.sequence import Scan, keyed_scan


def _brute(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2]))
        running_max, running_sum = None, 0
        for i, (k, day, rid, val) in enumerate(items):
            prev = items[i - 1][3] if i > 0 else None
            nxt = items[i + 1][3] if i + 1 < len(items) else None
            running_sum += val or 0
            out[rid] = (prev, nxt, running_max, running_sum)
            if val is not None:
                running_max = val if running_max is None else max(running_max, val)
    return out


def test_keyed_scan_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    rows = []
    rid = 0
    for _ in range(600):
        rid += 1
        key = 1 if rng.random() < 0.4 else rng.randint(2, 40)  # key 1 is hot
        val = None if rng.random() < 0.15 else rng.randint(-5, 50)
        rows.append((key, rng.randint(0, 20), rid, val))
    df = spark.createDataFrame(rows, "k long, day int, id long, v int")
    for block in (1, 3, 1000):
        out = keyed_scan(df, ["k"], ["day", "id"], [F.col("day"), F.floor(F.col("id") / block)], [
            Scan("prev", "p", F.col("v")), Scan("next", "n", F.col("v")),
            Scan("max_before", "m", F.col("v")), Scan("sum_upto", "s", F.col("v"))])
        got = {r["id"]: (r["p"], r["n"], r["m"], r["s"]) for r in out.collect()}
        assert got == _brute(rows)


def test_keyed_scan_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 1, 1), (1, 1, 2), (2, 5, 3)], "k long, day int, id long")
    out = keyed_scan(df, ["k"], ["day", "id"], [F.col("day")], [Scan("prev", "p", F.col("id"))])
    assert sorted((r["id"], r["p"]) for r in out.collect()) == [(1, None), (2, 1), (3, None)]


def test_gap_sessions_match_brute_force(spark):
    from wardflow.operators.sequence import gap_sessions

    rng = random.Random(11)
    rows = []
    for rid in range(1, 500):
        key = 1 if rng.random() < 0.5 else rng.randint(2, 15)  # key 1 is hot
        rows.append((key, rng.randint(0, 400), rid))
    df = spark.createDataFrame(rows, "k long, t long, id long")
    expected = {}
    for key in {r[0] for r in rows}:
        items = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        n, prev = 0, None
        for _, t, rid in items:
            if prev is None or t > prev + 10:
                n += 1
            expected[rid] = n
            prev = t
    for width in (1, 7, 1000):
        out = gap_sessions(df, ["k"], ["t", "id"], [F.floor(F.col("t") / width)], "t", F.lit(10))
        assert {r["id"]: r["session_no"] for r in out.collect()} == expected


def test_care_episodes_match_brute_force_for_any_block_size(spark):
    import datetime as dt

    from wardflow.plans.patients import care_episodes

    rng = random.Random(5)
    base = dt.date(2024, 1, 1)
    rows = []
    for i in range(1, 400):
        patient = 1 if rng.random() < 0.5 else rng.randint(2, 12)  # patient 1 is hot
        start = base + dt.timedelta(days=rng.randint(0, 60))
        stay = None if rng.random() < 0.1 else rng.randint(-2, 6)
        end = start + dt.timedelta(days=stay) if stay is not None else None
        rows.append((i, patient, "Cardiology", start, end, 1.0))
    # Two stays of one day, the first without discharge: the second opens an episode of its own.
    rows += [(i, 99, "Cardiology", base, None, 1.0) for i in (400, 401)]
    expected = set()
    for p in {r[1] for r in rows}:
        items = sorted((r for r in rows if r[1] == p), key=lambda r: (r[3], r[0]))
        episodes, latest = [], None
        for r in items:
            if latest is None or r[3] > latest + dt.timedelta(days=1):
                episodes.append([])
                latest = None
            episodes[-1].append(r)
            if r[4] is not None:
                latest = r[4] if latest is None else max(latest, r[4])
        for number, e in enumerate(episodes, 1):
            ends = [r[4] for r in e if r[4] is not None]
            expected.add((p, number, e[0][3], max(ends) if ends else None, len(e)))
    assert len({(p, start) for p, _, start, _, _ in expected}) < len(expected)  # some episodes start on one day
    df = spark.createDataFrame(rows, "admission_id long, patient_id long, department string, admission_date date, "
                                     "discharge_date date, total_charges double")
    for block in (1, 3, 1 << 16):
        got = {(r["patient_id"], r["episode"], r["episode_start"], r["episode_end"], r["admissions"])
               for r in care_episodes(df, id_block=block).collect()}
        assert got == expected
