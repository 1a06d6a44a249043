"""Daily census, on stays made up for these tests."""

import datetime as dt
import random

from wardflow.plans.operations import department_occupancy_daily

START = dt.date(2023, 1, 1)


def test_census_counts_stays_and_patients_without_a_row_per_stay_and_day(spark, capsys):
    draw = random.Random(5)
    # Overlapping, open, same-day and backward stays, some from before the report or after it.
    stays = [(draw.choice(["A", "a ", None]), draw.choice([1, 1, 2, 3, 4, 5]), draw.randrange(-20, 75), draw.choice([None, -3, 0, 1, 2, 9, 40]))
             for _ in range(150)]
    silver = spark.createDataFrame(
        [(d, p, START + dt.timedelta(a), None if n is None else START + dt.timedelta(a + n)) for d, p, a, n in stays],
        "department string, patient_id long, admission_date date, discharge_date date")
    expected = set()
    for department in ("A", "a ", None):
        for day in range(61):
            present = [p for d, p, a, n in stays if d == department and a <= day and (n is None or a + n > day)]
            if present:
                admitted = sum(d == department and a == day for d, _, a, _ in stays)
                expected.add((department, START + dt.timedelta(day), len(present), len(set(present)), admitted))
    census = department_occupancy_daily(silver, "2023-03-02")
    rows = [tuple(row) for row in census.collect()]
    assert len(rows) == len(expected) and set(rows) == expected

    # A plan is printed from its last step to its first: days are spread out after the sums over them.
    census.explain()
    plan = capsys.readouterr().out
    assert plan.index("sequence(") < plan.index("Window")
