import datetime
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators import periods


def check(rows, scores_by_day):
    """Each score is a value whose rank is within one in a hundred, plus one."""
    for (first, last), found in rows.items():
        values = sorted(s for day, scores in scores_by_day.items() if first <= day <= last for s in scores)
        assert [r.score for r in found] == sorted(r.score for r in found)
        for r in found:
            assert r.n == len(values)
            near = 0.01 * r.n + 1
            ranks = [i for i, v in enumerate(values, 1) if v == r.score]
            assert ranks and ranks[0] - near <= r.q * r.n <= ranks[-1] + near


def grouped(df):
    out = defaultdict(list)
    for r in sorted(df.collect()):
        out[r.first_day, r.last_day].append(r)
    return out


def test_any_period_from_stored_summaries(spark, scratch):
    """Made-up answers: few on some days, thousands on others."""
    rng, by_day, rows = random.Random(3), defaultdict(list), []
    for i in range(30_000):
        day = datetime.date(2012, 1, 1) + datetime.timedelta(days=int(rng.paretovariate(0.4)) % 700)
        score = int(rng.gauss(0, 3) ** 3)
        by_day[day].append(score)
        rows.append((i, 1, f"{day}T23:30:00-05:00", 1, score, "b"))
    rows += [(1, 1, bad, 1, 10**6, "b") for bad in ("NA", "2012-13-01T00:00:00Z", None)]
    path = os.path.join(scratch, "daily")
    periods.write_daily_summaries(spark.createDataFrame(rows, schemas.ANSWERS), path)
    daily = periods.read_daily_summaries(spark, path)

    asked = [("2012-01-01", "2012-01-01"), ("2012-01-01", "2013-11-30"), ("2012-02-27", "2012-03-02"), ("1999-01-01", "1999-12-31")]
    asked = spark.createDataFrame(asked + asked[:1], "first_day string, last_day string")
    asked = asked.select(*[F.to_date(c).alias(c) for c in asked.columns])
    got = grouped(periods.period_quantiles(daily, asked))
    assert len(got) == 3
    check(got, by_day)

    calendar = grouped(periods.period_quantiles(daily, periods.calendar_periods(daily)))
    check(calendar, by_day)
    assert len(calendar) == len({(d.year, d.month) for d in by_day}) + len({d.year for d in by_day})
    assert periods.period_quantiles(daily.limit(0), asked).count() == 0
