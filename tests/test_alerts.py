"""Alerts on highly cited patents, with deliveries made up for the test that come late, twice and out of order."""

import datetime
import random
from itertools import groupby

from patentlens.sources.tables import SCHEMAS
from patentlens.streaming import alerts

START = datetime.date(2001, 1, 2)


def plain_alerts(dates, pairs, cutoff):
    out = set()
    for patent, day in dates.items():
        end = day.replace(year=day.year + 5)
        days = sorted(dates[c] for c, cited in pairs if cited == patent and c in dates and day < dates[c] <= end)
        seen = 0
        for when, same in groupby(days):
            seen += len(list(same))
            if seen >= cutoff:
                out.add((patent, day, when, seen, (when - day).days))
                break
    return out


def test_alerts_do_not_depend_on_the_order_of_deliveries(spark, tmp_path):
    rng = random.Random(12)
    dates = {str(i): START + datetime.timedelta(weeks=rng.randrange(400)) for i in range(60)}
    pairs = {(str(rng.randrange(66)), str(rng.choice([*range(8), rng.randrange(66)]))) for _ in range(700)}
    grants = [(p, "utility", d, None, None, None, None) for p, d in dates.items()]
    citations = [(a, i, rng.choice(["", "0"]) + b + rng.choice(["", " "]), None, None) for i, (a, b) in enumerate(pairs) if b != "0"]
    citations += [(a, 0, "00", None, None) for a, b in pairs if b == "0"]  # an id of zeros only names no patent
    pairs = {(a, b) for a, b in pairs if b != "0"}
    for rows in (grants, citations):
        rows += rows[::7]
        rng.shuffle(rows)
    watch = lambda: alerts.watch_citations(spark, *[f"{tmp_path}/{d}" for d in ("patent", "citation", "out", "progress")], cutoff=3, files_per_batch=1)
    for part in range(3):
        for name, rows in (("patent", grants), ("citation", citations)):
            spark.createDataFrame(rows[part::3], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        if part:
            watch()
            seen = {r[0]: r[2] for g in range(part + 1) for r in grants[g::3]}
            cites = {(r[0], r[2].strip().lstrip("0")) for g in range(part + 1) for r in citations[g::3]}
            assert set(map(tuple, alerts.read_alerts(spark, f"{tmp_path}/out").collect())) == plain_alerts(seen, cites, 3)
    assert len(plain_alerts(dates, pairs, 3)) > 3
    watch()  # nothing new
    assert set(map(tuple, alerts.read_alerts(spark, f"{tmp_path}/out").collect())) == plain_alerts(dates, pairs, 3)
