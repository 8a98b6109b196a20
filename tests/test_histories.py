"""Similar chart histories from a small chart; its songs are made up."""

from __future__ import annotations

import os

from chartrank.plans import histories
from small_tables import chart_row, day, write_tables


def test_market_days_are_compared_as_numbers(spark, scratch, monkeypatch):
    kinds, similar_sets = [], histories.similar_sets
    monkeypatch.setattr(histories, "similar_sets", lambda members, *more: (
        kinds.append(members.schema["member"].dataType.simpleString()), similar_sets(members, *more))[1])
    days = [(region, day(2, n)) for region in ("cl", "de", "xx") for n in range(1, 11)]
    rows = [chart_row(region, date, "a", title) for title, until in (("x", 30), ("y", 30), ("z", 27), ("w", 3)) for region, date in days[:until]]
    folder = write_tables(spark, os.path.join(scratch, "t"), chart_rows=[*rows, *rows[:5], chart_row("global", day(2, 1), "a", "w")])
    found = {(r.song_a, r.song_b, r.n_common, r.similarity) for r in histories.similar_chart_histories(spark, folder).collect()}
    assert found == {("x", "y", 30, 1.0), ("x", "z", 27, 0.9), ("y", "z", 27, 0.9)}
    assert kinds == ["int"]
