"""Streams of deliveries: equal to the batch result, across restarts and in any order."""

import pytest
from pitwall.sources.tables import read_feed
from pitwall.streaming import laps


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_current_laps_by_folder_take_one_shuffle(spark, small_dir, capsys):
    from pitwall.plans.ingest import current_facts

    current_facts("lap_times", read_feed(spark, small_dir, "lap_times"), columns=("position",), foldered=True).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
