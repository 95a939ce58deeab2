"""Opening whole datasets, and what each payload adds, against slower ways to the same answer."""

from __future__ import annotations

import os

import pytest

from vitalflow.plans import workouts
from vitalflow.sources.tables import read_table


def test_workout_list_in_a_date_range(spark, data_dir):
    stored = read_table(spark, os.path.join(data_dir, "sf0.001"), "workout_store")
    dates = [r.date for r in workouts.workout_list_for(stored, start="2024-06-01", end="2024-12-31").collect()]
    assert dates and "2024-06-01" <= str(min(dates)) <= str(max(dates)) <= "2024-12-31"
