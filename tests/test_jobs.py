"""Jobs for one day on stored bronze tables, and the tables' names in SQL."""

import datetime as dt

import pytest

from comtam import jobs, schemas

DAYS = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


@pytest.mark.parametrize("arguments", [["refresh", "--root", "x"], ["snapshot", "--root", "x", "--ingest-date", "2024-03-01"], ["unknown", "--root", "x"]])
def test_incomplete_arguments_are_refused(arguments):
    with pytest.raises(SystemExit):
        jobs.main(arguments)
