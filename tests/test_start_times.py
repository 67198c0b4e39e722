"""Launches count with a start time in any form of a JSON number, or as a string of digits."""

from logmill.operators.events import launch_counts, launches

AT = 1710000000000
# How the start is written in made-up messages, and what is read.
FORMS = {
    "1710000000000": AT, '"1710000000000"': AT, "1.71e12": AT, "1.71E+12": AT, "1710000000000.0": AT, "1710000000000.9": AT,
    '"1.71e12"': None, '"1710000000000.0"': None, '""': None, "null": None, "true": None, "1e400": None, "[1710000000000]": None,
}


def test_forms_of_start_times(spark):
    rows = [(form, f'{{"appVersion":"1.0","city":"X","startTimeInMs": {form}}}') for form in FORMS]
    found = launches(spark.createDataFrame(rows, "form string, value string"))
    assert {r.form: r.start_time_in_ms for r in found.collect()} == {form: at for form, at in FORMS.items() if at}
    assert [tuple(r) for r in launch_counts(found).collect()] == [("2024-03-09", "X", "2024-03-09_X", 6)]
