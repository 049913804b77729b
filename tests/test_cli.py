"""Command-line parameters are read in the type of each report parameter."""

import datetime as dt

import pytest

from palletrec import catalog
from palletrec.__main__ import available, parameters


def test_parameters_follow_default_types():
    got = parameters(catalog.legacy_report, ["start=2024-01-01", "locations=041,007",
                                             "run_date=2024-02-01"])
    assert got == {"start": dt.date(2024, 1, 1), "locations": ("041", "007"),
                   "run_date": dt.date(2024, 2, 1)}
    assert parameters(catalog.erp_report, ["locations=41,9", "label=Receipt"]) == {
        "locations": (41.0, 9.0), "label": "Receipt"}
    assert parameters(catalog.erp_report, ["locations=All"]) == {"locations": ("All",)}
    assert parameters(catalog.filter_match, ["choice=Y"]) == {"choice": "Y"}


def test_unknown_parameter_is_refused():
    with pytest.raises(SystemExit):
        parameters(catalog.filter_match, ["colour=red"])


def test_every_registered_query_is_available():
    assert "reconcile_all" in available() and "clean_legacy" in available()
