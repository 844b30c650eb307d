"""Forecasts of the coming season and month-by-month errors, against plain pandas versions."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from staffcast.plans import season_ahead


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_backtest_without_months_is_empty(spark, folder):
    assert season_ahead.walk_forward_backtest(spark, folder, dt.date(2100, 1, 1)).count() == 0
