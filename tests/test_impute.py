"""Imputation of missing measures against a brute-force reading of its rules."""

import math

import numpy as np
import pandas as pd
import pytest

from podium.operators.impute import PLAUSIBLE, fill_missing

SCHEMA = "athlete_id int, sex string, sport string, country_noc string, height double, weight double"


def _ok(v, measure):
    lo, hi = PLAUSIBLE[measure]
    return v if v is not None and not math.isnan(v) and lo <= v <= hi else None


def _mean(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) / len(vals) if vals else None


def _brute(rows, target, other):
    recs = [dict(zip(["athlete_id", "sex", "sport", "country_noc", "height", "weight"], r)) for r in rows]
    for r in recs:
        r["_y"], r["_x"] = _ok(r[target], target), _ok(r[other], other)
    lines = {}
    for sex in {r["sex"] for r in recs if r["sex"] is not None}:
        pts = [(r["_x"], r["_y"]) for r in recs if r["sex"] == sex and r["_x"] is not None and r["_y"] is not None]
        xs = np.array([p[0] for p in pts])
        if len(pts) >= 1 and xs.var() > 0:
            b, a = np.polyfit(xs, np.array([p[1] for p in pts]), 1)
            lines[sex] = (a, b)

    def resid(sport, sex):
        if sex not in lines:
            return None
        a, b = lines[sex]
        return _mean([r["_y"] - (a + b * r["_x"]) for r in recs if r["sport"] == sport and r["sex"] == sex
                      and r["_x"] is not None and r["_y"] is not None])

    def group_mean(keys, r):
        if any(r[k] is None for k in keys):
            return None
        return _mean([o["_y"] for o in recs if all(o[k] == r[k] for k in keys)])

    out = {}
    for r in recs:
        guess = None
        if r["_x"] is not None and r["sex"] in lines:
            a, b = lines[r["sex"]]
            rr = resid(r["sport"], r["sex"]) if r["sport"] is not None else None
            guess = a + b * r["_x"] + (rr or 0.0)
        for keys in (("sport", "sex", "country_noc"), ("sport", "sex"), ("sex",)):
            if guess is None:
                guess = group_mean(keys, r)
        if guess is None:
            guess = _mean([o["_y"] for o in recs])
        value = r[target]
        missing = value is None
        out[r["athlete_id"]] = (guess if missing else value, missing and guess is not None)
    return out


# Odd rows on purpose: null keys, NaN, implausible values, a sex whose other
# measure never varies, and a group with no usable target values.
ROWS = [
    (1, "M", "Rowing", "NOR", 190.0, 90.0), (2, "M", "Rowing", "NOR", 185.0, 85.0), (3, "M", "Rowing", "SWE", None, 88.0),
    (4, "M", "Judo", "JPN", 170.0, 73.0), (5, "M", "Judo", "JPN", None, None), (6, "M", "Judo", None, None, 60.0),
    (7, "F", "Judo", "JPN", 160.0, 57.0), (8, "F", "Judo", "JPN", 165.0, 57.0), (9, "F", "Rowing", "NOR", None, 57.0),
    (10, None, "Rowing", "NOR", None, 80.0), (11, "M", None, "USA", None, 95.0), (12, "M", "Boxing", "USA", float("nan"), 300.0),
    (13, "X", "Boxing", "USA", None, 70.0), (14, "M", "Boxing", "USA", 400.0, 70.0), (15, "M", "Rowing", "NOR", 195.0, None),
    (16, "F", "Rowing", "GBR", 178.0, 70.0), (17, "M", "Judo", "FRA", 181.0, 90.0), (18, None, None, None, None, None),
]


@pytest.mark.parametrize("target,other", [("height", "weight"), ("weight", "height")])
def test_fill_missing_matches_brute_force(spark, target, other):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r.athlete_id: (r[f"{target}_filled"], r[f"{target}_imputed"]) for r in fill_missing(df, target, other).collect()}
    want = _brute(ROWS, target, other)
    assert got.keys() == want.keys()
    for k, (value, imputed) in want.items():
        g_value, g_imputed = got[k]
        assert g_imputed == imputed, k
        if value is None or (isinstance(value, float) and math.isnan(value)):
            assert g_value is None or math.isnan(g_value), k
        else:
            assert g_value == pytest.approx(value, rel=1e-9), k


def test_fill_missing_keeps_every_row(spark):
    df = spark.createDataFrame(ROWS + ROWS, SCHEMA)
    assert fill_missing(df, "height", "weight").count() == 2 * len(ROWS)
