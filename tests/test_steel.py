"""Tests for steel heat mart validation and the final temperature models."""

from __future__ import annotations

import numpy as np
import pytest

from tablewright.plans.steel.heats import steel_heat_mart
from tablewright.plans.steel.temperature import (
    steel_temperature_model,
    steel_temperature_network,
)
from tests.support import assert_sample_fraction, read_pandas, write_tables


def test_dropped_heats_are_reported(spark, odd_data, store):
    retained_count = steel_heat_mart(spark, odd_data, store.root).count()
    (report,) = store.read_report("steel_heats_lost")
    assert (
        report["heats"]
        == read_pandas(odd_data, "ladle_log").heat_key.nunique()
        == retained_count + report["lost"]
    )


def test_heat_mart_raises_on_missing_log_sources(spark, tmp_path):
    log_rows = [{"heat_key": 1, "source": source} for source in ("temp", "arc", "bulk")]
    with pytest.raises(ValueError, match="gas, wire"):
        steel_heat_mart(spark, write_tables(tmp_path, ladle_log=log_rows))


@pytest.mark.parametrize("model", [steel_temperature_model, steel_temperature_network])
def test_model_meets_mae_target_and_beats_baseline_on_test_split(spark, data, model):
    heats = model(spark, data).toPandas().sort_values("heat_key")
    mart = steel_heat_mart(spark, data).toPandas().sort_values("heat_key")
    assert list(heats.final_temperature) == list(mart.final_temperature)
    assert_sample_fraction(heats.is_test, 0.25)
    assert np.allclose(
        heats.constant_predicted, heats.final_temperature[~heats.is_test].mean()
    )
    mae = (
        heats[["predicted", "constant_predicted"]]
        .sub(heats.final_temperature, axis=0)
        .abs()[heats.is_test]
        .mean()
    )
    assert mae.predicted <= 6.8 and mae.predicted < mae.constant_predicted
