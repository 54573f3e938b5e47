"""Tests for the at-fault model and the chunked extraction of the accident tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.plans.accidents.extract import database_chunked_extract
from tablewright.plans.accidents.risk import accidents_fault_model
from tablewright.sources.tables import read_raw_table
from tests.support import assert_sample_fraction, read_pandas, roc_auc


def test_fault_model_generalizes_to_held_out_parties(spark, large_data, store):
    parties = accidents_fault_model(spark, large_data, store.root).toPandas()
    for _, group in parties.groupby("at_fault"):
        assert_sample_fraction(group.is_test, 0.2)
    test_set = parties[parties.is_test]
    assert (
        parties.party_id.is_unique
        and (parties.prediction == (parties.probability >= 0.5)).all()
    )
    assert roc_auc(test_set.at_fault, test_set.probability) >= 0.6
    model_families = {
        trial["family"] for trial in store.read_report("fault_risk_trials")
    }
    assert model_families == {"linear", "tree", "forest", "boosted"}


def test_no_leakage_from_test_labels_or_post_accident_features(
    spark, odd_data, tmp_path
):
    before = (
        accidents_fault_model(spark, odd_data, first_day="2009-01-01")
        .toPandas()
        .sort_values("party_id")
    )
    schema = pq.read_table(f"{odd_data}/parties.parquet").schema
    parties = read_pandas(odd_data, "parties")
    flipped = parties.at_fault.where(
        ~parties.party_id.isin(before.party_id[before.is_test]), 1 - parties.at_fault
    )
    modified = parties.assign(
        at_fault=flipped, party_sobriety=flipped.astype(str)
    ).iloc[::-1]
    pq.write_table(
        pa.Table.from_pandas(modified, schema, preserve_index=False),
        tmp_path / "parties.parquet",
    )
    pq.write_table(
        pq.read_table(f"{odd_data}/collisions.parquet"), tmp_path / "collisions.parquet"
    )
    after = (
        accidents_fault_model(spark, str(tmp_path), first_day="2009-01-01")
        .toPandas()
        .sort_values("party_id")
    )
    assert np.allclose(after.probability, before.probability, rtol=0, atol=1e-9)


def test_extract_copies_all_rows_in_contiguous_chunks(spark, odd_data, store):
    chunks = (
        database_chunked_extract(spark, odd_data, store.root, chunk_rows=150)
        .toPandas()
        .sort_values("chunk_no")
    )
    for name, table_chunks in chunks.groupby("table_name"):
        source_df = read_raw_table(spark, odd_data, name)
        keys = [str(key) for key in sorted(read_pandas(odd_data, name).iloc[:, 0])]
        assert (
            list(table_chunks.first_key) == keys[::150]
            and table_chunks.last_key.iloc[-1] == keys[-1]
        )
        assert set(table_chunks.n_rows.iloc[:-1]) == {
            150
        } and table_chunks.n_rows.sum() == len(keys)
        extracted_df = store.read_table(name).drop("chunk_no")
        assert (
            extracted_df.dtypes == source_df.dtypes
            and source_df.exceptAll(extracted_df).isEmpty()
        )
        assert len(store.read_report(f"{name}_preview")) == 5
