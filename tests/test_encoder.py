"""The row encoder against pandas, saved and loaded, and the keep score that follows from its columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.encoder import RowEncoder, RowEncoderModel
from panelcast.plans import encoding


def test_encoded_readings_equal_pandas(spark, sf001, tmp_path):
    numbers = encoding.NUMERIC_READING_COLUMNS
    rows_path, names_path = encoding.write_encoded_features(spark, sf001, str(tmp_path))
    got = spark.read.parquet(rows_path).toPandas().set_index("reading_id").sort_index()
    names = spark.read.option("header", True).csv(names_path).toPandas()["feature"].tolist()
    clean = encoding.clean(spark, sf001).toPandas().set_index("reading_id").sort_index()
    order = clean[clean.wait_time_in_2h.notna()].reset_index().sort_values(["observed_at", "reading_id"]).reading_id
    train = clean.loc[order[:int(0.8 * len(order))]]
    assert got.role.to_dict() == {i: "score" for i in clean.index} | dict.fromkeys(order, "test") | dict.fromkeys(train.index, "train")
    for c in numbers:
        x, t = (d[c].astype(float).fillna(train[c].astype(float).median()) for d in (clean, train))
        spread = (t.quantile(0.75) - t.quantile(0.25)) or 1.0
        assert np.allclose(got[c], (x - t.median()) / spread)
    share = train.ride.value_counts(normalize=True)
    value = clean.ride.where(clean.ride.isin(share[share >= 0.01].index), "RARE")
    flags = sorted(set(value[train.index]))
    flags = flags[1:] if len(flags) == 2 else flags
    assert names == numbers + [f"ride={v}" for v in flags]
    assert got.ride_flags.map(list).tolist() == [[int(v == f) for f in flags] for v in value]
    loaded = RowEncoderModel.load(f"{tmp_path}/encoder")
    again = loaded.transform(encoding.clean(spark, sf001)).select("reading_id", *numbers, "ride_flags").toPandas()
    pd.testing.assert_frame_equal(again.set_index("reading_id").sort_index(), got.drop(columns="role"))


@pytest.mark.parametrize("seen, unseen", [(["b", "a", "b"], [[1], [0], [0]]), (["a", "b", None], [[0, 1, 0], [1, 0, 0], [0, 0, 1]]),
                                          (["a"], [[1], [0], [0]][1:2] + [[1]] + [[0]])])
def test_flags_of_few_values(spark, seen, unseen):
    rows = lambda values: spark.createDataFrame([(v, None) for v in values], "c string, x double")
    model = RowEncoder(numbers=["x"], categories=["c"]).fit(rows(seen))
    out = model.transform(rows(["b", "a", "z"])).collect()
    want = {"b": unseen[0], "a": unseen[1], "z": unseen[2]}
    if None in seen:                                                # a null category is a rare one: RARE < a < b
        want = {"b": [0, 0, 1], "a": [0, 1, 0], "z": [1, 0, 0]}
    assert {r.c: r.c_flags for r in out} == want and all(r.x == 0.0 for r in out)
