"""Tests for scoring TSV files that contain malformed lines."""

from pathlib import Path

import numpy as np

from pantrylens.clustering.model import ClusterModel, Scaler
from pantrylens.plans.scoring import predict_files
from pantrylens.sources.models import save_model
from pantrylens.sources.store import StoredTable
from tests.support import collect_sorted_rows


def test_line_with_extra_fields_is_truncated_and_labelled(spark, at):
    scaler = Scaler(("fat_100g",), np.zeros(1), np.ones(1))
    save_model(spark, ClusterModel(scaler, np.array([[0.0], [10.0]])), at("model"))
    # The oversized line is synthetic test data.
    lines = ["row_id\tfat_100g", "1\t9" + "\tx" * 600_000, "2\t1"]
    Path(at("rows.tsv")).write_text("\n".join(lines))
    assert predict_files(spark, at("rows.tsv"), at("model"), at("out")) == {
        "rows_labelled": 2
    }
    assert collect_sorted_rows(StoredTable(spark, at("out")).read()) == [
        (1, 9.0, 1),
        (2, 1.0, 0),
    ]
