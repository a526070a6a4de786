"""Tests for the CLI and its settings file."""

from datetime import date

import pandas as pd
import pytest

from propensa.cli import main
from propensa.settings import DEFAULTS, Settings

SETTINGS = """
cutoffs = [2022-06-30]
windows = [["l1w", 7]]
shallow_models = [{ trees = 5 }, { trees = 6 }, { trees = 7 }, { trees = 8, rate = 0.5 }]

[deep_model]
trees = 9
"""


def test_settings_file_overrides_only_specified_keys():
    settings = Settings.from_toml(SETTINGS)
    assert (settings.cutoffs, settings.windows) == ((date(2022, 6, 30),), (("l1w", 7),))
    assert [model.rate for model in settings.shallow_models] == [0.03, 0.02, 0.03, 0.5]
    assert (settings.deep_model.trees, settings.deep_model.depth) == (9, 6)
    assert settings.dialog_model == DEFAULTS.dialog_model


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("cutofs = []", "unknown settings: cutofs"),
        ("cutoffs = [2022-06-29]", "last day of a month"),
        ("cutoffs = [2022-07-31, 2022-06-30]", "ascending"),
        ("holdout = ['x']", "hex digits"),
        ("deep_model.depth = 9", "depth from 1 to 8"),
    ],
)
def test_rejects_invalid_settings(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings.from_toml(text)


@pytest.mark.usefixtures("spark")
def test_query_output_is_written_under_query_name(tiny_dir, tmp_path):
    main(["query", "snapshot_audit", "--input", tiny_dir, "--output", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "snapshot_audit")) == 16


@pytest.mark.usefixtures("spark")
def test_saved_models_can_score_different_cutoffs(tiny_dir, tmp_path):
    settings_path = tmp_path / "june.toml"
    settings_path.write_text(SETTINGS)
    io_args = ["--input", tiny_dir, "--output", str(tmp_path)]
    main(["fit", *io_args, "--settings", str(settings_path)])
    main(["score", *io_args, "--models", str(tmp_path)])
    scores = pd.read_parquet(tmp_path / "score_from_saved")
    assert set(scores.cutoff) == set(DEFAULTS.cutoffs)
    assert scores.p_blend.between(0, 1).all()
