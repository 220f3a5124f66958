"""Tests for serving the mining view and margin history from the six warehouse tables alone."""

from marketloom.plans.serving import serve_stored_mining
from tests.builders import day, numbered


def test_serving_does_not_store_or_read_raw_panel(spark, odd_dir, tmp_path):
    input_files = serve_stored_mining(
        spark, odd_dir, out_dir=str(tmp_path)
    ).inputFiles()
    assert input_files and all(str(tmp_path) in path for path in input_files)
    assert not (tmp_path / "house_panel").exists()
