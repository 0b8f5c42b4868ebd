"""Tests for the corpus operators' command-line interface."""

import pyarrow.parquet as pq
import pytest

from tallymill.llm.cli import COMMANDS, main
from tallymill.llm.token_files import read_token_files
from tests.llm.corpus import generate_text
from tests.support.tables import write_tables


@pytest.fixture
def folder(tmp_path_factory):
    rows = [(i, generate_text(i, 5), None, None, None) for i in range(3)]
    return write_tables(tmp_path_factory.mktemp("corpus"), documents=rows)


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(COMMANDS) <= set(capsys.readouterr().out.split())


def test_prints_result_unless_output_path_is_given(spark, folder, tmp_path, capsys):
    main(["count-tokens", folder])
    assert "n_tokens" in capsys.readouterr().out
    main(["count-tokens", folder, "--output", f"{tmp_path}/counts"])
    assert pq.read_table(tmp_path / "counts")["n_words"].to_pylist() == [5, 5, 5]


def test_stored_output_persists_after_command_exits(spark, folder, tmp_path):
    main(["store-tokens", folder, f"{tmp_path}/tokens"])
    main(["store-shards", folder, f"{tmp_path}/shards"])
    assert read_token_files(spark, f"{tmp_path}/tokens").count() == 3
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 3
