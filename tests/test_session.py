"""Tests for the checkpoint directory, session configuration and CLI."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tablewright.__main__ import build_parser, main
from tablewright.jobs import get_all_jobs
from tablewright.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    prepare_session,
    get_checkpoint_dir,
)
from tests.support import settings


def mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(mock_cluster_session({}))


def test_prepare_session_preserves_existing_config(spark):
    conf_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    with settings(spark, {conf_key: "false"}):
        prepare_session(spark)
        assert spark.conf.get(conf_key) == "false"


def test_run_concurrently_preserves_input_order(spark):
    assert run_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [30, 2, 11]
    ) == [30, 2, 11]


def test_cli_exposes_jobs_and_parses_their_arguments():
    parser = build_parser(get_all_jobs())
    assert "heart_train_model" in parser.format_help()
    args = parser.parse_args(["ingest_messages", "--paths", "first", "second"])
    assert (args.paths, args.out_dir) == (["first", "second"], None)
    args = parser.parse_args(
        ["comments_text_features", "--data-dir", "tables", "--lexicon", '{"fine": 1}']
    )
    assert args.lexicon == {"fine": 1}


def test_cli_runs_job_and_saves_result(spark, small_data, tmp_path):
    main(
        [
            "random_sample",
            "--data-dir",
            small_data,
            "--table",
            "wells",
            "--size",
            "3",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
