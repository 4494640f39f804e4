"""The command line runs an export and rejects bad selections."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerspark.cli import build_parser, main


def test_export_command_writes_selected_report(spark, sf0001):
    target = tempfile.mkdtemp(prefix="ledgerspark-cli-")
    assert main(["export", "--source", sf0001, "--target", target, "--group", "4", "--task", "1", "--files", "1"]) == 0
    assert os.listdir(os.path.join(target, "df", "task4")) == ["4.1_richest_per_country"]


def test_export_command_rejects_task_without_group(spark, sf0001):
    with pytest.raises(ValueError):
        main(["export", "--source", sf0001, "--target", tempfile.mkdtemp(), "--task", "1"])


def test_parser_knows_the_commands():
    parser = build_parser()
    assert parser.parse_args(["quality", "--source", "x"]).command == "quality"
    with pytest.raises(SystemExit):
        parser.parse_args(["export", "--source", "x", "--target", "y", "--format", "json"])
